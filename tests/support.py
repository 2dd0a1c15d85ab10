"""Test helpers for building small tables and comparing results."""

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wardflow.operators.frames import create_literal_df
from wardflow.sources.schemas import SCHEMAS, get_column_types


def timestamp_at(days: float = 0, **offset: float) -> datetime:
    """Return the timestamp at the given offset from 2180-01-01."""
    return datetime(2180, 1, 1) + timedelta(days=days, **offset)


def create_raw_table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling omitted columns with nulls."""
    columns = list(get_column_types(table_name))
    return create_literal_df(
        spark,
        [[row.get(name) for name in columns] for row in rows],
        SCHEMAS[table_name],
    )


def write_tables(
    output_dir: Path, tables: Mapping[str, Sequence[Mapping]], files: int = 1
) -> str:
    """Write each raw table as Parquet, split round-robin across `files` files. Omitted tables are written empty."""
    for table_name, schema in SCHEMAS.items():
        rows = list(tables.get(table_name, ()))
        (output_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in range(files):
            arrow_table = pa.Table.from_pylist(
                rows[part::files], to_arrow_schema(DataType.fromDDL(schema))
            )
            pq.write_table(
                arrow_table,
                output_dir / f"{table_name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def write_csv(path: Path, rows: Iterable[Sequence], line_terminator: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples. Uses Arrow because `collect` shifts timestamps that fall in a local DST gap."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _row_sort_key(row: Sequence) -> list:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance as summation order varies."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=_row_sort_key,
        )
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under `directory`, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
