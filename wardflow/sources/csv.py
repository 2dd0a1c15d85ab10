"""Readers for CSV exports with a header row, resolving columns by name.

Files use the usual database export dialect: UTF-8, comma-delimited, double-quoted text with embedded quotes
doubled, and an empty field for null. Spark applies a CSV schema by position, so each file's header is
inspected first and files that share a layout are scanned together.

A file whose quoted fields may span lines is read by a single task. If the caller declares one record per
line, files are split across tasks. File size never affects how a file is parsed.
"""

import csv
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    raise_error,
    when,
)

from wardflow.functions.numbers import nan_as_null
from wardflow.functions.times import parse_timestamp
from wardflow.operators.frames import create_literal_df, quoted, union_all
from wardflow.operators.ordered import add_running_aggregates
from wardflow.sources.files import HadoopPath
from wardflow.sources.scratch import materialize

_HEADER_BYTES = 64 * 1024
_HEADER_READERS = 16

# charToEscapeQuoteEscaping would otherwise default to NUL, causing the parser to drop NUL characters.
_CSV_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"', "mode": "FAILFAST"}

# A row's position combines its split's offset across all files with its row index within the reading task.
_MAX_OFFSET_UNITS = 1 << 29
_MAX_ROWS_PER_SPLIT = 1 << 33

Paths = str | Sequence[str]


class _CsvLayout(NamedTuple):
    names: tuple[str, ...]
    line_end: str

    @property
    def fields(self) -> str:
        """An all-string DDL schema. Columns with blank or duplicate names are named by position."""
        names_by_index = {
            self.names.index(name): quoted(name) for name in self.names if name
        }
        return ", ".join(
            f"{names_by_index.get(index, f'_{index}')} string"
            for index in range(len(self.names))
        )


def scan_csv(
    spark: SparkSession,
    paths: Paths,
    column_types: Mapping[str, str],
    multiline: bool = False,
    optional: Collection[str] = (),
    keep_extra: bool = False,
    order: str | None = None,
) -> DataFrame:
    """Read the columns in `column_types` (name to type), regardless of their order and case in each file.

    A missing column raises immediately unless it is `optional`. An unparseable id, date or time fails any
    job that uses that column. Undeclared columns are dropped, or kept as strings with `keep_extra`.
    `order` names a declared column that defines record order. If no file has it, it is generated as an
    increasing, non-consecutive id over the files sorted by name. If only some files have it, the read raises.
    """
    files_by_layout = _group_files_by_layout(spark, paths)
    missing_order = [
        files[0]
        for layout, files in files_by_layout.items()
        if order and order not in layout.names
    ]
    if 0 < len(missing_order) < len(files_by_layout):
        raise ValueError(
            f"{missing_order[0]} lacks {order}, so its records cannot be ordered among the other files'"
        )
    declared_types = {
        name: dtype
        for name, dtype in column_types.items()
        if not (missing_order and name == order)
    }
    offsets_df = (
        _compute_file_offsets(
            spark, [file for files in files_by_layout.values() for file in files]
        )
        if missing_order
        else None
    )
    dfs = []
    for layout, files in files_by_layout.items():
        if missing_columns := [
            name
            for name in declared_types
            if name not in layout.names and name not in optional
        ]:
            raise ValueError(
                f"{files[0]} lacks the column(s) {', '.join(missing_columns)}"
            )
        output_types = (
            dict.fromkeys(filter(None, layout.names), "string") | declared_types
            if keep_extra
            else declared_types
        )
        columns = [
            _cast_column(layout, name, dtype).alias(name)
            for name, dtype in output_types.items()
        ]
        # Without an explicit lineSep, the parser treats a quoted CR as a line ending or normalizes it.
        reader = spark.read.options(
            header=True, multiLine=multiline, lineSep=layout.line_end, **_CSV_OPTIONS
        )
        raw_df = reader.schema(layout.fields).csv(files)
        dfs.append(
            _add_row_position(raw_df, offsets_df, order).select(order, *columns)
            if missing_order
            else raw_df.select(*columns)
        )
    return union_all(dfs)


def scan_csv_multiline(
    spark: SparkSession, paths: Paths, column_types: Mapping[str, str]
) -> DataFrame:
    """Read files with multiline quoted fields, preserving text exactly, including CR and LF."""
    return scan_csv(spark, paths, column_types, multiline=True)


def scan_csv_ordered(
    spark: SparkSession, paths: Paths, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a log with one record per line and add a consecutive `line_no` starting at 1.

    A first pass only counts the lines per split, so no rows are sorted or copied. The result must be evaluated
    with the same input splits, and fails if the session's split settings change between passes.
    """
    df = scan_csv(
        spark, paths, {"_position": "bigint", **column_types}, order="_position"
    )
    df = df.withColumn("_split", expr(f"_position div {_MAX_ROWS_PER_SPLIT}"))
    bounds_df = df.groupBy("_split").agg(
        F.min("_position").alias("_from"), F.max("_position").alias("_to")
    )
    cumulative_df = add_running_aggregates(
        bounds_df,
        [],
        ["_split"],
        expr("_split div 65536"),
        "sum",
        {"_end": expr("_to - _from + 1")},
    )
    line_no_expr = "if(_position BETWEEN _from AND _to, _end - (_to - _position), raise_error('The files were split anew'))"
    joined_df = df.join(broadcast(materialize(cumulative_df)), "_split", "left")
    return joined_df.selectExpr(
        f"{line_no_expr} AS line_no", *map(quoted, column_types)
    )


def _group_files_by_layout(
    spark: SparkSession, paths: Paths
) -> dict[_CsvLayout, list[str]]:
    roots = [paths] if isinstance(paths, str) else paths
    files = [file for root in roots for file in HadoopPath(spark, root).data_files()]
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        layouts = pool.map(lambda file: _detect_layout(HadoopPath(spark, file)), files)
    files_by_layout = defaultdict(list)
    for file, layout in zip(files, layouts, strict=True):
        if layout:
            files_by_layout[layout].append(file)
    if not files_by_layout:
        raise FileNotFoundError(f"There is no CSV file with a header in {paths}")
    return files_by_layout


def _detect_layout(file: HadoopPath) -> _CsvLayout | None:
    header = file.head(_HEADER_BYTES).partition(b"\n")[0]
    if not header:
        return None
    if len(header) == _HEADER_BYTES:
        raise ValueError(
            f"{file.path} has no header line within its first {_HEADER_BYTES} bytes"
        )
    return _CsvLayout(
        names=tuple(
            name.strip().lower()
            for name in next(csv.reader([header.decode("utf-8-sig")]))
        ),
        line_end="\r\n" if header.endswith(b"\r") else "\n",
    )


def _compute_file_offsets(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return each file's cumulative start offset in name order, in units of `_unit` bytes (far smaller than a split)."""
    paths = [HadoopPath(spark, file) for file in sorted(files)]
    sizes = [path.size() for path in paths]
    unit_bytes = sum(sizes) // _MAX_OFFSET_UNITS + 1
    offsets = accumulate((size // unit_bytes + 1 for size in sizes), initial=0)
    rows = [
        (path.uri(), offset, unit_bytes)
        for path, offset in zip(paths, offsets, strict=False)
    ]
    return create_literal_df(spark, rows, "_file string, _start bigint, _unit bigint")


def _add_row_position(
    df: DataFrame, offsets_df: DataFrame, output_column: str
) -> DataFrame:
    with_metadata_df = df.selectExpr(
        "*",
        "replace(_metadata.file_path, ':///', ':/') AS _file",
        "_metadata.file_block_start AS _offset",
        f"monotonically_increasing_id() % {_MAX_ROWS_PER_SPLIT} AS _serial",
    )
    position_expr = f"coalesce((_start + _offset div _unit) * {_MAX_ROWS_PER_SPLIT} + _serial, raise_error(_file || ' is not listed'))"
    # Broadcast the offsets: shuffling by file name would copy the whole log as text and sort each file in one task.
    return with_metadata_df.join(broadcast(offsets_df), "_file", "left").withColumn(
        output_column, expr(position_expr)
    )


def _cast_column(layout: _CsvLayout, name: str, dtype: str) -> Column:
    if name not in layout.names:
        return lit(None).cast(dtype)
    raw_value = col(quoted(name))
    if dtype == "string":
        return raw_value
    if dtype == "double":
        return nan_as_null(raw_value.try_cast(dtype))
    if dtype in ("date", "timestamp_ntz"):
        return parse_timestamp(raw_value, strict=True).cast(dtype)
    cast_error = raise_error(concat(lit(f"Unreadable {name}: "), raw_value))
    return coalesce(raw_value.try_cast(dtype), when(isnotnull(raw_value), cast_error))
