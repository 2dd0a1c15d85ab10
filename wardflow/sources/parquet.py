"""Parquet I/O and saved tables that make jobs safe to rerun and resume."""

import json
from collections.abc import Callable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.operators.ordered import sort_records
from wardflow.sources.versions import VersionedFolder


def scan_parquet(
    spark: SparkSession, paths: str | Sequence[str], schema: str | StructType
) -> DataFrame:
    """Lazily read the columns in `schema` by name. No files are opened until the result is evaluated."""
    return spark.read.schema(schema).parquet(
        *([paths] if isinstance(paths, str) else paths)
    )


def sink_parquet(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write `df` to a new Parquet directory, sorted across and within files by `order` if given.

    Files are compressed with Zstandard unless the session configures another codec.
    """
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    (sort_records(df, order) if order else df).write.parquet(path, compression=codec)


class SavedTable(VersionedFolder):
    """A Parquet directory with its build settings in a manifest. Any Parquet reader can open its `path`."""

    def settings(self) -> dict | None:
        """Return the table's build settings, or None if the table does not exist."""
        return self.manifest()["settings"] if self.exists() else None

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame is valid until the table is replaced."""
        return scan_parquet(
            self.spark, self.path, StructType.fromJson(self.manifest()["schema"])
        )

    def replace(
        self, df: DataFrame, settings: Mapping | None = None, order: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the saved files."""
        return self._save(
            df, {"settings": dict(settings or {}), "build": uuid4().hex}, order
        )

    def amend(self, df: DataFrame, order: Sequence[str] = ()) -> DataFrame:
        """Like `replace`, but keep the build id and settings so this table and downstream ones are not invalidated."""
        return self._save(df, self.manifest(), order)

    def _save(self, df: DataFrame, metadata: dict, order: Sequence[str]) -> DataFrame:
        self._replace(
            lambda path: sink_parquet(df, path, order),
            metadata | {"schema": df.schema.jsonValue()},
        )
        return scan_parquet(self.spark, self.path, df.schema)


def materialize_or_reuse(
    table: SavedTable,
    settings: Mapping,
    build_fn: Callable[[], DataFrame],
    order: Sequence[str] = (),
) -> tuple[DataFrame, bool]:
    """Reuse the saved table if its build settings match; otherwise build it. Return `(df, reused)`."""
    if table.settings() == json.loads(json.dumps(settings)):
        return table.read(), True
    return table.replace(build_fn(), settings, order), False
