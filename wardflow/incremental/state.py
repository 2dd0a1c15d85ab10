"""Merge-on-read tables for frequent small updates: changes are written separately and resolved at read time.

Rows are partitioned into shards by month or by patient. Writes go only to the affected shards, lookups scan
only the requested shards, and each shard is compacted independently once it has too many parts. A write commits
by creating a versioned manifest of every shard's parts, so partial writes are never visible and readers of the
previous snapshot are unaffected.
"""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, lit, rank
from pyspark.sql.types import StructType

from wardflow.operators.frames import quoted, union_all
from wardflow.operators.joins import splittable_join
from wardflow.sources.files import HadoopPath
from wardflow.sources.parquet import scan_parquet
from wardflow.sources.versions import MissingOutputError, generate_version_name

# A shard is compacted into a single part once it has this many parts.
COMPACT_AT = 32
PATIENT_SHARDS = 8

_MANIFEST_PATTERN = re.compile(r"v([0-9]+)\.json")


@dataclass(frozen=True)
class Sharding:
    """Partitioning scheme defined by a low-cardinality integer SQL `expression` over one `column`."""

    column: str = ""
    expression: str = "0"


def shard_by_month(time_col: str) -> Sharding:
    """Partition by calendar month, with a separate shard for null timestamps."""
    return Sharding(
        time_col,
        f"coalesce(year({quoted(time_col)}) * 100 + month({quoted(time_col)}), 0)",
    )


def shard_by_patient(shards: int = PATIENT_SHARDS) -> Sharding:
    """Hash-partition by patient id, giving each shard roughly the same number of patients."""
    return Sharding("patient_id", f"pmod(xxhash64(bigint(patient_id)), {shards})")


class StateTable:
    """An incrementally maintained table. It supports one writer at a time, and its sharding is fixed at creation.

    `keys` are required by `merge` and must include the sharding column. If `precedence` names a column, the row
    with the highest value in it is kept for each key, regardless of merge order; otherwise the last write wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        sharding: Sharding = Sharding(),
        precedence: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.sharding = sharding
        self.precedence = precedence

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        names = HadoopPath(self.spark, f"{self.path}/manifests").names()
        return max(
            (
                int(match[1])
                for match in map(_MANIFEST_PATTERN.fullmatch, names)
                if match
            ),
            default=0,
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def manifest(self) -> dict:
        """Return the latest manifest, which lists each shard's parts under `shards`."""
        if not (version := self.version()):
            raise MissingOutputError(f"Nothing has been built at {self.path}")
        return json.loads(self._manifest_file(version).read_text())

    def settings(self) -> dict | None:
        """Return the settings the table was built with, or None if it does not exist."""
        return self.manifest()["settings"] if self.exists() else None

    def read(
        self, only: DataFrame | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame.

        `only` filters rows: just those matching its column values are resolved and returned. If the table has keys,
        its columns must be a subset of them. `near` prunes shards: all rows are returned from the shards that its
        rows map to.
        """
        if only is not None and self.keys and not set(only.columns) <= set(self.keys):
            raise ValueError(f"{only.columns} are not all among the keys {self.keys}")
        manifest, near = self.manifest(), only if near is None else near
        sharding = Sharding(*manifest["sharding"])
        shards = manifest["shards"].keys()
        if near is not None and sharding.column in near.columns:
            shards &= {
                str(shard)
                for (shard,) in near.selectExpr(sharding.expression)
                .distinct()
                .collect()
            }
        return self._resolve(manifest, shards, only)

    def replace(self, df: DataFrame, settings: Mapping | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        layout = {
            "schema": df.schema.jsonValue(),
            "sharding": [self.sharding.column, self.sharding.expression],
        }
        return self._add(
            df,
            layout
            | {
                "version": self.version(),
                "shards": {},
                "settings": dict(settings or {}),
            },
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return only the appended rows, read back from storage."""
        return self._add(df, self._ready_for(df)) if self.exists() else self.replace(df)

    def merge(self, df: DataFrame, touched: DataFrame | None = None) -> None:
        """Upsert `df`, replacing all existing rows for its keys. Keys in `touched` but not in `df` are deleted."""
        if not self.keys:
            raise ValueError(f"Open {self.path} with its keys to merge into it")
        if not self.exists():
            self.replace(df)
            return
        manifest = self._ready_for(df)
        if touched is not None:
            df = union_all(
                [df, touched.select(*self.keys, lit(True).alias("_withdrawn"))]
            )
        precedence = [self.precedence, "_version"] if self.precedence else ["_version"]
        changes = df.withColumn("_version", lit(manifest["version"] + 1).cast("long"))
        self._add(changes, manifest | {"keys": self.keys, "precedence": precedence})

    def compact(self, min_parts: int = 2) -> dict:
        """Compact each shard with at least `min_parts` parts into one part, and return the resulting manifest."""
        manifest = self.manifest()
        to_compact = {
            shard: []
            for shard, parts in manifest["shards"].items()
            if len(parts) >= min_parts
        }
        if not to_compact:
            return manifest
        self._add(
            self._resolve(manifest, to_compact),
            manifest | {"shards": manifest["shards"] | to_compact},
        )
        return self.manifest()

    def superseded(self) -> list[str]:
        """List the paths of superseded and orphaned parts. Delete them only once no reader or writer is using them."""
        current_shards = self.manifest()["shards"]
        return sorted(
            self._folder(part, shard)
            for part in HadoopPath(self.spark, self.path).names()
            for shard in self._shards_in(part)
            if part not in current_shards.get(shard, ())
        )

    def _resolve(
        self, manifest: dict, shards: Collection[str], only: DataFrame | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if "keys" in manifest:
            schema = schema.add("_version", "long").add("_withdrawn", "boolean")
        part_paths = [
            self._folder(part, shard)
            for shard in shards
            for part in manifest["shards"][shard]
        ]
        df = scan_parquet(self.spark, part_paths, schema)
        if only is not None:
            df = splittable_join(df, only, only.columns, "left_semi").selectExpr(
                *map(quoted, schema.names)
            )
        if "keys" not in manifest:
            return df
        precedence_window = Window.partitionBy(*manifest["keys"]).orderBy(
            *map(desc, manifest["precedence"])
        )
        latest_rows = df.withColumn("_rank", rank().over(precedence_window)).filter(
            "_rank = 1 AND _withdrawn IS NULL"
        )
        return latest_rows.drop("_rank", "_version", "_withdrawn")

    def _ready_for(self, df: DataFrame) -> dict:
        """Compact shards if needed, validate the schema of `df`, and return the base manifest for the write."""
        manifest = self.compact(COMPACT_AT)
        table_schema = StructType.fromJson(manifest["schema"]).simpleString()
        input_schema = df.schema.simpleString()
        if table_schema != input_schema:
            raise ValueError(
                f"{self.path} has the columns {table_schema} and cannot take {input_schema}"
            )
        return manifest

    def _add(self, df: DataFrame, manifest: dict) -> DataFrame:
        version = manifest["version"] + 1
        part = generate_version_name(version)
        # Rebalance to keep the file count per shard low while still splitting skewed shards.
        sharded = df.withColumn(
            "_shard", expr(Sharding(*manifest["sharding"]).expression)
        )
        sharded.hint("rebalance", "_shard").write.partitionBy("_shard").parquet(
            f"{self.path}/{part}"
        )
        updated_shards = {
            shard: [*manifest["shards"].get(shard, ()), part]
            for shard in self._shards_in(part)
        }
        new_manifest = manifest | {
            "version": version,
            "shards": manifest["shards"] | updated_shards,
        }
        self._manifest_file(version).create(json.dumps(new_manifest))
        return scan_parquet(
            self.spark,
            [self._folder(part, shard) for shard in updated_shards],
            df.schema,
        )

    def _shards_in(self, part: str) -> list[str]:
        names = HadoopPath(self.spark, f"{self.path}/{part}").names()
        return [
            name.removeprefix("_shard=") for name in names if name.startswith("_shard=")
        ]

    def _folder(self, part: str, shard: str) -> str:
        return f"{self.path}/{part}/_shard={shard}"

    def _manifest_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/manifests/v{version:06d}.json")
