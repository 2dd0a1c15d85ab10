"""Job output locations and reports on the tables that a run built or reused."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.counts import cohort_summary
from wardflow.operators.frames import create_literal_df
from wardflow.session import log
from wardflow.sources.files import HadoopPath
from wardflow.sources.parquet import SavedTable, materialize_or_reuse
from wardflow.sources.scratch import get_job_folder

_REPORT_SCHEMA = "table_name string, action string, row_count bigint, patient_count bigint, admission_count bigint"


class OutputFolder:
    """Manage the saved tables under `path` for one run. `path_overrides` maps individual tables to other directories.

    `actions` records whether the run 'built' or 'reused' each table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        path_overrides: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.elsewhere = path_overrides or {}
        self.actions: dict[str, str] = {}

    def table(self, name: str) -> SavedTable:
        """Return a handle to the named table, whether or not it has been built."""
        return SavedTable(self.spark, f"{self.elsewhere.get(name, self.path)}/{name}")

    def state_of(self, *names: str) -> dict:
        """Return each table's current build id, which downstream tables use to detect changed inputs."""
        return {name: self.table(name).manifest()["build"] for name in names}

    def reuse_or_build(
        self,
        name: str,
        cache_key: Mapping,
        build_fn: Callable[[], DataFrame],
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Return the saved table if `cache_key` (its settings and inputs) is unchanged; otherwise build it."""
        saved_df, reused = materialize_or_reuse(
            self.table(name), cache_key, build_fn, order
        )
        self.actions[name] = self.actions.get(name, "reused") if reused else "built"
        return saved_df

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table that is recomputed on every run."""
        saved_df = self.table(name).replace(df)
        self.actions[name] = "built"
        return saved_df

    def counts(self, *names: str) -> dict[str, list[int]]:
        """Return each table's row, patient and admission counts, computed from saved data and stored per version."""
        tables = {name: self.table(name) for name in names}
        count_files = {
            name: HadoopPath(
                self.spark, f"{table.history}/{table.manifest()['name']}.counts"
            )
            for name, table in tables.items()
        }
        if uncounted_dfs := {
            name: tables[name].read()
            for name, file in count_files.items()
            if not file.exists()
        }:
            for name, *counts in cohort_summary(uncounted_dfs).collect():
                count_files[name].create(json.dumps(counts))
        return {
            name: json.loads(file.read_text()) for name, file in count_files.items()
        }

    def report(self, *names: str) -> DataFrame:
        """Log and return counts for the named tables, defaulting to all that were built or reused."""
        rows = [
            (name, self.actions[name], *counts)
            for name, counts in self.counts(*names or self.actions).items()
        ]
        for row in rows:
            column_count = len(self.table(row[0]).manifest()["schema"]["fields"])
            log.info(
                "%s %s: %d rows, %d patients, %d admissions, %d columns",
                *row,
                column_count,
            )
        return create_literal_df(self.spark, rows, _REPORT_SCHEMA)


def get_output_path(
    spark: SparkSession, job_name: str, data_dir: str, output_dir: str | None
) -> str:
    """Return the output path for a job's result."""
    return f"{output_dir or get_job_folder(spark, job_name, data_dir)}/{job_name}"


def save_job_result(
    df: DataFrame, job_name: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Save a job's result, overwriting any previous one, and return a DataFrame backed by the saved files."""
    return SavedTable(
        df.sparkSession,
        get_output_path(df.sparkSession, job_name, data_dir, output_dir),
    ).replace(df)
