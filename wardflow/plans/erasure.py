"""Erase patients who have withdrawn consent from the saved tables, without a rebuild."""

from functools import partial

from pyspark.sql import DataFrame

from wardflow.keys import PATIENT_KEY
from wardflow.operators.frames import create_literal_df
from wardflow.operators.joins import splittable_join
from wardflow.plans.build import TABLE_SORT_KEYS, TABLES
from wardflow.session import log, run_concurrently
from wardflow.sources.output import OutputFolder
from wardflow.sources.parquet import SavedTable

_COUNT_COLUMNS = (
    "removed_rows",
    "removed_patients",
    "row_count",
    "patient_count",
    "admission_count",
)


def erase_patients(
    output: OutputFolder,
    withdrawn_patients: DataFrame,
    tables: tuple[str, ...] = TABLES,
) -> DataFrame:
    """Delete all rows whose `patient_id` is in `withdrawn_patients`; return removed and remaining counts per table.

    Tables with no matching rows are not rewritten, so erasure is idempotent and safe to restart. Superseded
    table versions are deleted if this process wrote them. Versions from earlier runs are never deleted: a
    warning lists them, and the erasure is incomplete until their owner removes them. Raw tables are not
    modified, so a later rebuild restores any patient who is still in them.
    """
    patients = withdrawn_patients.select(*PATIENT_KEY).distinct()
    erasure_tasks = [
        partial(
            _erase_from_table,
            output.table(name),
            patients,
            TABLE_SORT_KEYS.get(name, ()),
        )
        for name in tables
    ]
    removed_counts = run_concurrently(output.spark, *erasure_tasks)
    remaining_counts = output.counts(*tables)
    rows = [
        (name, *removed, *remaining_counts[name])
        for name, removed in zip(tables, removed_counts, strict=True)
    ]
    return create_literal_df(
        output.spark,
        rows,
        ", ".join(
            ["table_name string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
        ),
    )


def _erase_from_table(
    table: SavedTable, patients: DataFrame, order: tuple[str, ...]
) -> tuple[int, int]:
    df = table.read()
    matched_df = splittable_join(df, patients, PATIENT_KEY, "left_semi")
    removed_counts = tuple(
        matched_df.selectExpr("count(*)", "count(DISTINCT patient_id)").first()
    )
    if any(removed_counts):
        table.amend(
            splittable_join(df, patients, PATIENT_KEY, "left_anti").to(df.schema), order
        )
    if remaining_versions := table.discard_own_superseded():
        log.warning(
            "Delete these earlier versions, which may hold erased rows: %s",
            ", ".join(remaining_versions),
        )
    return removed_counts
