"""Steps that read, write and reuse stored tables."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.stays import standardize
from wardflow.sources.files import signatures
from wardflow.sources.output import get_output_path
from wardflow.sources.parquet import SavedTable, materialize_or_reuse
from wardflow.sources.records import ParquetRecords


def raw_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ICU stays with their declared schema, exactly as the builds do."""
    return ParquetRecords(spark, data_dir).read("icu_stays")


def prescriptions_by_patient(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the prescriptions sorted by patient and time, so single-patient lookups skip most files."""
    table = SavedTable(
        spark, get_output_path(spark, "prescriptions_by_patient", data_dir, output_dir)
    )
    return table.replace(
        ParquetRecords(spark, data_dir).read("prescriptions"),
        order=["subject_id", "starttime"],
    )


def typed_admissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize the admissions with parsed timestamps, rebuilding only when the raw files change."""
    records = ParquetRecords(spark, data_dir)
    table = SavedTable(
        spark, get_output_path(spark, "typed_admissions", data_dir, output_dir)
    )
    input_signatures = {"admissions": signatures(spark, [records.path("admissions")])}
    materialized_df, _ = materialize_or_reuse(
        table, input_signatures, lambda: standardize(records.read("admissions"))
    )
    return materialized_df
