"""Ingest CSV exports into typed Parquet tables so that the expensive parsing happens only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnotnull, isnull, lit, when

from wardflow.functions.times import parse_timestamp
from wardflow.keys import ID_COLUMN_RENAMES
from wardflow.operators.frames import union_all
from wardflow.sources.csv import Paths, scan_csv, scan_csv_multiline, scan_csv_ordered
from wardflow.sources.parquet import SavedTable
from wardflow.sources.schemas import TIME_FIELDS, get_column_types


def ingest_chart_events(
    spark: SparkSession, paths: Paths, table_path: str
) -> DataFrame:
    """Ingest the chart log (one record per line), adding `line_no` as the tiebreaker for conflicting entries."""
    column_types = get_column_types("chart_events")
    del column_types["row_id"]
    return SavedTable(spark, table_path).replace(
        scan_csv_ordered(spark, paths, column_types)
    )


def ingest_notes(
    spark: SparkSession, discharge_paths: Paths, legacy_paths: Paths, table_path: str
) -> DataFrame:
    """Ingest discharge and legacy notes into one table, preserving their text exactly."""

    def read_notes(
        table: str, paths: Paths, key_column: str, *extra_columns: str
    ) -> DataFrame:
        column_types = get_column_types(
            table,
            key_column,
            "subject_id",
            "hadm_id",
            "charttime",
            "text",
            *extra_columns
        )
        df = scan_csv_multiline(spark, paths, column_types)
        return df.withColumns(
            {"source": lit(table), "note_key": df[key_column].cast("string")}
        )

    discharge_df = read_notes("discharge_notes", discharge_paths, "note_id")
    combined_df = union_all(
        [discharge_df, read_notes("legacy_notes", legacy_paths, "row_id", "category")]
    )
    notes_df = combined_df.select(
        "source", "note_key", "subject_id", "hadm_id", "charttime", "category", "text"
    )
    return SavedTable(spark, table_path).replace(notes_df)


def ingest_admissions(spark: SparkSession, paths: Paths, table_path: str) -> DataFrame:
    """Ingest admissions from files of any layout. Unparseable times are nulled and listed in `unreadable_fields`."""
    time_columns = ("admittime", "dischtime", "deathtime")
    raw_df = scan_csv(
        spark,
        paths,
        get_column_types("admissions", *ID_COLUMN_RENAMES, *time_columns),
        multiline=True,
    )
    timestamps = {name: parse_timestamp(raw_df[name]) for name in time_columns}
    parse_failures = [
        when(isnotnull(name) & isnull(timestamp), name)
        for name, timestamp in timestamps.items()
    ]
    parsed_df = raw_df.withColumns(
        timestamps | {"unreadable_fields": concat_ws(",", *parse_failures)}
    )
    return SavedTable(spark, table_path).replace(
        parsed_df.withColumnsRenamed(ID_COLUMN_RENAMES | TIME_FIELDS)
    )
