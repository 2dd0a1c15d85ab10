"""Intermediate steps that build the cohort and its extracts from the daily panel and discharge notes."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.codes import code_as_string, record_id
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY
from wardflow.operators.counts import cohort_summary
from wardflow.operators.dedup import mask_except_first_row
from wardflow.operators.ordered import sort_records
from wardflow.plans.build import EXTRACTS, open_study
from wardflow.plans.cohort import join_notes_panel, semi_join_cohort


def admission_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient ID, admission ID and record ID of each admission."""
    return (
        open_study(spark, data_dir)
        .keyed("admissions")
        .select(*ADMISSION_KEY, record_id().alias("record_id"))
    )


def sorted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort admissions lexicographically by record ID (`10_1` before `2_1`), matching the merged table."""
    return sort_records(admission_record_ids(spark, data_dir), ["record_id"])


def note_panel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join discharge notes to the daily panel and return the admission-day key and note time of each match."""
    study = open_study(spark, data_dir)
    return join_notes_panel(study.notes(), study.daily_panel()).select(
        *ADMISSION_DAY_KEY, "note_time"
    )


def notes_with_text_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned discharge notes with text masked on all but the first note per admission.

    Notes without an admission are excluded from the ranking and keep their text.
    """
    notes = open_study(spark, data_dir).notes()
    has_admission = record_id().isNotNull()
    masked_df = mask_except_first_row(
        notes.filter(has_admission), ADMISSION_KEY, "text", ["record_time", "text"]
    )
    return masked_df.unionByName(notes.filter(~has_admission))


def cohort_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw admissions to those in the cohort."""
    study = open_study(spark, data_dir)
    return semi_join_cohort(study.keyed("admissions"), study.cohort)


def prescription_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescription's pharmacy ID and drug codes as strings."""
    df = open_study(spark, data_dir).raw("prescriptions")
    return df.select(
        *(
            code_as_string(df[name]).alias(name)
            for name in ("pharmacy_id", "gsn", "ndc")
        )
    )


def raw_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, patients and admissions per raw table, for reconciliation with the counts logged by a build."""
    study = open_study(spark, data_dir)
    tables = (
        "admissions",
        "icu_stays",
        "chart_events",
        "discharge_notes",
        *EXTRACTS.values(),
    )
    return cohort_summary({table: study.keyed(table) for table in tables})
