"""The merged cohort: admissions that have both daily panel rows and a discharge note."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from wardflow.features import PANEL_LABELS, Settings
from wardflow.functions.codes import code_as_string, record_id
from wardflow.functions.labels import AGE_CAP
from wardflow.functions.text import clean_text
from wardflow.functions.times import to_day
from wardflow.keys import ADMISSION_KEY, ID_COLUMN_RENAMES
from wardflow.operators.dedup import dedup_keep_last, mask_except_first_row
from wardflow.operators.frames import union_all
from wardflow.operators.joins import splittable_join
from wardflow.operators.selection import (
    filter_required_key,
    project_features,
    project_rename,
)

_NOTE_COLUMN_MAPPING = {
    "subject_id": "patient_id",
    "charttime": "record_time",
    "hadm_id": "admission_id",
    "text": "text",
}
_CODE_COLUMNS = ("icd_code", "gsn", "ndc")


def clean_notes(notes: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Clean the text of every discharge note without filtering or shuffling. Supports streaming."""
    column_mapping = {name: name for name in passthrough_columns} | _NOTE_COLUMN_MAPPING
    return project_rename(notes, column_mapping).withColumn(
        "text", clean_text(col("text"))
    )


def join_notes_panel(notes: DataFrame, panel: DataFrame) -> DataFrame:
    """Join cleaned notes to the daily panel on the admission key, renaming their `record_time` to `note_time`."""
    return splittable_join(
        notes.withColumnRenamed("record_time", "note_time"), panel, ADMISSION_KEY
    )


def merge_panel_and_notes(
    panel: DataFrame, notes: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per note and daily panel row, storing note text only once per admission.

    The row for the earliest note and earliest day holds the text; every other row has ''. That row is built
    separately and the others never read the text, so it is shuffled only once. `settings.merged_features`
    restricts the panel to a subset of its features or indicator columns.
    """
    leading_columns = [
        "record_id",
        "patient_id",
        "record_date",
        "admission_id",
        *settings.stay_columns,
    ]
    features = settings.merged_features
    if features is None:
        features = [name for name in panel.columns if name not in leading_columns]
    first_date = F.min("record_date").over(Window.partitionBy(*ADMISSION_KEY))
    daily_df = panel.withColumns(
        {"record_id": record_id(), "first_day": col("record_date") == first_date}
    )
    text_df = (
        get_earliest_notes(notes)
        .withColumnRenamed("record_time", "note_time")
        .join(daily_df.filter("first_day"), ADMISSION_KEY)
    )
    note_times = filter_required_key(notes, *ADMISSION_KEY).select(
        *ADMISSION_KEY, "record_time", lit("first").alias("turn")
    )
    joined_df = join_notes_panel(
        mask_except_first_row(note_times, ADMISSION_KEY, "turn", ["record_time"]),
        daily_df,
    )
    empty_text_df = joined_df.filter("NOT (first_day AND turn = 'first')").withColumn(
        "text", lit("")
    )
    return project_features(
        union_all([text_df, empty_text_df]),
        leading_columns,
        [*features, "note_time", "text"],
    )


def semi_join_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter to the cohort's admissions without duplicating or deduplicating rows. Supports streaming."""
    return splittable_join(
        df, cohort.select(*ADMISSION_KEY), ADMISSION_KEY, "left_semi"
    )


def build_cohort_extract(raw_df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter a raw code table to the cohort, standardize its ID and code columns, and add `record_id`."""
    code_columns = {
        name: code_as_string(col(name))
        for name in _CODE_COLUMNS
        if name in raw_df.columns
    }
    filtered_df = semi_join_cohort(raw_df.withColumnsRenamed(ID_COLUMN_RENAMES), cohort)
    return filtered_df.withColumns(code_columns | {"record_id": record_id()})


def get_latest_labels(panel: DataFrame) -> DataFrame:
    """Return the labels and demographics from each admission's latest day."""
    return dedup_keep_last(
        panel.select(*ADMISSION_KEY, "record_date", *PANEL_LABELS),
        ADMISSION_KEY,
        "record_date",
    )


def get_earliest_notes(notes: DataFrame) -> DataFrame:
    """Return each admission's earliest cleaned note, whose text is stored in the merged table.

    Null timestamps sort last, and ties are broken by text in ascending order.
    """
    earliest_note = F.min(struct(isnull("record_time"), "record_time", "text")).alias(
        "first"
    )
    earliest_df = (
        filter_required_key(notes, *ADMISSION_KEY)
        .groupBy(*ADMISSION_KEY)
        .agg(earliest_note)
    )
    return earliest_df.select(*ADMISSION_KEY, "first.record_time", "first.text")


def union_record_systems(
    legacy_notes: DataFrame, labels: DataFrame, notes: DataFrame
) -> DataFrame:
    """Union both record systems into one row per admission, with a common schema and age cap.

    `legacy_notes` holds the legacy system's labelled notes; `labels` and `notes` come from `get_latest_labels`
    and `get_earliest_notes` for the current system. IDs are unrelated between systems, so `source` is part
    of the key.
    """
    legacy_df = legacy_notes.withColumnsRenamed(
        {"in_hospital_outcome": "outcome", "record_date": "note_date"}
    )
    current_df = labels.join(notes, ADMISSION_KEY).withColumns(
        {"record_id": record_id(), "note_date": to_day(col("record_time"))}
    )
    capped_age = expr(f"if(age > {AGE_CAP}, {AGE_CAP}, age) AS age")
    return union_all(
        df.select(
            lit(source).alias("source"),
            "record_id",
            *ADMISSION_KEY,
            capped_age,
            "sex",
            "outcome",
            "note_date",
            "text",
        )
        for source, df in {"legacy": legacy_df, "current": current_df}.items()
    )
