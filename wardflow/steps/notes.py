"""Intermediate steps that build labelled documents from the legacy system's raw notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from wardflow.functions.text import clean_text
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY
from wardflow.operators.counts import filter_funnel
from wardflow.operators.dedup import dedup_keep_first, keep_top_ranked_rows
from wardflow.operators.documents import concat_notes, sort_by_priority
from wardflow.operators.selection import (
    filter_category,
    filter_required_key,
    filter_unflagged,
)
from wardflow.plans.build import open_study
from wardflow.plans.legacy import (
    NOTE_CATEGORIES,
    NOTE_DEDUP_KEYS,
    progress_notes,
    filter_usable_notes,
)


def _load_usable_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_notes(open_study(spark, data_dir).raw("legacy_notes"))


def renamed_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all legacy notes with standardized column names."""
    return progress_notes(open_study(spark, data_dir).raw("legacy_notes"))


def deduplicated_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notes on `NOTE_DEDUP_KEYS`, keeping the lowest `row_id`."""
    return dedup_keep_first(renamed_notes(spark, data_dir), NOTE_DEDUP_KEYS, "row_id")


def unflagged_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes that are not flagged as errors."""
    return filter_unflagged(renamed_notes(spark, data_dir), "iserror")


def clinician_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physician and nursing notes."""
    return filter_category(renamed_notes(spark, data_dir), "category", NOTE_CATEGORIES)


def notes_with_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notes that have an admission ID."""
    return filter_required_key(renamed_notes(spark, data_dir), "admission_id")


def note_funnel_without_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts remaining after each note filter when deduplication is skipped."""
    filters = {
        "loaded": lit(True),
        "unflagged": isnull("iserror"),
        "category": col("category").isin(*NOTE_CATEGORIES),
        "has_admission": isnotnull("admission_id"),
    }
    return filter_funnel(renamed_notes(spark, data_dir), filters)


def notes_sorted_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort usable notes into document order: by admission day, category priority and record time."""
    return sort_by_priority(
        _load_usable_notes(spark, data_dir),
        ADMISSION_DAY_KEY,
        "category",
        NOTE_CATEGORIES,
        "record_time",
    )


def notes_of_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual notes that make up each admission's first-day document."""
    return keep_top_ranked_rows(
        _load_usable_notes(spark, data_dir), ADMISSION_KEY, "record_date"
    )


def raw_first_day_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each admission's first-day notes into one document, without cleaning the text."""
    notes = notes_of_first_day(spark, data_dir)
    return concat_notes(
        notes, ADMISSION_DAY_KEY, "category", NOTE_CATEGORIES, "text", "record_time"
    )


def cleaned_note_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned text of each note."""
    notes = renamed_notes(spark, data_dir)
    return notes.select("row_id", "text", clean_text(notes["text"]).alias("cleaned"))


def admissions_with_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission time and document date for admissions with both demographics and a document."""
    df = open_study(spark, data_dir).legacy_labelled_notes()
    return df.select("record_id", "admission_time", "record_date")
