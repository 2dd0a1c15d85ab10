"""Data quality audit of legacy note deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
)

from wardflow.keys import ADMISSION_DAY_KEY
from wardflow.operators.selection import filter_required_key
from wardflow.plans.legacy import NOTE_CATEGORIES, NOTE_DEDUP_KEYS, progress_notes
from wardflow.sources.scratch import materialize


def find_notes_dropped_by_dedup(notes: DataFrame) -> DataFrame:
    """Find the usable notes dropped because a note with a lower `row_id` has the same deduplication key.

    `same_text` flags harmless duplicates, and `moment_lost` flags cases where the retained note is unusable.
    Text is compared by SHA-256 digest, so it is read once and never shuffled.
    """
    is_usable = isnull("iserror") & coalesce(
        col("category").isin(*NOTE_CATEGORIES), lit(False)
    )
    hashed_notes = materialize(
        filter_required_key(
            progress_notes(notes), "admission_id", "record_date"
        ).select(
            "row_id",
            struct(*NOTE_DEDUP_KEYS).alias("moment"),
            is_usable.alias("usable"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )
    groups = hashed_notes.groupBy("moment").agg(
        expr("min(struct(row_id, usable, digest)) AS kept"), count("*").alias("filings")
    )
    duplicate_keys = materialize(groups.filter("filings > 1"))
    dropped_notes = (
        hashed_notes.filter("usable")
        .join(duplicate_keys, "moment")
        .filter("row_id > kept.row_id")
    )
    return dropped_notes.selectExpr(
        "row_id",
        *(f"moment.{key}" for key in ADMISSION_DAY_KEY),
        "kept.row_id AS kept_row_id",
        "digest <=> kept.digest AS same_text",
        "NOT kept.usable AS moment_lost",
    )
