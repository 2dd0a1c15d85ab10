"""Incremental tables built from batches of clinical notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.incremental.state import StateTable, shard_by_month, shard_by_patient
from wardflow.keys import ADMISSION_KEY, ID_COLUMN_RENAMES
from wardflow.operators.selection import filter_required_key
from wardflow.plans.cohort import clean_notes
from wardflow.plans.legacy import build_first_day_documents, filter_usable_notes
from wardflow.sources.scratch import materialize


class CleanNoteTable:
    """Cleaned discharge notes, deduplicated regardless of how late a duplicate arrives."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.table = StateTable(
            spark,
            f"{state_dir}/current_discharge_notes",
            sharding=shard_by_month("record_time"),
        )

    def merge(self, notes: DataFrame) -> None:
        """Append new notes. Duplicates share the original's timestamp, so only the batch's months are scanned."""
        new_notes = notes.select(
            "note_id", *ID_COLUMN_RENAMES, "charttime", "text"
        ).distinct()
        if self.table.exists():
            existing_notes = self.table.read(
                near=notes.selectExpr("charttime AS record_time")
            )
            new_notes = new_notes.join(existing_notes, "note_id", "left_anti")
        self.table.append(
            clean_notes(new_notes, "note_id").select(
                "note_id", *ADMISSION_KEY, "record_time", "text"
            )
        )

    def read(self) -> DataFrame:
        """Return the deduplicated notes from all batches merged so far."""
        return self.table.read()


class FirstDayNoteTable:
    """Incrementally maintained table of each admission's first-day document.

    All notes are retained, including unusable ones: a late-arriving note can supersede a stored one, which
    may move the first day to any later date or leave the admission without a document.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.log = StateTable(
            spark, f"{state_dir}/progress_notes", sharding=shard_by_month("chartdate")
        )
        self.table = StateTable(
            spark,
            f"{state_dir}/current_first_day_notes",
            ADMISSION_KEY,
            shard_by_patient(),
        )

    def merge(self, notes: DataFrame) -> None:
        """Rebuild the documents of the admissions affected by `notes`.

        First days are computed without reading the text column. Text is then read only from the matching month shards.
        """
        new_notes = self.log.append(filter_required_key(notes, "hadm_id", "chartdate"))
        affected_keys = new_notes.select(*ID_COLUMN_RENAMES).distinct()
        first_days = (
            filter_usable_notes(self.log.read(only=affected_keys))
            .groupBy(*ADMISSION_KEY)
            .agg(F.min("record_date"))
        )
        first_day_notes = self.log.read(
            only=materialize(first_days.toDF(*ID_COLUMN_RENAMES, "chartdate"))
        )
        self.table.merge(
            build_first_day_documents(first_day_notes),
            affected_keys.withColumnsRenamed(ID_COLUMN_RENAMES),
        )

    def read(self) -> DataFrame:
        """Return the current first-day documents."""
        return self.table.read()
