"""Streaming jobs for notes from the current and legacy record systems."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardflow.incremental.notes import CleanNoteTable, FirstDayNoteTable
from wardflow.streaming.feeds import create_merge_writer, start


def start_notes_stream(
    notes: DataFrame,
    target: CleanNoteTable | FirstDayNoteTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the cleaned discharge notes or the legacy first-day documents.

    Notes are deduplicated against the saved table. A streaming `dropDuplicates` would keep every note ID in
    state indefinitely and shuffle all duplicates of a note, including their text, to a single task.
    """
    return start(
        create_merge_writer(notes, target.merge), target.table.path, trigger_interval
    )
