"""Streaming jobs that maintain the merged cohort and its extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from wardflow.incremental.cohort import CohortTable
from wardflow.operators.frames import union_all
from wardflow.plans.cohort import build_cohort_extract
from wardflow.streaming.feeds import create_append_writer, create_merge_writer, start


def start_cohort_extract_stream(
    stream_df: DataFrame,
    cohort: DataFrame,
    table_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stateless stream that appends the raw code table rows matching a static, saved cohort."""
    return start(
        create_append_writer(build_cohort_extract(stream_df, cohort), table_path),
        table_path,
        trigger_interval,
    )


def start_cohort_register_stream(
    events: DataFrame,
    notes: DataFrame,
    target: CohortTable,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges chart events and discharge notes into the cohort table.

    The two sources are joined in the target's saved tables. A stream-stream join would have to keep every
    chart row in state indefinitely and could not retract a match after a correction.
    """
    chart_df = events.select(
        "row_id",
        "subject_id",
        "hadm_id",
        "stay_id",
        "charttime",
        "itemid",
        "value",
        "valuenum",
    )
    notes_df = notes.select("note_id", "subject_id", "hadm_id", "charttime")

    def merge_batch(batch_df: DataFrame) -> None:
        target.merge(
            batch_df.filter(isnull("note_id")), batch_df.filter(isnotnull("note_id"))
        )

    return start(
        create_merge_writer(union_all([chart_df, notes_df]), merge_batch),
        target.table.path,
        trigger_interval,
    )
