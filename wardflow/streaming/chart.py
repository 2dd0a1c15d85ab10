"""Streaming jobs for chart events. Each takes a streaming DataFrame of raw chart rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.times import to_day
from wardflow.incremental.chart import PanelTable, ReadingsTable
from wardflow.incremental.state import StateTable, shard_by_patient
from wardflow.keys import STAY_KEY
from wardflow.operators.selection import filter_required_key, filter_valid_value
from wardflow.plans.chart import (
    extract_chart_entries,
    join_item_dictionary,
    normalize_measurements,
)
from wardflow.sources.dictionary import ItemDictionary
from wardflow.streaming.feeds import create_merge_writer, start

LATEST_VITALS_KEYS = [*STAY_KEY, "variable"]
CHART_VOLUME_KEYS = ["chart_date", "variable"]
LATE_AFTER_HOURS = 24


def start_chart_stream(
    events: DataFrame, target: ReadingsTable | PanelTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that applies inserts, updates and deletes to the readings or daily panel table."""
    return start(create_merge_writer(events, target.merge), target.table.path, every)


def latest_vitals(events: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Return the latest valid entry and the valid entry count per stay and variable.

    Invalid entries are ignored here so that a data entry error cannot clear a value on a ward dashboard.
    """
    valid_df = filter_valid_value(extract_chart_entries(events, dictionary), ["value"])
    latest_df = valid_df.groupBy(*LATEST_VITALS_KEYS).agg(
        F.max(struct("record_time", "row_id", "value")).alias("latest"),
        count("*").alias("entry_count"),
    )
    return latest_df.select(
        *LATEST_VITALS_KEYS,
        "latest.record_time",
        "latest.value",
        "latest.row_id",
        "entry_count",
    )


def charting_load(events: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Count total, invalid and late entries per chart date and variable."""
    timestamped_df = filter_required_key(events, "charttime")
    normalized_df = normalize_measurements(
        join_item_dictionary(timestamped_df, dictionary, "left")
    )
    flagged_df = normalized_df.select(
        to_day(normalized_df["record_time"]).alias("chart_date"),
        expr("coalesce(variable, 'unmapped') AS variable"),
        expr("variable IS NOT NULL AND value IS NULL AS invalid"),
        expr(f"storetime > record_time + INTERVAL {LATE_AFTER_HOURS} HOURS AS late"),
    )
    return flagged_df.groupBy(*CHART_VOLUME_KEYS).agg(
        count("*").alias("entry_count"),
        count_if("invalid").alias("invalid_count"),
        count_if("late").alias("late_count"),
    )


def follow_latest_vitals(
    events: DataFrame,
    dictionary: ItemDictionary,
    table_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream `latest_vitals` into a `StateTable`. Streaming state is one small row per stay and variable."""
    vitals_table = StateTable(
        events.sparkSession, table_path, LATEST_VITALS_KEYS, shard_by_patient()
    )
    return start(
        create_merge_writer(latest_vitals(events, dictionary), vitals_table.merge),
        table_path,
        every,
    )


def follow_charting_load(
    events: DataFrame,
    dictionary: ItemDictionary,
    table_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream `charting_load` into a `StateTable`. A few state partitions suffice at any input volume."""
    volume_table = StateTable(events.sparkSession, table_path, CHART_VOLUME_KEYS)
    return start(
        create_merge_writer(charting_load(events, dictionary), volume_table.merge),
        table_path,
        every,
    )
