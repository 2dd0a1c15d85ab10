"""Incremental tables built from chart events. Each `merge` accepts new, late-arriving and corrected raw rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardflow.features import Settings
from wardflow.functions.times import to_day
from wardflow.incremental.state import (
    PATIENT_SHARDS,
    StateTable,
    shard_by_month,
    shard_by_patient,
)
from wardflow.keys import ADMISSION_KEY, STAY_TIME_KEY, READING_KEY, STAY_DAY_KEY
from wardflow.operators.dedup import dedup_keep_last
from wardflow.operators.frames import quoted, sql_string_literal
from wardflow.operators.reshape import pivot_last
from wardflow.operators.selection import filter_valid_value
from wardflow.plans.chart import extract_chart_entries, get_pivot_variables
from wardflow.plans.panel import build_daily_series, aggregate_stay_days
from wardflow.sources.dictionary import ItemDictionary


class ReadingsTable:
    """Incrementally maintained table of valid readings.

    An invalid latest entry is stored with a null value as a tombstone, so an older valid entry that
    arrives late cannot restore the reading. A merge therefore never has to read existing rows.
    """

    def __init__(self, spark: SparkSession, state_dir: str, dictionary: ItemDictionary):
        self.dictionary = dictionary
        self.table = StateTable(
            spark,
            f"{state_dir}/last_entries",
            READING_KEY,
            shard_by_month("record_time"),
            precedence="row_id",
        )

    def merge(self, events: DataFrame) -> None:
        """Insert, update and delete readings based on a batch of chart events."""
        entries = extract_chart_entries(events, self.dictionary).select(
            *READING_KEY, "value", "row_id"
        )
        self.table.merge(dedup_keep_last(entries, READING_KEY, "row_id"))

    def read(self) -> DataFrame:
        """Return the current valid readings."""
        return filter_valid_value(self.table.read(), ["value"]).drop("row_id")


class ChartChangeLog:
    """Append-only log of each batch's latest value and row id per stay, timestamp and variable.

    Any stay day can be recomputed from this log. The dictionary must not change between batches.
    """

    def __init__(self, spark: SparkSession, state_dir: str, dictionary: ItemDictionary):
        self.dictionary = dictionary
        self.variables = get_pivot_variables(dictionary)
        self.table = StateTable(
            spark, f"{state_dir}/chart_moments", sharding=shard_by_month("record_date")
        )

    def add(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Append a batch and return the affected stay days and their readings, with one column per variable.

        Only the months present in the batch are scanned, and only the affected days are deduplicated, so
        adding a day to a very long stay reprocesses just that day.
        """
        is_initial_load = not self.table.exists()
        row_id_cols = {name: quoted(f"{name}_row_id") for name in self.variables}
        max_row_id_exprs = [
            expr(
                f"max(row_id) FILTER (WHERE variable = {sql_string_literal(name)}) AS {column}"
            )
            for name, column in row_id_cols.items()
        ]
        value_cols = dict.fromkeys(self.variables, "value")
        entries = extract_chart_entries(events, self.dictionary)
        pivoted = pivot_last(
            entries,
            STAY_TIME_KEY,
            "variable",
            value_cols,
            "row_id",
            skip_nulls=False,
            also=max_row_id_exprs,
        )
        readings = self.table.append(
            pivoted.withColumn("record_date", to_day(pivoted["record_time"]))
        )
        affected_days = readings.select(*STAY_DAY_KEY).distinct()
        if not is_initial_load:
            history = self.table.read(only=affected_days)
            latest_exprs = [
                expr(f"max_by({quoted(name)}, {column}) AS {quoted(name)}")
                for name, column in row_id_cols.items()
            ]
            readings = history.groupBy(*STAY_DAY_KEY, "record_time").agg(*latest_exprs)
        return affected_days, filter_valid_value(readings, self.variables)


class PanelTable:
    """Incrementally maintained numeric daily panel for a static table of labelled `stays`.

    Collapsing days to fit the window is lossy, and a correction that deletes a day can bring an older one
    back into the window. The per-day aggregates are therefore persisted too: a merge recomputes the affected
    days, then rebuilds the series for their admissions.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stays: DataFrame,
        dictionary: ItemDictionary,
        window: int = Settings.window,
        shards: int = PATIENT_SHARDS,
    ):
        self.stays = stays
        self.window = window
        self.log = ChartChangeLog(spark, state_dir, dictionary)
        self.days = StateTable(
            spark, f"{state_dir}/stay_days", STAY_DAY_KEY, shard_by_patient(shards)
        )
        self.table = StateTable(
            spark,
            f"{state_dir}/current_daily_panel",
            ADMISSION_KEY,
            shard_by_patient(shards),
        )

    def merge(self, events: DataFrame) -> DataFrame:
        """Merge a batch of chart events and return the affected stay days.

        If the window has changed since the last merge, the whole panel is rebuilt.
        """
        affected_days, readings = self.log.add(events)
        self.days.merge(aggregate_stay_days(readings), affected_days)
        if self.table.settings() == {"window": self.window}:
            self.refresh(affected_days)
        else:
            self.table.replace(self._fold(self.days.read()), {"window": self.window})
        return affected_days

    def refresh(self, admissions: DataFrame) -> None:
        """Rebuild the daily series for the given admissions, also picking up any updated stay labels."""
        admissions = admissions.select(*ADMISSION_KEY).distinct()
        self.table.merge(self._fold(self.days.read(only=admissions)), admissions)

    def read(self) -> DataFrame:
        """Return the current daily panel."""
        return self.table.read()

    def _fold(self, stay_days: DataFrame) -> DataFrame:
        return build_daily_series(self.stays, stay_days, window=self.window)
