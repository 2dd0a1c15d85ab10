"""Tables derived from one set of source records, exposed as lazy DataFrames."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from wardflow.features import Settings
from wardflow.functions.coma import choices_literal
from wardflow.keys import ADMISSION_KEY, ID_COLUMN_RENAMES, STAY_KEY
from wardflow.plans.chart import (
    extract_chart_entries,
    find_stays_with_readings,
    filter_first_24_hours,
    readings,
    pivot_chart_events,
)
from wardflow.plans.cohort import (
    clean_notes,
    get_latest_labels,
    merge_panel_and_notes,
    semi_join_cohort,
)
from wardflow.plans.legacy import build_labelled_notes
from wardflow.plans.panel import (
    build_daily_series,
    build_one_hot_series,
    aggregate_stay_days,
)
from wardflow.plans.stays import join_stay_context, build_labelled_stays
from wardflow.sources.dictionary import ItemDictionary
from wardflow.sources.records import Records, read_mapping
from wardflow.sources.scratch import materialize

STAY_SOURCES = ("icu_stays", "admissions", "patients")
CHART_SOURCES = ("chart_events", "chart_items")
LEGACY_SOURCES = ("legacy_notes", "legacy_admissions", "legacy_patients")


class Study:
    """Derives each table from the raw records, so that Spark reads only what a report needs.

    `Build` serves the same tables from saved copies, which suits running many reports on a large chart events table.
    """

    def __init__(self, records: Records, settings: Settings = Settings()):
        self.spark = records.spark
        self.records = records
        self.settings = settings

    def raw(self, table: str) -> DataFrame:
        """Read a raw table with its original column names."""
        return self._items() if table == "chart_items" else self.records.read(table)

    def source(self, table: str) -> str | None:
        """Return a raw table's source path, or None for the standard item dictionary."""
        custom_dictionary = self.settings.dictionary
        return (
            custom_dictionary.path
            if custom_dictionary and table == "chart_items"
            else self.records.path(table)
        )

    def _items(self) -> DataFrame:
        custom_dictionary = self.settings.dictionary
        items = (
            read_mapping(self.spark, custom_dictionary)
            if custom_dictionary
            else self.records.read("chart_items")
        )
        for component, scores in (self.settings.scores or {}).items():
            choices = when(
                items["variable"] == component, choices_literal(scores)
            ).otherwise(items["choices"])
            items = items.withColumn("choices", choices)
        return items

    def keyed(self, table: str) -> DataFrame:
        """Read a raw table with its ID columns renamed to `patient_id` and `admission_id`."""
        return self.raw(table).withColumnsRenamed(ID_COLUMN_RENAMES)

    @cached_property
    def dictionary(self) -> ItemDictionary:
        """The item dictionary, read once per study."""
        return ItemDictionary(self.raw("chart_items"))

    def stay_context(self) -> DataFrame:
        """Return the stays eligible for labelling, with all stay, admission and patient columns."""
        return join_stay_context(*map(self.raw, STAY_SOURCES))

    def stay_labels(self) -> DataFrame:
        """Return one row per ICU stay with its outcome labels."""
        return build_labelled_stays(
            *map(self.raw, STAY_SOURCES), self.settings.horizon_days
        )

    def entries(self, *variables: str) -> DataFrame:
        """Return the chart entries for the given variables (all by default)."""
        dictionary = self.dictionary.only(*variables) if variables else self.dictionary
        return extract_chart_entries(self.raw("chart_events"), dictionary)

    def readings(self, *variables: str) -> DataFrame:
        """Return the valid readings for the given variables (all by default)."""
        return readings(self.entries(*variables))

    def first_day_readings(self) -> DataFrame:
        """Return the readings from each labelled stay's first 24 hours, filtering before deduplication."""
        return readings(filter_first_24_hours(self.entries(), self.stay_context()))

    def wide_chart(self) -> DataFrame:
        """Pivot the chart entries to one row per stay and timestamp, with one column per feature."""
        return pivot_chart_events(
            self.entries(),
            self.dictionary,
            self.settings.features,
            self.settings.one_hot,
        )

    def daily_panel(self) -> DataFrame:
        """Return the labelled daily series for each admission."""
        return self._daily_panel(self.stay_labels(), self.wide_chart())

    def _daily_panel(self, stays: DataFrame, wide_chart: DataFrame) -> DataFrame:
        settings = self.settings
        if settings.one_hot:
            return build_one_hot_series(stays, wide_chart, self.dictionary, settings)
        stay_days = aggregate_stay_days(wide_chart, settings.features)
        return build_daily_series(
            stays, stay_days, settings.features, settings.window, settings.stay_columns
        )

    def notes(self) -> DataFrame:
        """Return the cleaned discharge notes."""
        return clean_notes(self.raw("discharge_notes"))

    def multimodal_panel(self) -> DataFrame:
        """Return the daily series merged with the discharge notes."""
        return merge_panel_and_notes(self.daily_panel(), self.notes(), self.settings)

    def legacy_labelled_notes(self) -> DataFrame:
        """Return the legacy first-day documents with demographics and mortality."""
        return build_labelled_notes(*map(self.raw, LEGACY_SOURCES))

    def charted_admissions(self) -> DataFrame:
        """Return the keys of admissions that have a daily series, without building the series."""
        stays = self.stay_context().join(
            find_stays_with_readings(self.entries()), STAY_KEY, "left_semi"
        )
        return stays.select(*ADMISSION_KEY).distinct()

    def noted_admissions(self) -> DataFrame:
        """Return the keys of admissions that have a discharge note, without reading the text column."""
        return self.keyed("discharge_notes").select(*ADMISSION_KEY).distinct()

    @cached_property
    def cohort(self) -> DataFrame:
        """The admissions in the multimodal panel.

        Materialized once because reports join it several times. This also lets Spark broadcast it
        when it is small, and split skewed join partitions when it is not.
        """
        return materialize(
            semi_join_cohort(self.charted_admissions(), self.noted_admissions())
        )

    @cached_property
    def labelled_cohort(self) -> DataFrame:
        """Like `cohort`, with the labels and demographics of each admission's latest day."""
        return materialize(
            semi_join_cohort(
                get_latest_labels(self.daily_panel()), self.noted_admissions()
            )
        )
