"""Intermediate steps that build the daily panel from the wide chart table."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.features import (
    GCS_COMPONENTS,
    GCS_TOTAL,
    COMPUTED_VOCABULARIES,
    PANEL_LABELS,
    Settings,
)
from wardflow.functions.times import to_day
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY, STAY_KEY
from wardflow.operators.history import (
    collapse_history,
    count_rows_per_day,
    join_cutoff,
    get_nth_latest_day,
    rank_days_desc,
)
from wardflow.operators.joins import splittable_join
from wardflow.operators.reshape import one_hot
from wardflow.operators.selection import project_features
from wardflow.plans.build import open_study
from wardflow.plans.panel import join_stay_events, aggregate_stay_days


def chart_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart event's timestamp and derived record date."""
    df = open_study(spark, data_dir).raw("chart_events")
    return df.select(
        "row_id", "charttime", to_day(df["charttime"]).alias("record_date")
    )


def labelled_chart_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join wide chart rows to labelled stays, adding each stay's ICU entry time and labels."""
    study = open_study(spark, data_dir)
    return join_stay_events(study.stay_labels(), study.wide_chart())


def stay_day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's last value per stay and date, before combining stays or collapsing history."""
    return aggregate_stay_days(open_study(spark, data_dir).wide_chart())


def entry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the `labelled_chart_events` rows for each source date of an admission's daily series."""
    study = open_study(spark, data_dir)
    events = splittable_join(
        study.wide_chart(), study.stay_context(), STAY_KEY, "left_semi"
    )
    return count_rows_per_day(events, ADMISSION_KEY, "record_time")


def ranked_entry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank `entry_days` within each admission, latest first."""
    return rank_days_desc(entry_days(spark, data_dir), ADMISSION_KEY)


def split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's cutoff date: the latest of its `entry_days` outside the window, if any."""
    return get_nth_latest_day(
        entry_days(spark, data_dir), ADMISSION_KEY, Settings.window + 1
    )


def entry_days_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each admission's cutoff date to its `entry_days`."""
    days = entry_days(spark, data_dir)
    return join_cutoff(
        days,
        get_nth_latest_day(days, ADMISSION_KEY, Settings.window + 1),
        ADMISSION_KEY,
    )


def folded_entry_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each `entry_days` row to the date it is aggregated under when history is collapsed."""
    return collapse_history(entry_days(spark, data_dir), ADMISSION_KEY, Settings.window)


def computed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode only the capillary refill flag and GCS total in the numeric daily panel."""
    return one_hot(open_study(spark, data_dir).daily_panel(), COMPUTED_VOCABULARIES)


def gcs_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, label and Glasgow Coma Scale (GCS) columns from the daily panel."""
    panel = open_study(spark, data_dir).daily_panel()
    return project_features(
        panel, [*ADMISSION_DAY_KEY, *PANEL_LABELS], [*GCS_COMPONENTS, GCS_TOTAL]
    )
