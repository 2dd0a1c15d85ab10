"""Time series reports on vital sign readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, unix_date, when

from wardflow.functions.times import to_epoch_day, to_day
from wardflow.keys import ADMISSION_KEY, STAY_KEY
from wardflow.operators.ordered import asof_join, add_running_aggregates
from wardflow.operators.reshape import pivot_last

HYPOTENSION_MAP_THRESHOLD = 65


def compute_rolling_stats(readings: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute statistics over the trailing `window_days` calendar days per admission, variable and charted date.

    Readings are pre-aggregated by day, so the window frame holds at most one row per date while still
    weighting every reading equally.
    """
    keys = [*ADMISSION_KEY, "variable"]
    daily = readings.groupBy(
        *keys, to_day(readings["record_time"]).alias("record_date")
    ).agg(
        count("*").alias("readings"),
        F.sum("value").alias("total"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    rolling_window = (
        Window.partitionBy(*keys).orderBy("day_no").rangeBetween(1 - window_days, 0)
    )
    return daily.withColumn("day_no", unix_date("record_date")).select(
        *keys,
        "record_date",
        F.sum("readings").over(rolling_window).alias("reading_count"),
        count("*").over(rolling_window).cast("int").alias("observed_dates"),
        F.min("lowest").over(rolling_window).alias("min_value"),
        (
            F.sum("total").over(rolling_window) / F.sum("readings").over(rolling_window)
        ).alias("mean_value"),
        F.max("highest").over(rolling_window).alias("max_value"),
    )


def summarize_stay_readings(readings: DataFrame) -> DataFrame:
    """Compute the reading count and the min, mean, max, first and last value per stay and variable."""
    return readings.groupBy("patient_id", "stay_id", "variable").agg(
        count("*").alias("reading_count"),
        F.min("value").alias("min_value"),
        avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
        min_by("value", "record_time").alias("first_value"),
        max_by("value", "record_time").alias("last_value"),
    )


def find_episodes_below_threshold(
    readings: DataFrame, threshold: float = HYPOTENSION_MAP_THRESHOLD
) -> DataFrame:
    """Find each stay's episodes of consecutive readings below `threshold`, for a single variable.

    Low readings are grouped by their next recovery time, computed as a running minimum in reverse time order.
    """
    time = readings["record_time"]
    recovery = {"recovery_time": when(readings["value"] >= threshold, time)}
    with_recovery = add_running_aggregates(
        readings, STAY_KEY, [time.desc()], to_epoch_day(time), "min", recovery
    )
    episodes = (
        with_recovery.filter(col("value") < threshold)
        .groupBy(*STAY_KEY, "recovery_time")
        .agg(
            F.min("record_time").alias("start_time"),
            F.max("record_time").alias("end_time"),
            count("*").alias("reading_count"),
            F.min("value").alias("lowest_value"),
        )
    )
    return episodes.select(
        *STAY_KEY,
        "start_time",
        "end_time",
        "reading_count",
        "lowest_value",
        "recovery_time",
    )


def join_readings_asof_order_start(
    prescriptions: DataFrame, readings: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Join each prescription to its admission's latest reading of each variable as of the order start time."""
    value_columns = dict.fromkeys(variables, "value")
    pivoted = pivot_last(
        readings, [*ADMISSION_KEY, "record_time"], "variable", value_columns, "stay_id"
    )
    prescription_columns = [*ADMISSION_KEY, "pharmacy_id", "drug", "starttime"]
    joined = asof_join(
        prescriptions.select(*prescription_columns),
        pivoted,
        ADMISSION_KEY,
        "starttime",
        "record_time",
        variables,
    )
    return joined.select(
        *prescription_columns,
        *(column for name in variables for column in (name, f"{name}_time")),
    )
