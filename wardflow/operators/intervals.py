"""Time interval operators. Time is split into bins, so a key's intervals are compared only with nearby ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from wardflow.functions.times import to_epoch_day, elapsed_seconds

# Join bins wrap around at this count, which caps row explosion for end dates such as the year 9999.
_BIN_CYCLE = 1024


def _time_bin(timestamp: Column, bin_days: int) -> Column:
    return floor(to_epoch_day(timestamp) / bin_days)


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_interval: tuple[str, str],
    right_interval: tuple[str, str],
    bin_days: int = 7,
) -> DataFrame:
    """Join rows on `keys` where their intervals overlap for a positive duration; add `overlap_start` and `overlap_end`.

    Rows are joined on the time bins they span, and a pair is kept only in the bin where its overlap starts,
    so no deduplication is needed. Apart from `keys`, column names must differ between the two sides.
    """

    def explode_bins(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        first_bin = _time_bin(col(start_col), bin_days)
        last_bin = least(
            _time_bin(col(end_col), bin_days), first_bin + (_BIN_CYCLE - 1)
        )
        binned = df.filter(col(start_col) < col(end_col)).withColumn(
            "_cell", explode(sequence(first_bin, last_bin))
        )
        return binned.withColumn("_cell", pmod("_cell", _BIN_CYCLE))

    pairs = explode_bins(left, *left_interval).join(
        explode_bins(right, *right_interval), [*keys, "_cell"]
    )
    start = greatest(left_interval[0], right_interval[0])
    end = least(left_interval[1], right_interval[1])
    is_start_bin = pmod(_time_bin(start, bin_days), _BIN_CYCLE) == col("_cell")
    return (
        pairs.filter((start < end) & is_start_bin)
        .withColumns({"overlap_start": start, "overlap_end": end})
        .drop("_cell")
    )


def compute_interval_coverage(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, bin_days: int = 7
) -> DataFrame:
    """Compute the length of the union of each key's intervals. No interval may end before it starts.

    Returns `interval_count`, `first_start`, `last_end` and `covered_seconds`. Uses a sweep line: each interval becomes
    two events regardless of length, and a running count of open intervals shows where the union starts or ends.
    Within a bin, that can only happen at the bin's minimum count, so bins are aggregated independently and only
    their totals are combined per key.
    """
    endpoints = explode(create_map(lit(1), start_col, lit(-1), end_col)).alias(
        "step", "at"
    )
    events = df.select(*keys, endpoints).groupBy(*keys, "at")
    events = events.agg(
        F.sum("step").alias("change"), count_if(col("step") > 0).alias("opened")
    )
    bin_window = Window.partitionBy(*keys, "_cell")
    binned = events.withColumn("_cell", _time_bin(col("at"), bin_days))
    binned = binned.withColumn("open", F.sum("change").over(bin_window.orderBy("at")))
    binned = binned.withColumn("lowest", least(F.min("open").over(bin_window), lit(0)))
    epoch_seconds = elapsed_seconds(expr("timestamp_ntz'1970-01-01'"), col("at"))
    bin_totals = binned.groupBy(*keys, "_cell", "lowest").agg(
        F.sum(
            epoch_seconds
            * expr("tinyint(open = lowest) - tinyint(open - change = lowest)")
        ).alias("seconds"),
        *(F.sum(name).alias(name) for name in ("change", "opened")),
        F.min("at").alias("since"),
        F.max("at").alias("until"),
    )
    open_at_bin_start = F.sum("change").over(
        Window.partitionBy(*keys).orderBy("_cell")
    ) - col("change")
    return (
        bin_totals.withColumn("carried", open_at_bin_start)
        .groupBy(*keys)
        .agg(
            F.sum("opened").alias("interval_count"),
            F.min("since").alias("first_start"),
            F.max("until").alias("last_end"),
            expr("sum(seconds) FILTER (WHERE carried + lowest = 0) AS covered_seconds"),
        )
    )
