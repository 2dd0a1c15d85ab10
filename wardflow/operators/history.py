"""Operators that limit a time series to its latest observed days. Days without observations are not counted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    greatest,
    isnotnull,
    when,
)

from wardflow.functions.times import to_day


def count_rows_per_day(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the `row_count` for each key and observed `record_date`.

    Each key has at most one row per calendar day, so a window over the result is safe even for skewed keys.
    """
    dated = df.filter(isnotnull(time_col)).withColumn(
        "record_date", to_day(col(time_col))
    )
    return dated.groupBy(*keys, "record_date").agg(count("*").alias("row_count"))


def rank_days_desc(
    daily_df: DataFrame, keys: Sequence[str], date_col: str = "record_date"
) -> DataFrame:
    """Add `day_rank` to a daily table, where 1 is the key's latest day."""
    return daily_df.withColumn(
        "day_rank", dense_rank().over(Window.partitionBy(*keys).orderBy(desc(date_col)))
    )


def get_nth_latest_day(
    daily_df: DataFrame, keys: Sequence[str], n: int, date_col: str = "record_date"
) -> DataFrame:
    """Return each key's n-th latest day as `split_date`, omitting keys with fewer than `n` days."""
    nth_day = rank_days_desc(daily_df, keys, date_col).filter(col("day_rank") == n)
    return nth_day.select(*keys, col(date_col).alias("split_date"))


def join_cutoff(df: DataFrame, cutoffs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join each key's `split_date`, which is null for keys with too little history."""
    return df.join(cutoffs, list(keys), "left")


def collapse_history(
    daily_df: DataFrame,
    keys: Sequence[str],
    window_days: int,
    date_col: str = "record_date",
) -> DataFrame:
    """For each key, set all days older than the latest `window_days` to the most recent of those older dates.

    The original date is preserved in `observed_date`.
    """
    split_date = F.max(when(col("day_rank") > window_days, col(date_col))).over(
        Window.partitionBy(*keys)
    )
    ranked = rank_days_desc(daily_df, keys, date_col)
    return ranked.withColumns(
        {"observed_date": col(date_col), date_col: greatest(date_col, split_date)}
    ).drop("day_rank")
