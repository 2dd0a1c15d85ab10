"""Exact order statistics for groups of any size.

Spark's `percentile` and `cume_dist` process an entire group in one task. This module first counts the
frequency of each distinct value, then computes cumulative counts over value-range buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull

from wardflow.operators.ordered import add_running_aggregates

# Buckets have equal width on a log scale, so they work for any unit. The shift exceeds the absolute logarithm
# of any finite, nonzero double, so negative and positive values never share a bucket.
_BLOCKS_PER_LOG_UNIT = 8192
_LOG_SHIFT = 750


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return one row per key and distinct non-null `value`, with its counts.

    `copies` is the value's frequency, `at_most` its cumulative count and `at_most_overall` the group total.
    """
    non_null_df = df.filter(isnotnull(column))
    histogram = non_null_df.groupBy(*keys, col(column).alias("value")).agg(
        count("*").alias("copies")
    )
    bucket = expr(
        f"coalesce(sign(value) * rint((ln(abs(value)) + {_LOG_SHIFT}) * {_BLOCKS_PER_LOG_UNIT}), 0)"
    )
    return add_running_aggregates(
        histogram, keys, ["value"], bucket, "sum", {"at_most": col("copies")}
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `value_count`, `min_value`, `mean_value`, `max_value` and the named quantiles for each key.

    Keys with only null values are omitted. Quantile p is linearly interpolated at position (count - 1) * p
    of the sorted values.
    """
    return (
        compute_cumulative_counts(df, keys, column)
        .groupBy(*keys)
        .agg(
            expr("sum(copies) AS value_count"),
            expr("min(value) AS min_value"),
            expr("sum(value * copies) / sum(copies) AS mean_value"),
            expr("max(value) AS max_value"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )


def _interpolate_quantile(probability: float) -> Column:
    position = f"(at_most_overall - 1) * double({probability})"
    lower = f"min(value) FILTER (WHERE at_most > floor({position}))"
    upper = f"min(value) FILTER (WHERE at_most > ceil({position}))"
    weight = f"max({position} % 1)"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
