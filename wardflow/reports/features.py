"""Reports on the daily panel and its features."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, when

from wardflow.features import FEATURES, Settings, charted
from wardflow.keys import ADMISSION_KEY, ADMISSION_DAY_KEY, STAY_KEY
from wardflow.operators.frames import create_literal_df, quoted, sql_string_literal
from wardflow.operators.history import count_rows_per_day, rank_days_desc
from wardflow.operators.quantiles import compute_exact_quantiles


def summarize_collapsed_history(
    wide_chart: DataFrame, stays: DataFrame, window: int = Settings.window
) -> DataFrame:
    """Report each admission's history cutoff date in the daily panel, and count the dates and rows collapsed."""
    stay_days = count_rows_per_day(wide_chart, STAY_KEY, "record_time").join(
        stays, STAY_KEY, "left_semi"
    )
    admission_days = stay_days.groupBy(*ADMISSION_DAY_KEY).agg(
        F.sum("row_count").alias("row_count")
    )
    rank = col("day_rank")
    return (
        rank_days_desc(admission_days, ADMISSION_KEY)
        .groupBy(*ADMISSION_KEY)
        .agg(
            count("*").alias("observed_dates"),
            F.min("record_date").alias("first_date"),
            F.max("record_date").alias("last_date"),
            F.max(when(rank > window, col("record_date"))).alias("split_date"),
            count_if(rank > window + 1).alias("folded_dates"),
            F.sum(when(rank > window + 1, col("row_count")).otherwise(0)).alias(
                "folded_rows"
            ),
        )
    )


def compute_missingness(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Count each charted feature's null rows and the admissions in which it is never or always measured."""
    feature_names = charted(features)
    admission_counts = panel.groupBy(*ADMISSION_KEY).agg(
        count("*").alias("days"),
        *(expr(f"count({quoted(name)}) AS {quoted(name)}") for name in feature_names),
    )
    stat_exprs = [
        f"""struct({sql_string_literal(name)} AS feature, coalesce(sum(days), 0) AS row_count,
            coalesce(sum(days - {quoted(name)}), 0) AS missing_rows,
            sum(days - {quoted(name)}) / sum(days) AS missing_share, count(*) AS admission_count,
            count_if({quoted(name)} = 0) AS never_measured, count_if({quoted(name)} = days) AS always_measured)"""
        for name in feature_names
    ]
    return admission_counts.agg(array(*map(expr, stat_exprs)).alias("lines")).select(
        inline("lines")
    )


def compute_trajectories(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's mean and exact quartiles by outcome and `days_back` from an admission's last row."""
    ranked = rank_days_desc(panel, ADMISSION_KEY).withColumn(
        "days_back", col("day_rank") - 1
    )
    unpivoted = ranked.unpivot(
        ["outcome", "days_back"], list(features), "feature", "value"
    )
    quartiles = {"p25": 0.25, "median_value": 0.5, "p75": 0.75}
    stats = compute_exact_quantiles(
        unpivoted, ["feature", "outcome", "days_back"], "value", quartiles
    )
    return stats.drop("min_value", "max_value")


def compute_correlations(
    panel: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the rows where both are non-null.

    The result is null if either feature is constant. This is checked with min and max because rounding
    error can produce a nonzero variance. Each task shuffles one partial aggregate per feature pair.
    """
    feature_names = sorted(features)
    vectors = panel.select(array(*feature_names).cast("array<double>").alias("row"))
    exploded = vectors.selectExpr("row", "posexplode(row) AS (a, x)").filter(
        "x IS NOT NULL"
    )
    value_pairs = exploded.selectExpr("a", "x", "posexplode(row) AS (b, y)").filter(
        "b > a AND y IS NOT NULL"
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations = value_pairs.groupBy("a", "b").agg(
        count("*").alias("row_count"),
        expr(
            f"CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN nanvl({pearson}, NULL) END AS correlation"
        ),
    )
    feature_pairs = [
        (*first, *second) for first, second in combinations(enumerate(feature_names), 2)
    ]
    pair_lookup = create_literal_df(
        panel.sparkSession,
        feature_pairs,
        "a int, feature_a string, b int, feature_b string",
    )
    return (
        pair_lookup.join(correlations, ["a", "b"], "left")
        .drop("a", "b")
        .fillna(0, ["row_count"])
    )
