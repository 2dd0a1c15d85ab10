"""Approximate aggregates with known error bounds, from fixed-size sketches mergeable across tasks and years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    year,
)

from wardflow.operators.frames import union_all
from wardflow.plans.treatments import extract_drug_names

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Tracking this many items overestimates a count by less than 0.05% of all rows.
_MAX_ITEMS_TRACKED = 6000
# Per-task sketches are first merged into this many groups, which bounds the fan-in of the final merge.
_MERGE_GROUPS = 256


def build_yearly_sketches(events: DataFrame) -> DataFrame:
    """Compute the exact row count and HyperLogLog sketches of patients and admissions per chart item and year."""
    return (
        events.filter("charttime IS NOT NULL")
        .groupBy("itemid", year("charttime").alias("year"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("subject_id", _REGISTER_BITS).alias("patients"),
            hll_sketch_agg("hadm_id", _REGISTER_BITS).alias("admissions"),
        )
    )


def estimate_distinct_counts(yearly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per item for each year and 'all' years, using only `build_yearly_sketches` output."""
    overall = yearly_sketches.groupBy("itemid").agg(
        lit("all").alias("period"),
        F.sum("row_count").alias("row_count"),
        hll_union_agg("patients").alias("patients"),
        hll_union_agg("admissions").alias("admissions"),
    )
    return union_all(
        [yearly_sketches.withColumn("period", format_string("%04d", "year")), overall]
    ).select(
        "itemid",
        "period",
        "row_count",
        hll_sketch_estimate("patients").alias("patient_estimate"),
        hll_sketch_estimate("admissions").alias("admission_estimate"),
    )


def estimate_reading_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate each variable's percentiles. Each estimate is an actual reading close to the target rank."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summary = readings.groupBy("variable").agg(
        lit(list(percentiles)).alias("percent"),
        count("*").alias("reading_count"),
        estimates.alias("estimate"),
    )
    exploded = summary.select(
        "variable", "reading_count", inline(arrays_zip("percent", "estimate"))
    )
    return exploded.select("variable", "percent", "reading_count", "estimate")


def estimate_frequent_drugs(
    prescriptions: DataFrame, inverse_min_support: int = 200
) -> DataFrame:
    """Find drugs in at least 1 / `inverse_min_support` of prescription rows, using a frequent-items sketch.

    Counts are never underestimated, so there are no false negatives. Drugs just below the threshold may be
    included as false positives.
    """
    partial_sketches = (
        extract_drug_names(prescriptions)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(drug_name, {_MAX_ITEMS_TRACKED}) AS names"),
        )
    )
    # Grouping by a constant gives no row for empty input, where merging zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(names, {_MAX_ITEMS_TRACKED}) AS names"),
    )
    top_k = merged.selectExpr(
        "total_rows", f"inline(approx_top_k_estimate(names, {_MAX_ITEMS_TRACKED}))"
    )
    return top_k.filter(f"count * {inverse_min_support} >= total_rows").selectExpr(
        "item AS drug_name", "count AS row_estimate", "total_rows"
    )
