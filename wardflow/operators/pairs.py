"""Exact co-occurrence counts that tolerate heavily skewed basket sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, count, desc, expr, when

from wardflow.operators.frames import union_all
from wardflow.operators.joins import splittable_join

# A basket with more candidate pairs than this is split across tasks.
PAIRS_PER_TASK = 1_000_000


def count_co_occurrences(
    left: DataFrame, right: DataFrame | None, min_count: int
) -> DataFrame:
    """Count the pairs of left and right items that co-occur in at least `min_count` baskets.

    Each side must have distinct `basket` and `item` rows and is scanned several times, so it should be
    materialized. If `right` is None, the items in `left` are paired with each other, smaller item first. Returns
    `left_item`, `right_item`, `pair_count`, and the per-item totals `left_count` and `right_count`.

    The largest `min_count - 1` baskets are excluded from candidate generation: any pair that reaches `min_count`
    must also occur in another basket, and their contribution is added back through a per-item lookup. If oversized
    baskets remain, infrequent items are pruned and baskets that are still oversized are salted into slices of about
    `PAIRS_PER_TASK` candidates. Candidates are aggregated map-side, so only the counts are shuffled.
    """
    right_df = left if right is None else right
    largest_baskets = (
        _count_pairs_per_basket(left, right_df)
        .orderBy(desc("pairs"), "basket")
        .take(min_count)
    )
    is_excluded = col("basket").isin(
        [row.basket for row in largest_baskets[: min_count - 1]]
    )
    left_totals = _aggregate_item_totals(left, is_excluded, "left")
    right_totals = _aggregate_item_totals(right_df, is_excluded, "right")

    left_items = left.filter(~is_excluded).withColumnRenamed("item", "left_item")
    right_items = right_df.filter(~is_excluded).withColumnRenamed("item", "right_item")
    if any(row.pairs > PAIRS_PER_TASK for row in largest_baskets[min_count - 1 :]):
        left_items = splittable_join(
            left_items,
            left_totals.filter(f"left_count >= {min_count}"),
            ["left_item"],
            "semi",
        )
        right_items = splittable_join(
            right_items,
            right_totals.filter(f"right_count >= {min_count}"),
            ["right_item"],
            "semi",
        )
        candidates = _salted_join(left_items, right_items)
    else:
        candidates = left_items.join(right_items, "basket")
    if right is None:
        candidates = candidates.filter("left_item < right_item")

    pairs = (
        candidates.groupBy("left_item", "right_item")
        .agg(count("*").alias("proposals"))
        .join(left_totals, "left_item")
        .join(right_totals, "right_item")
        .withColumn(
            "pair_count",
            expr("proposals + size(array_intersect(left_aside, right_aside))"),
        )
    )
    frequent_pairs = pairs.filter(col("pair_count") >= min_count)
    return frequent_pairs.select(
        "left_item", "right_item", "pair_count", "left_count", "right_count"
    )


def _count_pairs_per_basket(left: DataFrame, right: DataFrame) -> DataFrame:
    tagged_rows = union_all(
        [
            left.selectExpr("basket", "1 AS on_left"),
            right.selectExpr("basket", "1 AS on_right"),
        ]
    )
    return tagged_rows.groupBy("basket").agg(
        expr("double(count(on_left)) * count(on_right) AS pairs")
    )


def _aggregate_item_totals(df: DataFrame, is_excluded: Column, name: str) -> DataFrame:
    return df.groupBy(col("item").alias(f"{name}_item")).agg(
        count("*").alias(f"{name}_count"),
        collect_list(when(is_excluded, col("basket"))).alias(f"{name}_aside"),
    )


def _salted_join(left_items: DataFrame, right_items: DataFrame) -> DataFrame:
    """Join on basket, salting an oversized basket's left items into slices and replicating its right items to each."""
    oversized = _count_pairs_per_basket(left_items, right_items).filter(
        f"pairs > {PAIRS_PER_TASK}"
    )
    oversized = oversized.selectExpr(
        "basket", f"ceil(pairs / {PAIRS_PER_TASK}) AS slices"
    )
    salted_left = left_items.join(oversized, "basket", "left").selectExpr(
        "basket", "left_item", "pmod(xxhash64(left_item), coalesce(slices, 1)) AS slice"
    )
    replicated_right = right_items.join(oversized, "basket", "left").selectExpr(
        "basket",
        "right_item",
        "explode(sequence(0L, coalesce(slices, 1) - 1)) AS slice",
    )
    # A fixed partition count stops AQE from coalescing slices that are small in bytes but expensive to expand.
    num_partitions = int(
        left_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return salted_left.repartition(num_partitions, "basket", "slice").join(
        replicated_right, ["basket", "slice"]
    )
