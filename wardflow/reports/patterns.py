"""Co-occurrence patterns among the diagnoses and drugs of the cohort's admissions.

The inputs are materialized results of `build_cohort_baskets`, as each is read several times.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, size, sort_array

from wardflow.operators.frames import create_literal_df
from wardflow.operators.graph import connected_components
from wardflow.operators.pairs import count_co_occurrences
from wardflow.reports.cohort import cohort_size

# Patterns found in fewer admissions than this are treated as noise.
MIN_ADMISSIONS = 3

_MAX_BROADCAST_CODES = 100_000


def compute_diagnosis_drug_lift(
    diagnoses: DataFrame,
    drugs: DataFrame,
    cohort: DataFrame,
    min_admissions: int = MIN_ADMISSIONS,
) -> DataFrame:
    """Compute each diagnosis-drug pair's admission count and `lift` (observed / expected under independence)."""
    pairs = count_co_occurrences(diagnoses, drugs, min_admissions)
    pairs = pairs.toDF("code", "drug_name", "pair_count", "code_count", "drug_count")
    numerator = col("pair_count").cast("double") * cohort_size(cohort)
    return pairs.withColumn("lift", numerator / expr("double(code_count) * drug_count"))


def mine_frequent_itemsets(
    diagnoses: DataFrame,
    min_support: Fraction = Fraction(1, 200),
    min_admissions: int = MIN_ADMISSIONS,
) -> DataFrame:
    """Find all code itemsets that meet `min_support` and `min_admissions`, using parallel FP-growth.

    Infrequent codes are pruned before each admission's codes are collected into an array. At most
    (mean codes per admission) / `min_support` codes can be frequent, which bounds the row size.
    """
    spark = diagnoses.sparkSession
    row_count, basket_count = diagnoses.selectExpr(
        "count(*)", "count(DISTINCT basket)"
    ).first()
    min_count = max(min_admissions, math.ceil(basket_count * min_support))
    if basket_count < min_count:
        itemsets = create_literal_df(spark, [], "items array<string>, freq bigint")
    else:
        frequent_codes = (
            diagnoses.groupBy("item")
            .agg(count("*").alias("uses"))
            .filter(col("uses") >= min_count)
        )
        if row_count / min_count <= _MAX_BROADCAST_CODES:
            frequent_codes = broadcast(frequent_codes)
        joined = diagnoses.join(frequent_codes, "item", "left")
        baskets = joined.groupBy("basket").agg(
            expr("collect_list(item) FILTER (WHERE uses > 0) AS items")
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Subtract 0.5 so that floating-point error in the support ratio cannot raise the count threshold.
        itemsets = (
            FPGrowth(
                minSupport=(min_count - 0.5) / basket_count,
                numPartitions=num_partitions,
            )
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        sort_array("items").alias("codes"),
        size("items").alias("set_size"),
        col("freq").alias("admission_count"),
        (col("freq") / basket_count).alias("support"),
    )


def cluster_diagnosis_codes(
    diagnoses: DataFrame,
    inverse_min_jaccard: int = 10,
    min_admissions: int = MIN_ADMISSIONS,
) -> DataFrame:
    """Assign each diagnosis code to a cluster, identified by its smallest code.

    Clusters are connected components. Two codes share an edge when they co-occur in at least `min_admissions`
    admissions and their Jaccard similarity is at least 1 / `inverse_min_jaccard`.
    """
    pairs = count_co_occurrences(diagnoses, None, min_admissions)
    edges = pairs.filter(
        col("pair_count") * inverse_min_jaccard
        >= expr("left_count + right_count - pair_count")
    )
    components = connected_components(edges, "left_item", "right_item").toDF(
        "code", "group_code"
    )
    component_sizes = components.groupBy("group_code").agg(
        count("*").alias("group_size")
    )
    code_counts = diagnoses.groupBy(col("item").alias("code")).agg(
        count("*").alias("admission_count")
    )
    return code_counts.join(
        components.join(component_sizes, "group_code"), "code", "left"
    ).selectExpr(
        "code",
        "admission_count",
        "coalesce(group_code, code) AS group_code",
        "coalesce(group_size, 1) AS group_size",
    )
