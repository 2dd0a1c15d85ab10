"""K-means phenotypes and nearest neighbours of ICU stays, based on percentile ranks of first-day vital signs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardflow.models.inputs import adding
from wardflow.operators.frames import union_all
from wardflow.operators.joins import splittable_join
from wardflow.operators.nearest import find_nearest_neighbours
from wardflow.operators.quantiles import compute_cumulative_counts
from wardflow.sources.scratch import materialize

VITAL_SIGNS = (
    "heart_rate",
    "mean_bp",
    "respiratory_rate",
    "oxygen_saturation",
    "temperature",
)
RANK_COLUMNS = [f"{name}_rank" for name in VITAL_SIGNS]


def compute_vital_ranks(vitals: DataFrame) -> DataFrame:
    """For each stay and vital sign, compute the fraction of stays with an equal or lower last first-day value.

    Ranking puts all vital signs on one scale and limits the effect of outliers. Missing vital signs default to 0.5.
    """
    last_values = materialize(
        vitals.selectExpr("stay_id", "variable", "last_value AS value")
    )
    readings = last_values.filter(col("variable").isin(*VITAL_SIGNS))
    ranked = splittable_join(
        readings,
        compute_cumulative_counts(readings, ["variable"], "value"),
        ["variable", "value"],
    )
    rank_exprs = [
        expr(
            f"coalesce(max(at_most / at_most_overall) FILTER (WHERE variable = '{name}'), 0.5) AS {name}_rank"
        )
        for name in VITAL_SIGNS
    ]
    return (
        union_all([ranked, last_values.select("stay_id")])
        .groupBy("stay_id")
        .agg(*rank_exprs)
    )


def fit_phenotypes(points: DataFrame, num_clusters: int = 6) -> PipelineModel:
    """Fit a k-means model that adds `phenotype`, the index of the nearest of at most `num_clusters` centroids."""
    if points.isEmpty():
        return PipelineModel([adding("0 AS phenotype")])
    stages = [
        VectorAssembler(inputCols=RANK_COLUMNS, outputCol="features"),
        KMeans(k=num_clusters, predictionCol="phenotype", seed=1, maxIter=30, tol=5e-3),
    ]
    return Pipeline(stages=stages).fit(points)


def find_nearest_stays(
    ranks: DataFrame, stays: DataFrame, k: int = 10, approx_factor: float = 1.19
) -> DataFrame:
    """Find each stay's `k` nearest stays from other patients, with their outcomes.

    The n-th neighbour is at most `approx_factor` times as far away as the exact n-th neighbour.
    """
    points = materialize(
        ranks.join(stays.select("stay_id", "patient_id", "outcome"), "stay_id")
    )
    outcomes = points.selectExpr(
        "stay_id AS neighbour", "outcome AS neighbour_outcome"
    ).hint("shuffle_hash")
    neighbours = find_nearest_neighbours(
        points, "stay_id", "patient_id", RANK_COLUMNS, k, approx_factor
    )
    return splittable_join(neighbours, outcomes, ["neighbour"]).selectExpr(
        "stay_id",
        "neighbour_no",
        "neighbour AS neighbour_stay_id",
        "distance",
        "neighbour_outcome",
    )
