"""Predict ICU length of stay from the first 24 hours, using ridge regression on the log-transformed length."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, log

from wardflow.features import FEATURES, charted
from wardflow.functions.numbers import finite_or_null
from wardflow.models.inputs import adding, robust_scaling

_STATISTICS = ("mean_value", "last_value", "reading_count")
_VITAL_FEATURES = {
    f"{name}_{statistic}": (name, statistic)
    for name in charted(FEATURES)
    for statistic in _STATISTICS
}
_PENALTY = 3.0
_DEFAULT_STAY_HOURS = 48.0


def build_stay_examples(vitals: DataFrame, stays: DataFrame) -> DataFrame:
    """Return one row per stay that has a positive length and first-day `vitals`, with a column per statistic."""
    pivot_exprs = [
        expr(f"max({statistic}) FILTER (WHERE variable = '{variable}') AS {name}")
        for name, (variable, statistic) in _VITAL_FEATURES.items()
    ]
    valid_stays = stays.filter(finite_or_null(stays["los_hours"]) > 0).select(
        "stay_id", "patient_id", "los_hours", "age", "sex"
    )
    return valid_stays.join(vitals.groupBy("stay_id").agg(*pivot_exprs), "stay_id")


def fit_stay_length(train_df: DataFrame) -> PipelineModel:
    """Fit a model that adds `predicted_hours`, clipped to the range of stay lengths in the training data."""
    train_df = train_df.withColumn("label", log("los_hours"))
    row_count, min_hours, max_hours = train_df.selectExpr(
        "count(*)", "min(los_hours)", "max(los_hours)"
    ).first()
    if min_hours == max_hours:
        return PipelineModel(
            [adding(f"{min_hours or _DEFAULT_STAY_HOURS}D AS predicted_hours")]
        )

    scaled_exprs = robust_scaling(train_df, ["age", "sex", *_VITAL_FEATURES])
    stages = [
        adding(
            *(f"{expression} AS {name}" for name, expression in scaled_exprs.items())
        ),
        VectorAssembler(inputCols=list(scaled_exprs), outputCol="features"),
        LinearRegression(
            regParam=_PENALTY / row_count, standardization=False, solver="normal"
        ),
        adding(
            f"least(greatest(exp(prediction), {min_hours}D), {max_hours}D) AS predicted_hours"
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
