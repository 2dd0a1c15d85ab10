"""Predict the risk of a binary `label` from numeric features, text or both, using penalised logistic regression."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from wardflow.features import FEATURES
from wardflow.functions.codes import record_id
from wardflow.keys import ADMISSION_KEY
from wardflow.models.inputs import WORDS, adding, robust_scaling
from wardflow.operators.dedup import dedup_keep_first
from wardflow.operators.reshape import last_non_null
from wardflow.sources.scratch import materialize

DAY_PREDICTORS = ("age", "sex", *FEATURES)
COURSE_PREDICTORS = (*DAY_PREDICTORS, *(f"average_{name}" for name in FEATURES))

# Every word is a predictor, however rare. Hashing them into this many buckets bounds the model size.
NUM_HASH_FEATURES = 1 << 17
_MAX_ITERATIONS = 40

# L2 penalties relative to the summed log loss. Text models have thousands of features and need the stronger one.
_NUMERIC_PENALTY = 5.0
_TEXT_PENALTY = 100.0


def build_first_day_examples(panel: DataFrame) -> DataFrame:
    """Return each admission's earliest daily row, with its outcome as `label`."""
    daily_rows = panel.selectExpr(
        *ADMISSION_KEY, "record_date", "outcome AS label", *DAY_PREDICTORS
    )
    return dedup_keep_first(daily_rows, ADMISSION_KEY, "record_date").drop(
        "record_date"
    )


def build_readmission_examples(panel: DataFrame, notes: DataFrame) -> DataFrame:
    """Return each cohort admission's last and average features and retained note text, with readmission as `label`."""
    averages = [expr(f"avg({name}) AS average_{name}") for name in FEATURES]
    label = max_by("readmission", "record_date").alias("label")
    summary = last_non_null(
        panel, ADMISSION_KEY, DAY_PREDICTORS, "record_date", also=[*averages, label]
    )
    return summary.join(notes.select(*ADMISSION_KEY, "text"), ADMISSION_KEY).withColumn(
        "record_id", record_id()
    )


def fit_risk(
    train_df: DataFrame,
    numeric_cols: Sequence[str] = (),
    text: bool = False,
    num_buckets: int = NUM_HASH_FEATURES,
) -> PipelineModel:
    """Fit a risk model on `numeric_cols` and, if `text` is set, a binary bag of words from the `text` column.

    If `train_df` does not contain both classes, the model predicts a constant risk.
    """
    row_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return PipelineModel(
            [adding(f"{(positive_count + 1) / (row_count + 2)}D AS risk")]
        )

    scaled_exprs = robust_scaling(train_df, numeric_cols)
    feature_exprs = (
        scaled_exprs | {"words": WORDS, "text_size": "ln(1 + length(text))"}
        if text
        else scaled_exprs
    )
    stages = [
        adding(
            *(f"{expression} AS {name}" for name, expression in feature_exprs.items())
        )
    ]
    input_cols = list(scaled_exprs)
    if text:
        stages.append(
            HashingTF(
                inputCol="words",
                outputCol="word_flags",
                numFeatures=num_buckets,
                binary=True,
            )
        )
        input_cols += ["text_size", "word_flags"]
    stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
    # VectorAssembler stores a name for every feature. Strip that metadata so it is not sent to each training task.
    examples = materialize(
        PipelineModel(stages)
        .transform(train_df)
        .withMetadata("features", {})["label", "features"]
    )
    penalty = _TEXT_PENALTY if text else _NUMERIC_PENALTY
    regression = LogisticRegression(
        regParam=penalty / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    return PipelineModel([*stages, regression.fit(examples)])


def score_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of label 1."""
    scored = model.transform(df)
    if "risk" not in scored.columns:
        scored = scored.withColumn("risk", vector_to_array(scored["probability"])[1])
    return scored.select(*df.columns, "risk")
