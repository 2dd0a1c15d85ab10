"""Suggest an admission's primary diagnosis from the words in its discharge text.

There are tens of thousands of codes, too many for a dense code-by-word matrix. The model is instead
a sparse table of word-to-code weights, so it is fitted with aggregations and applied with a join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, expr, row_number

from wardflow.functions.codes import record_id
from wardflow.keys import ADMISSION_KEY
from wardflow.models.inputs import WORDS
from wardflow.operators.frames import union_all
from wardflow.operators.joins import splittable_join
from wardflow.plans.cohort import semi_join_cohort
from wardflow.plans.treatments import extract_codes

MAX_SUGGESTIONS = 5

# Additive smoothing: down-weight rare words by adding this pseudocount to their record counts.
_SMOOTHING = 3
# Weights are stored as integer millionths, so sums and ties do not depend on summation order.
_WEIGHT_SCALE = 1_000_000
# Token appended to every text. It matches the most frequent codes, which pad short suggestion lists.
_BIAS_TOKEN = ""


def build_diagnosis_examples(
    cohort: DataFrame, notes: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Return the `main_code` and retained note text of each cohort admission that has a primary diagnosis."""
    main_codes = (
        extract_codes(diagnoses)
        .filter("seq_num = 1")
        .groupBy(*ADMISSION_KEY)
        .agg(F.min("code").alias("main_code"))
    )
    examples = semi_join_cohort(main_codes, cohort).join(notes, ADMISSION_KEY)
    return examples.select(
        record_id().alias("record_id"), "patient_id", "main_code", "text"
    )


def fit_word_weights(
    train_df: DataFrame,
    min_records: int = 2,
    min_lift: float = 2.0,
    min_gain: float = 0.02,
) -> DataFrame:
    """Fit the model as a table of `word`, `code`, `weight` and the code's number of training `records`.

    A word-code pair is kept if it occurs in at least `min_records` records, has a lift of at least `min_lift`, and the
    word raises the code's probability by at least `min_gain`. Probabilities sum to 1, so a word maps to at most
    `1 / min_gain` codes.
    """
    total_records = train_df.count()
    code_counts = train_df.groupBy(col("main_code").alias("code")).agg(
        count("*").alias("records")
    )
    code_words = train_df.selectExpr(
        "main_code AS code", f"explode(array_distinct({WORDS})) AS word"
    )
    pair_counts = code_words.groupBy("word", "code").agg(count("*").alias("together"))
    associations = (
        pair_counts.withColumn(
            "uses", F.sum("together").over(Window.partitionBy("word"))
        )
        .filter(col("together") >= min_records)
        .join(code_counts, "code")
        .withColumn("by_chance", expr(f"uses * (records / {total_records})"))
        .withColumn("gain", expr(f"(together - by_chance) / (uses + {_SMOOTHING})"))
        .filter(f"together >= {min_lift} * by_chance AND gain >= {min_gain}")
    )
    top_codes = code_counts.orderBy(desc("records"), "code").limit(MAX_SUGGESTIONS)
    return union_all(
        [
            associations.selectExpr(
                "word", "code", f"bigint(gain * {_WEIGHT_SCALE}) AS weight", "records"
            ),
            top_codes.selectExpr(
                f"'{_BIAS_TOKEN}' AS word", "code", "0L AS weight", "records"
            ),
        ]
    )


def suggest_codes(weights: DataFrame, df: DataFrame) -> DataFrame:
    """Add `suggested_codes` to rows with `record_id` and `text`: the top codes in descending order of score."""
    words = df.selectExpr(
        "record_id", f"explode(array_append({WORDS}, '{_BIAS_TOKEN}')) AS word"
    )
    weighted_words = splittable_join(
        words.groupBy("record_id", "word").count(), weights, ["word"]
    )
    scores = weighted_words.groupBy("record_id", "code", "records").agg(
        expr("sum(count * weight) AS score")
    )
    rank_window = Window.partitionBy("record_id").orderBy(
        desc("score"), desc("records"), "code"
    )
    suggestions = (
        scores.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= MAX_SUGGESTIONS)
        .groupBy("record_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, code))).code AS suggested_codes"
            )
        )
    )
    joined = df.join(suggestions, "record_id", "left")
    return joined.withColumn("suggested_codes", coalesce("suggested_codes", array()))
