"""Reports on ICU drug exposure and medication reconciliation against discharge notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, regexp_extract_all

from wardflow.functions.codes import record_id
from wardflow.functions.text import clean_text
from wardflow.functions.times import SECONDS_PER_HOUR
from wardflow.keys import ADMISSION_KEY, STAY_KEY
from wardflow.operators.frames import union_all
from wardflow.operators.intervals import compute_interval_coverage, overlap_join
from wardflow.operators.joins import splittable_join
from wardflow.plans.cohort import semi_join_cohort
from wardflow.plans.treatments import extract_drug_names
from wardflow.sources.scratch import materialize


def compute_drug_exposure(prescriptions: DataFrame, stays: DataFrame) -> DataFrame:
    """Compute the hours covered by at least one active order, per stay and drug."""
    order_bounds = ("starttime", "stoptime")
    stay_bounds = ("icu_in", "icu_out")
    orders = extract_drug_names(prescriptions).select(
        *ADMISSION_KEY, "drug_name", *order_bounds
    )
    icu_orders = overlap_join(
        orders,
        stays.select(*STAY_KEY, *stay_bounds),
        ADMISSION_KEY,
        order_bounds,
        stay_bounds,
    )
    return compute_interval_coverage(
        icu_orders, ["stay_id", "drug_name"], "overlap_start", "overlap_end"
    ).selectExpr(
        "stay_id",
        "drug_name",
        "interval_count AS order_rows",
        "first_start",
        "last_end AS last_stop",
        f"double(covered_seconds) / {SECONDS_PER_HOUR} AS exposure_hours",
    )


def reconcile_medications(
    prescriptions: DataFrame, notes: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Count the prescription rows and raw `notes` that name each drug, per cohort admission.

    `status` shows whether the drug was prescribed, mentioned or both. Mentions are found by splitting notes
    into word n-grams, with n taken from the token counts of the drug names, and semi-joining on those names.
    """
    drug_tokens = (
        prescriptions.select("drug")
        .distinct()
        .withColumn("words", _tokenize("drug"))
        .filter("size(words) > 0")
    )
    drug_names = materialize(
        drug_tokens.selectExpr(
            "drug", "array_join(words, ' ') AS drug_name", "size(words) AS length"
        )
    )
    ngram_lengths = [
        length for (length,) in drug_names.select("length").distinct().collect()
    ]
    order_counts = (
        semi_join_cohort(prescriptions, cohort)
        .groupBy(*ADMISSION_KEY, "drug")
        .agg(count("*").alias("order_rows"))
    )

    note_tokens = semi_join_cohort(notes, cohort).select(
        *ADMISSION_KEY, "note_id", _tokenize("text").alias("words")
    )
    ngrams_sql = "array_distinct(transform(words, (word, at) -> array_join(slice(words, at + 1, length), ' ')))"
    candidates = note_tokens.withColumn(
        "length", explode(lit(ngram_lengths).cast("array<int>"))
    )
    candidates = candidates.selectExpr(
        *ADMISSION_KEY, "note_id", f"explode({ngrams_sql}) AS drug_name"
    )
    mentions = splittable_join(
        candidates, drug_names, ["drug_name"], "left_semi"
    ).distinct()

    combined = union_all(
        [splittable_join(order_counts, drug_names, ["drug"]), mentions]
    )
    counts = combined.groupBy(record_id().alias("record_id"), "drug_name").agg(
        expr("coalesce(sum(order_rows), 0) AS order_rows"),
        count("note_id").alias("note_count"),
    )
    status = "CASE WHEN note_count = 0 THEN 'prescribed_only' WHEN order_rows = 0 THEN 'mentioned_only' ELSE 'both' END"
    return counts.withColumn("status", expr(status))


def _tokenize(column_name: str) -> Column:
    return regexp_extract_all(clean_text(col(column_name)), lit(r"[\p{L}\p{N}]+"), 0)
