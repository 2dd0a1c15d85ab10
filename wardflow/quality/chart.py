"""Data quality audits of chart events: which rows become readings, which are rejected, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    when,
)

from wardflow.features import GCS_COMPONENTS
from wardflow.functions.coma import label_to_score
from wardflow.functions.numbers import finite_or_null
from wardflow.functions.times import to_day
from wardflow.keys import STAY_TIME_KEY, READING_KEY, STAY_KEY, STAY_DAY_KEY
from wardflow.operators.counts import filter_funnel
from wardflow.operators.quantiles import compute_exact_quantiles
from wardflow.plans.chart import join_item_dictionary, normalize_measurements, readings
from wardflow.sources.dictionary import ItemDictionary
from wardflow.sources.scratch import materialize

_KEYS_NOT_NULL = " AND ".join(f"{key} IS NOT NULL" for key in STAY_TIME_KEY)


def compute_item_coverage(events: DataFrame, items: DataFrame) -> DataFrame:
    """Classify each item in the events or dictionary as mapped, unmapped or unused, and report its usage."""
    per_stay = events.groupBy("itemid", "subject_id", "stay_id").agg(
        count("*").alias("rows"),
        F.min("charttime").alias("since"),
        F.max("charttime").alias("until"),
    )
    usage = per_stay.groupBy("itemid").agg(
        F.sum("rows").alias("row_count"),
        count_distinct("subject_id").alias("patient_count"),
        count_distinct("stay_id").alias("stay_count"),
        F.min("since").alias("first_time"),
        F.max("until").alias("last_time"),
    )
    status = (
        when(isnull("variable"), "unmapped")
        .when(isnull("row_count"), "unused")
        .otherwise("mapped")
    )
    count_cols = ["row_count", "patient_count", "stay_count"]
    coverage = usage.join(items, "itemid", "full").select(
        "itemid",
        "variable",
        "label",
        status.alias("status"),
        *count_cols,
        "first_time",
        "last_time",
    )
    return coverage.fillna(0, count_cols)


def audit_gcs_scores(events: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Report each GCS label's score and how often the source `valuenum` is missing or differs from it."""
    gcs_events = join_item_dictionary(events, dictionary.only(*GCS_COMPONENTS)).filter(
        "raw_value != ''"
    )
    scored = gcs_events.select(
        "itemid",
        "variable",
        gcs_events["raw_value"].alias("value_text"),
        expr("array_contains(choices.text, raw_value) IS TRUE AS known"),
        label_to_score(gcs_events["raw_value"], gcs_events["choices"]).alias("score"),
        finite_or_null(gcs_events["valuenum"]).alias("number"),
    )
    return scored.groupBy("itemid", "variable", "value_text", "known", "score").agg(
        count("*").alias("row_count"),
        expr("count_if(number IS NULL) AS no_number_count"),
        expr(
            "count_if(number IS NOT NULL AND number IS DISTINCT FROM score) AS mismatch_count"
        ),
    )


def profile_units(entries: DataFrame) -> DataFrame:
    """Compute the range and exact median of the converted readings per item and source unit."""
    unit_readings = readings(
        entries.withColumn("unit", coalesce("valueuom", lit(""))),
        carry=["itemid", "unit"],
    )
    keys = ["itemid", "unit", "variable"]
    return compute_exact_quantiles(
        unit_readings, keys, "value", {"median_value": 0.5}
    ).selectExpr(
        *keys, "value_count AS reading_count", "min_value", "median_value", "max_value"
    )


def compute_event_funnel(events: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Count the rows and patients remaining after each step from raw events to readings, in a single scan."""
    normalized = normalize_measurements(
        join_item_dictionary(events, dictionary, "left")
    )
    groups = normalized.groupBy(*READING_KEY).agg(
        count("*").alias("entries"), expr("max_by(value IS NOT NULL, row_id) AS valid")
    )
    steps = {
        "loaded": lit(True),
        "mapped": isnotnull("variable"),
        "keyed": expr(_KEYS_NOT_NULL),
        "deduplicated": lit(True),
        "valid": groups["valid"],
    }
    weights = dict.fromkeys(("loaded", "mapped", "keyed"), groups["entries"])
    return filter_funnel(groups, steps, weights, patient="patient_id")


def find_rejected_rows(events: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Return the mapped rows that yield no reading, with the rejection reason and any superseding row ID.

    Only the few reading keys that have duplicates are joined back to the events.
    """
    normalized = normalize_measurements(join_item_dictionary(events, dictionary))
    grouped = normalized.filter(_KEYS_NOT_NULL).groupBy(*READING_KEY)
    key_stats = grouped.agg(
        F.max("row_id").alias("last_row_id"), count("*").alias("entries")
    )
    duplicate_keys = materialize(key_stats.filter("entries > 1").drop("entries"))
    reason_sql = f"""CASE WHEN NOT ({_KEYS_NOT_NULL}) THEN 'missing_key' WHEN row_id < last_row_id THEN 'superseded'
        WHEN value IS NULL THEN 'invalid_value' END AS reason"""
    classified = normalized.join(duplicate_keys, READING_KEY, "left").selectExpr(
        "row_id",
        "itemid",
        "variable",
        "raw_value",
        reason_sql,
        "nullif(last_row_id, row_id) AS winner_row_id",
    )
    return classified.filter("reason IS NOT NULL")


def find_conflicting_entries(entries: DataFrame) -> DataFrame:
    """Find reading keys with conflicting values; `kept_value` is null when the last entry is invalid."""
    groups = entries.groupBy(*READING_KEY).agg(
        count("*").alias("entry_count"),
        size(collect_set("itemid")).cast("long").alias("item_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        max_by("value", "row_id").alias("kept_value"),
        count("value").alias("valid_count"),
    )
    return groups.filter(
        "min_value < max_value OR valid_count BETWEEN 1 AND entry_count - 1"
    ).drop("valid_count")


def audit_reading_times(readings: DataFrame, stays: DataFrame) -> DataFrame:
    """Count the readings before, during and after each stay, or as undecided if its interval is invalid.

    Time of day matters only on the ICU entry and exit dates; other days are classified by date alone.
    The join key therefore includes the date, which reduces skew by spreading a long stay over many tasks.
    """
    stays = stays.selectExpr(
        *STAY_KEY, "icu_in", "icu_out", "(icu_in <= icu_out) IS TRUE AS decided"
    )
    boundary_days = stays.filter("decided").withColumn(
        "record_date",
        expr("explode(array_distinct(array(date(icu_in), date(icu_out))))"),
    )
    daily_counts = (
        readings.withColumn("record_date", to_day(readings["record_time"]))
        .join(boundary_days, STAY_DAY_KEY, "left")
        .groupBy(*STAY_DAY_KEY)
        .agg(
            count("*").alias("readings"),
            expr("count_if(record_time < icu_in) AS early"),
            expr("count_if(record_time > icu_out) AS late"),
        )
    )
    totals = (
        stays.join(daily_counts, STAY_KEY, "left")
        .groupBy(*STAY_KEY, "decided")
        .agg(
            F.sum("readings").alias("reading_count"),
            expr(
                "sum(if(decided AND record_date < date(icu_in), readings, early)) AS before_count"
            ),
            expr(
                "sum(if(decided AND record_date > date(icu_out), readings, late)) AS after_count"
            ),
        )
        .fillna(0, ["reading_count", "before_count", "after_count"])
    )
    return totals.selectExpr(
        "stay_id",
        "reading_count",
        "before_count",
        "if(decided, reading_count - before_count - after_count, 0) AS inside_count",
        "after_count",
        "if(decided, 0, reading_count) AS undecided_count",
    )
