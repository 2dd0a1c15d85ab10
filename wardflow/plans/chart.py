"""Transform bedside chart events into normalized readings and the wide chart table.

An *entry* is a chart event that matches a dictionary item, with its unit-converted value. A *reading* is
the last entry recorded for a stay, time and variable. If that entry is invalid there is no reading,
because a correction supersedes earlier entries.

Shuffle keys include the time as well as the stay to avoid skew from long stays, and duplicate entries
are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, when

from wardflow.features import GCS_COMPONENTS, GCS_TOTAL, FEATURES, charted
from wardflow.functions.coma import gcs_component, gcs_total, label_to_score
from wardflow.functions.numbers import parse_numeric
from wardflow.functions.times import to_day
from wardflow.functions.units import (
    capillary_refill_flag,
    height_cm,
    temperature_celsius,
    weight_kg,
)
from wardflow.keys import (
    ID_COLUMN_RENAMES,
    STAY_TIME_KEY,
    READING_KEY,
    STAY_KEY,
    STAY_DAY_KEY,
)
from wardflow.operators.dedup import dedup_keep_last
from wardflow.operators.joins import splittable_join
from wardflow.operators.reshape import pivot_last
from wardflow.operators.selection import (
    filter_required_key,
    filter_valid_value,
    project_features,
)
from wardflow.sources.dictionary import ItemDictionary
from wardflow.sources.scratch import materialize

WIDE_KEYS = ["patient_id", "record_time", "admission_id", "stay_id"]


def join_item_dictionary(
    events: DataFrame, dictionary: ItemDictionary, how: str = "inner"
) -> DataFrame:
    """Join chart events to their item's `variable`, `label` and `choices`, and standardize the column names."""
    column_mapping = ID_COLUMN_RENAMES | {
        "charttime": "record_time",
        "value": "raw_value",
    }
    return dictionary.join(events, how).withColumnsRenamed(column_mapping)


def normalize_measurements(df: DataFrame) -> DataFrame:
    """Add `value`: the numeric measurement in the variable's standard unit, or null. Ranges are not validated."""
    df = df.withColumn("_number", parse_numeric(df["raw_value"]))
    variable, raw_value, numeric_value, label = (
        df[name] for name in ("variable", "raw_value", "_number", "label")
    )
    value = (
        when(variable.isin(*GCS_COMPONENTS), gcs_component(raw_value, df["valuenum"]))
        .when(variable == "capillary_refill", capillary_refill_flag(raw_value))
        .when(variable == "temperature", temperature_celsius(numeric_value, label))
        .when(variable == "weight", weight_kg(numeric_value, label))
        .when(variable == "height", height_cm(numeric_value, label))
        .otherwise(numeric_value)
    )
    return df.withColumn("value", value).drop("_number")


def extract_chart_entries(events: DataFrame, dictionary: ItemDictionary) -> DataFrame:
    """Return entries with non-null stay and time keys, including those with invalid values. Supports streaming."""
    return normalize_measurements(
        filter_required_key(join_item_dictionary(events, dictionary), *STAY_TIME_KEY)
    )


def readings(entries: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep the last entry per stay, time and variable if its value is valid, passing through its `carry` columns."""
    latest_entries = dedup_keep_last(
        entries.select(*READING_KEY, "value", "row_id", *carry), READING_KEY, "row_id"
    )
    return filter_valid_value(latest_entries, ["value"]).drop("row_id")


def find_stays_with_readings(entries: DataFrame) -> DataFrame:
    """Return the stays that have at least one reading, without shuffling all chart events.

    A stay's final entry for a variable cannot be superseded, so a valid one guarantees a reading. Full
    deduplication is only needed for the rare stays in which every variable's final entry is invalid.
    """
    variable_flags = entries.groupBy(*STAY_KEY, "variable").agg(
        expr("max_by(value IS NOT NULL, row_id) AS certain"),
        expr("count(value) > 0 AS possible"),
    )
    stays = materialize(
        variable_flags.filter("possible")
        .groupBy(*STAY_KEY)
        .agg(F.max("certain").alias("certain"))
    )
    confirmed_stays, candidate_stays = (
        stays.filter(condition).select(*STAY_KEY)
        for condition in ("certain", "NOT certain")
    )
    if candidate_stays.isEmpty():
        return confirmed_stays
    candidate_readings = readings(
        splittable_join(entries, materialize(candidate_stays), STAY_KEY, "left_semi")
    )
    return confirmed_stays.unionByName(candidate_readings.select(*STAY_KEY).distinct())


def filter_first_24_hours(df: DataFrame, stays: DataFrame) -> DataFrame:
    """Keep the entries or readings recorded in the 24 hours starting at their stay's `icu_in`.

    The window spans up to two dates. Including the date in the join key reduces skew from long stays.
    """
    stay_dates = stays.selectExpr(
        *STAY_KEY,
        "icu_in",
        "explode(array(date(icu_in), date_add(date(icu_in), 1))) AS record_date",
    )
    joined_df = df.withColumn("record_date", to_day(df["record_time"])).join(
        stay_dates, STAY_DAY_KEY
    )
    first_day_df = joined_df.filter(
        "record_time >= icu_in AND record_time < icu_in + INTERVAL 24 HOURS"
    )
    return first_day_df.drop("record_date", "icu_in")


def get_pivot_variables(
    dictionary: ItemDictionary, features: Sequence[str] = FEATURES
) -> list[str]:
    """Return the charted features, GCS components and all other dictionary variables.

    A reading of any of these produces a row in the wide chart, even if it is not a selected feature.
    """
    return list(
        dict.fromkeys([*charted(features), *GCS_COMPONENTS, *dictionary.variables()])
    )


def pivot_chart_events(
    entries: DataFrame,
    dictionary: ItemDictionary,
    features: Sequence[str] = FEATURES,
    one_hot: bool = False,
) -> DataFrame:
    """Pivot entries to one row per stay and time that has a reading, with one column per feature.

    Deduplication and pivoting share a single aggregation, so the events are shuffled once. With `one_hot`,
    the GCS components hold their text labels. Aggregating strings requires a sort, so those components
    are pivoted separately and joined to the numeric columns without an additional shuffle.
    """
    variables = get_pivot_variables(dictionary, features)
    value_columns = {
        name: "value" for name in variables if not (one_hot and name in GCS_COMPONENTS)
    }
    numeric_df = (
        entries.filter(~entries["variable"].isin(*GCS_COMPONENTS))
        if one_hot
        else entries
    )
    wide_df = pivot_last(
        numeric_df,
        STAY_TIME_KEY,
        "variable",
        value_columns,
        "row_id",
        skip_nulls=False,
        also=[count("*")],
    )
    if one_hot:
        wide_df = wide_df.join(
            _aggregate_gcs_labels(entries), STAY_TIME_KEY, "full"
        ).fillna({GCS_TOTAL: 0.0})
    else:
        wide_df = wide_df.withColumn(
            GCS_TOTAL, gcs_total(*(wide_df[name] for name in GCS_COMPONENTS))
        )
    return project_features(filter_valid_value(wide_df, variables), WIDE_KEYS, features)


def _aggregate_gcs_labels(entries: DataFrame) -> DataFrame:
    """Return the last text label of each GCS component and the total score, per stay and time."""
    text = gcs_component(entries["raw_value"], entries["valuenum"], one_hot=True)
    scored_label = struct(
        text.alias("text"), label_to_score(text, entries["choices"]).alias("score")
    )
    gcs_entries = entries.filter(entries["variable"].isin(*GCS_COMPONENTS)).withColumn(
        "choice", scored_label
    )
    wide_df = pivot_last(
        gcs_entries,
        STAY_TIME_KEY,
        "variable",
        dict.fromkeys(GCS_COMPONENTS, "choice"),
        "row_id",
    )
    total_score = gcs_total(*(wide_df[f"{name}.score"] for name in GCS_COMPONENTS))
    return wide_df.withColumns(
        {GCS_TOTAL: total_score}
        | {name: wide_df[f"{name}.text"] for name in GCS_COMPONENTS}
    )
