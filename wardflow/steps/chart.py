"""Steps that transform the raw chart log into the wide chart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from wardflow.features import GCS_COMPONENTS, GCS_TOTAL
from wardflow.functions.coma import gcs_component, label_to_score
from wardflow.functions.numbers import parse_numeric
from wardflow.keys import STAY_TIME_KEY, READING_KEY
from wardflow.operators.dedup import dedup_keep_last
from wardflow.operators.selection import filter_valid_value
from wardflow.plans.build import open_study
from wardflow.plans.chart import (
    join_item_dictionary,
    normalize_measurements,
    pivot_chart_events,
)


def _load_mapped_rows(spark: SparkSession, data_dir: str, *variables: str) -> DataFrame:
    study = open_study(spark, data_dir)
    dictionary = study.dictionary.only(*variables) if variables else study.dictionary
    return join_item_dictionary(study.raw("chart_events"), dictionary)


def _load_converted_rows(
    spark: SparkSession, data_dir: str, *variables: str
) -> DataFrame:
    normalized_df = normalize_measurements(
        _load_mapped_rows(spark, data_dir, *variables)
    )
    return normalized_df.select("row_id", "variable", "label", "raw_value", "value")


def mapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart rows that match a dictionary item, with their variable and label."""
    return _load_mapped_rows(spark, data_dir).select(
        "row_id", "itemid", "variable", "label"
    )


def vocabulary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dictionary choice with its score and the number of chart rows that match its text."""
    study = open_study(spark, data_dir)
    choices_df = study.dictionary.items.select("itemid", "variable", inline("choices"))
    mapped_df = join_item_dictionary(study.raw("chart_events"), study.dictionary)
    counts_df = (
        mapped_df.filter("array_contains(choices.text, raw_value)")
        .groupBy("itemid", col("raw_value").alias("text"))
        .agg(count("*").alias("row_count"))
    )
    return choices_df.join(counts_df, ["itemid", "text"], "left").fillna(
        0, ["row_count"]
    )


def parsed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw chart value with its parsed number, or null if it cannot be parsed."""
    events_df = open_study(spark, data_dir).raw("chart_events")
    return events_df.select(
        "row_id", "value", parse_numeric(events_df["value"]).alias("number")
    )


def converted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mapped chart row with its raw and normalized values."""
    return _load_converted_rows(spark, data_dir)


def converted_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw temperature with its value in degrees Celsius."""
    return _load_converted_rows(spark, data_dir, "temperature")


def converted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw weight with its value in kilograms."""
    return _load_converted_rows(spark, data_dir, "weight")


def converted_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw height with its value in centimetres."""
    return _load_converted_rows(spark, data_dir, "height")


def converted_refills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw capillary refill description with its derived flag."""
    return _load_converted_rows(spark, data_dir, "capillary_refill")


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapped chart rows with a valid value, including those superseded by a later entry."""
    return filter_valid_value(_load_converted_rows(spark, data_dir), ["value"])


def gcs_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Glasgow Coma Scale (GCS) row as parsed for the numeric and one-hot encodings."""
    gcs_df = _load_mapped_rows(spark, data_dir, *GCS_COMPONENTS)
    raw_columns = gcs_df["raw_value"], gcs_df["valuenum"]
    numeric_value = gcs_component(*raw_columns)
    text_value = gcs_component(*raw_columns, one_hot=True)
    return gcs_df.select(
        "row_id", "variable", numeric_value.alias("number"), text_value.alias("text")
    )


def gcs_entry_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each GCS row's raw text with its mapped score."""
    gcs_df = _load_mapped_rows(spark, data_dir, *GCS_COMPONENTS)
    return gcs_df.select(
        "row_id",
        "raw_value",
        label_to_score(gcs_df["raw_value"], gcs_df["choices"]).alias("score"),
    )


def last_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate entries by reading key, keeping the latest even if its value is invalid."""
    entries_df = open_study(spark, data_dir).entries()
    return dedup_keep_last(
        entries_df.select(*READING_KEY, "row_id", "value"), READING_KEY, "row_id"
    )


def last_valid_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide chart from each feature's last valid value, so invalid entries never overwrite valid ones."""
    study = open_study(spark, data_dir)
    return pivot_chart_events(
        filter_valid_value(study.entries(), ["value"]), study.dictionary
    )


def gcs_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GCS components and total for each wide chart row."""
    return (
        open_study(spark, data_dir)
        .wide_chart()
        .select(*STAY_TIME_KEY, *GCS_COMPONENTS, GCS_TOTAL)
    )
