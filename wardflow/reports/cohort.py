"""Reports on the merged cohort. `labels` has one row per admission with the labels of its latest day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    stddev_samp,
)

from wardflow.keys import ADMISSION_KEY
from wardflow.operators.frames import create_literal_df, union_all
from wardflow.operators.quantiles import compute_exact_quantiles
from wardflow.plans.treatments import extract_codes


def cohort_size(cohort: DataFrame) -> Column:
    """Return the number of admissions in the cohort as a scalar subquery."""
    return cohort.select(count("*")).scalar()


def summarize_baseline_characteristics(labels: DataFrame) -> DataFrame:
    """Summarize cohort size, sex, age, readmission and length of stay, overall and by survival status."""
    members = labels.withColumn(
        "cohort_group",
        expr("explode(array('all', if(outcome = 1, 'died', 'survived')))"),
    )
    groups = create_literal_df(
        labels.sparkSession, [["all"], ["died"], ["survived"]], "cohort_group string"
    )
    summary = (
        union_all([members, groups])
        .groupBy("cohort_group")
        .agg(
            count("admission_id").alias("admission_count"),
            count_distinct("patient_id").alias("patient_count"),
            avg("sex").alias("male_share"),
            avg("readmission").alias("readmission_rate"),
            avg("age").alias("mean_age"),
            stddev_samp("age").alias("stddev_age"),
        )
    )
    quartiles = {"los_p25": 0.25, "los_median": 0.5, "los_p75": 0.75}
    los_stats = compute_exact_quantiles(
        members, ["cohort_group"], "los_hours", quartiles
    )
    return summary.join(
        los_stats.select("cohort_group", *quartiles), "cohort_group", "left"
    )


def summarize_diagnosis_outcomes(labels: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Compute cohort admission counts, prevalence, mortality and readmission rates per diagnosis code."""
    codes = (
        extract_codes(diagnoses)
        .groupBy(*ADMISSION_KEY, "code")
        .agg(expr("bool_or(seq_num = 1) AS is_main"))
    )
    rates = (
        codes.join(labels, ADMISSION_KEY)
        .groupBy("code")
        .agg(
            count("*").alias("admission_count"),
            count_if("is_main").alias("main_count"),
            avg("outcome").alias("mortality_rate"),
            avg("readmission").alias("readmission_rate"),
        )
    )
    prevalence = (col("admission_count") / cohort_size(labels)).alias("prevalence")
    return rates.select(
        "code",
        "admission_count",
        "main_count",
        prevalence,
        "mortality_rate",
        "readmission_rate",
    )
