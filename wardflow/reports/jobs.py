"""Report jobs over a directory of raw Parquet tables.

Jobs that take an `output_dir` use the tables saved there, building any that are missing or stale.
Without one they derive just what they need from the raw tables.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.build import open_study
from wardflow.plans.stays import add_stay_outcomes
from wardflow.plans.study import Study
from wardflow.plans.treatments import (
    extract_codes,
    build_cohort_baskets,
    extract_drug_names,
)
from wardflow.reports import cohort, drugs, features, patterns, sketches, stays, vitals
from wardflow.session import run_concurrently
from wardflow.sources.output import save_job_result
from wardflow.sources.scratch import materialize


def _load_stay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_stay_outcomes(open_study(spark, data_dir).stay_context())


def _build_diagnosis_baskets(study: Study) -> DataFrame:
    return materialize(
        build_cohort_baskets(
            extract_codes(study.keyed("diagnosis_codes")), study.cohort, "code"
        )
    )


def _build_drug_baskets(study: Study) -> DataFrame:
    return materialize(
        build_cohort_baskets(
            extract_drug_names(study.keyed("prescriptions")), study.cohort, "drug_name"
        )
    )


def next_stay_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the next ICU stay or death that determined each readmission label."""
    return stays.explain_readmission_labels(_load_stay_outcomes(spark, data_dir))


def hospital_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 30-day readmission from hospital discharge, as a counterpart to the label from ICU exit."""
    study = open_study(spark, data_dir)
    return stays.label_hospital_readmissions(
        study.raw("admissions"), study.raw("patients")
    )


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's ICU stays into episodes linked by readmissions within 30 days."""
    return stays.build_readmission_episodes(_load_stay_outcomes(spark, data_dir))


def unit_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each care unit's stays, arrivals, exits and deaths per calendar day."""
    return stays.compute_daily_census(_load_stay_outcomes(spark, data_dir))


def outcome_rates_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mortality, readmission and length of stay by care unit, sex and age, with subtotals."""
    return stays.rollup_outcomes(_load_stay_outcomes(spark, data_dir))


def survival_after_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival from each patient's first ICU entry by care unit, accounting for right censoring."""
    return stays.compute_survival_curves(_load_stay_outcomes(spark, data_dir))


def sliding_week_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each variable over a rolling window of seven calendar days within the admission."""
    return vitals.compute_rolling_stats(
        open_study(spark, data_dir, output_dir).readings()
    )


def first_day_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each variable over the first 24 hours of every ICU stay."""
    return vitals.summarize_stay_readings(
        open_study(spark, data_dir, output_dir).first_day_readings()
    )


def low_pressure_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each stay's episodes of low mean blood pressure and their recovery times."""
    return vitals.find_episodes_below_threshold(
        open_study(spark, data_dir, output_dir).readings("mean_bp")
    )


def vitals_before_prescription(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each prescription to the latest heart rate and mean blood pressure as of its start time."""
    study = open_study(spark, data_dir, output_dir)
    variables = ["heart_rate", "mean_bp"]
    return vitals.join_readings_asof_order_start(
        study.keyed("prescriptions"), study.readings(*variables), variables
    )


def history_cutoffs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each admission's cutoff date in the daily panel and how much older history is collapsed."""
    study = open_study(spark, data_dir, output_dir)
    return features.summarize_collapsed_history(
        study.wide_chart(), study.stay_context(), study.settings.window
    )


def feature_missingness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how often each feature is missing from the daily panel, by row and by admission."""
    return features.compute_missingness(
        open_study(spark, data_dir, output_dir).daily_panel()
    )


def feature_trajectories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare feature trajectories over the last charted days between survivors and non-survivors."""
    return features.compute_trajectories(
        open_study(spark, data_dir, output_dir).daily_panel()
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the correlation of each pair of daily features over the days on which both were measured."""
    return features.compute_correlations(
        open_study(spark, data_dir, output_dir).daily_panel()
    )


def cohort_characteristics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize the cohort's baseline characteristics, overall and by survival status."""
    return cohort.summarize_baseline_characteristics(
        open_study(spark, data_dir, output_dir).labelled_cohort
    )


def diagnosis_outcome_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report prevalence, mortality and readmission for every diagnosis in the cohort."""
    study = open_study(spark, data_dir, output_dir)
    return cohort.summarize_diagnosis_outcomes(
        study.labelled_cohort, study.keyed("diagnosis_codes")
    )


def icu_drug_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure hours per ICU stay and drug, counting time covered by overlapping orders once."""
    study = open_study(spark, data_dir)
    return drugs.compute_drug_exposure(
        study.keyed("prescriptions"), study.stay_context()
    )


def note_drug_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the drugs mentioned in each cohort admission's discharge notes with its prescriptions."""
    study = open_study(spark, data_dir, output_dir)
    return drugs.reconcile_medications(
        study.keyed("prescriptions"), study.keyed("discharge_notes"), study.cohort
    )


def diagnosis_drug_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute co-occurrence counts and lift for diagnosis-drug pairs in the cohort."""
    study = open_study(spark, data_dir, output_dir)
    cohort_admissions = study.cohort
    baskets = run_concurrently(
        spark,
        lambda: _build_diagnosis_baskets(study),
        lambda: _build_drug_baskets(study),
    )
    return patterns.compute_diagnosis_drug_lift(*baskets, cohort_admissions)


def frequent_diagnosis_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine frequent itemsets of diagnosis codes in the cohort."""
    return patterns.mine_frequent_itemsets(
        _build_diagnosis_baskets(open_study(spark, data_dir, output_dir))
    )


def comorbidity_groups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the cohort's diagnoses into connected components of strongly co-occurring codes."""
    return patterns.cluster_diagnosis_codes(
        _build_diagnosis_baskets(open_study(spark, data_dir, output_dir))
    )


def approx_cohort_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patient and admission counts per chart item from saved yearly sketches."""
    yearly = sketches.build_yearly_sketches(
        open_study(spark, data_dir).raw("chart_events")
    )
    return sketches.estimate_distinct_counts(
        save_job_result(yearly, "chart_item_sketches", data_dir, output_dir)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the quantiles of each variable's readings, to set plausible ranges."""
    return sketches.estimate_reading_quantiles(
        open_study(spark, data_dir, output_dir).readings()
    )


def approx_frequent_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most prescribed drugs in one pass. Counts may be slightly overestimated."""
    return sketches.estimate_frequent_drugs(
        open_study(spark, data_dir).raw("prescriptions")
    )
