"""Intermediate steps that derive labels from raw patients, admissions and ICU stays."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.functions.labels import age_capped, sex_flag
from wardflow.functions.times import elapsed_days, parse_timestamp, within_interval
from wardflow.functions.units import los_hours
from wardflow.keys import ADMISSION_KEY, PATIENT_KEY, STAY_KEY
from wardflow.operators.ordered import add_next_start
from wardflow.plans.build import open_study
from wardflow.plans.stays import (
    join_admission_patient,
    add_readmission_label,
    standardize,
    add_stay_outcomes,
)


def _load_stay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_stay_outcomes(open_study(spark, data_dir).stay_context())


def parsed_admission_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of each admission."""
    df = open_study(spark, data_dir).keyed("admissions")
    return df.select(
        "admission_id",
        "admittime",
        parse_timestamp(df["admittime"]).alias("admission_time"),
    )


def patient_sexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's raw gender value and derived sex flag."""
    df = open_study(spark, data_dir).keyed("patients")
    return df.select("patient_id", "gender", sex_flag(df["gender"]).alias("sex"))


def admissions_with_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions that match a patient record, with the patient's age and date of death."""
    study = open_study(spark, data_dir)
    df = join_admission_patient(study.raw("admissions"), study.raw("patients"))
    return df.select(*ADMISSION_KEY, "admission_time", "anchor_age", "death_date")


def stays_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stays eligible for labelling, with admission and ICU timestamps and patient age."""
    df = open_study(spark, data_dir).stay_context()
    return df.select(
        *STAY_KEY, "admission_time", "icu_in", "icu_out", "discharge_time", "anchor_age"
    )


def icu_entries_within_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each ICU stay starts between hospital admission and discharge."""
    df = open_study(spark, data_dir).stay_context()
    is_within_admission = within_interval(
        df["icu_in"], df["admission_time"], df["discharge_time"]
    )
    return df.select(
        "stay_id",
        "admission_time",
        "icu_in",
        "discharge_time",
        is_within_admission.alias("inside"),
    )


def recorded_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded length of stay in days and hours."""
    df = open_study(spark, data_dir).raw("icu_stays")
    return df.select("stay_id", "los", los_hours(df["los"]).alias("los_hours"))


def computed_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from ICU entry to exit, for comparison with the recorded length of stay."""
    df = standardize(open_study(spark, data_dir).raw("icu_stays"))
    return df.select(
        "stay_id",
        "icu_in",
        "icu_out",
        elapsed_days(df["icu_in"], df["icu_out"]).alias("days"),
    )


def next_icu_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's next ICU entry time for each raw stay, including unlabelled stays."""
    df = add_next_start(
        standardize(open_study(spark, data_dir).raw("icu_stays")),
        PATIENT_KEY,
        "icu_in",
        "stay_id",
    )
    return df.selectExpr(
        "patient_id", "stay_id", "icu_in", "next.icu_in AS next_icu_in"
    )


def hospital_mortality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's in-hospital mortality label and the four time columns it is derived from."""
    time_cols = ["admission_time", "discharge_time", "death_date", "death_time"]
    return _load_stay_outcomes(spark, data_dir).select(
        "stay_id", *time_cols, "in_hospital_outcome"
    )


def icu_mortality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's ICU mortality label and the four time columns it is derived from."""
    time_cols = ["icu_in", "icu_out", "death_date", "death_time"]
    return _load_stay_outcomes(spark, data_dir).select(
        "stay_id", *time_cols, "in_unit_outcome"
    )


def overall_mortality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's overall mortality label and the ICU and in-hospital labels it combines."""
    return _load_stay_outcomes(spark, data_dir).select(
        "stay_id", "in_unit_outcome", "in_hospital_outcome", "outcome"
    )


def stay_readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's readmission label and the three time columns it is derived from."""
    df = add_readmission_label(open_study(spark, data_dir).stay_context())
    return df.selectExpr(
        "stay_id", "icu_out", "next.icu_in AS next_icu_in", "death_date", "readmission"
    )


def legacy_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the birth date, admission time and derived capped age for each legacy admission row."""
    study = open_study(spark, data_dir)
    patients = study.raw("legacy_patients").drop("row_id").distinct()
    df = join_admission_patient(study.raw("legacy_admissions"), patients)
    age = age_capped(df["admission_time"], df["birth_date"])
    return df.select("row_id", "birth_date", "admission_time", age.alias("age"))
