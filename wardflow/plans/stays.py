"""Outcome labels and demographics per ICU stay and per hospital admission."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from wardflow.features import Settings
from wardflow.functions.labels import (
    any_mortality,
    hospital_mortality,
    sex_flag,
    unit_mortality,
)
from wardflow.functions.times import elapsed_days, parse_timestamp
from wardflow.functions.units import los_hours
from wardflow.keys import ADMISSION_KEY, ID_COLUMN_RENAMES, PATIENT_KEY, STAY_KEY
from wardflow.operators.joins import splittable_join
from wardflow.operators.ordered import add_next_start
from wardflow.sources.schemas import TIME_FIELDS

LABEL_COLUMNS = [
    *STAY_KEY,
    "admission_time",
    "discharge_time",
    "death_time",
    "icu_in",
    "icu_out",
    "death_date",
    "los_hours",
    "in_unit_outcome",
    "in_hospital_outcome",
    "age",
    "sex",
    "readmission",
    "outcome",
]


def standardize(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps and standardize the ID and time column names of a raw patient, admission or stay table."""
    columns = raw_df.columns
    timestamps = {
        name: parse_timestamp(raw_df[name]) for name in TIME_FIELDS if name in columns
    }
    return raw_df.withColumns(timestamps).withColumnsRenamed(
        ID_COLUMN_RENAMES | TIME_FIELDS
    )


def join_admission_patient(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Join admissions to patients, dropping admissions with no matching patient."""
    return splittable_join(standardize(admissions), standardize(patients), PATIENT_KEY)


def join_stay_context(
    stays: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Join stays to admissions and patients, dropping stays that are missing either match."""
    stay_admissions = splittable_join(
        standardize(stays), standardize(admissions), ADMISSION_KEY
    )
    return splittable_join(stay_admissions, standardize(patients), PATIENT_KEY)


def add_stay_outcomes(stay_context: DataFrame) -> DataFrame:
    """Add the columns that depend only on the stay itself: mortality, length of stay, age and sex."""
    death_cols = stay_context["death_date"], stay_context["death_time"]
    labelled = stay_context.withColumns(
        {
            "in_unit_outcome": unit_mortality(
                *death_cols, stay_context["icu_in"], stay_context["icu_out"]
            ),
            "in_hospital_outcome": hospital_mortality(
                *death_cols,
                stay_context["admission_time"],
                stay_context["discharge_time"],
            ),
            "los_hours": los_hours(stay_context["los"]),
            "age": stay_context["anchor_age"],
            "sex": sex_flag(stay_context["gender"]),
        }
    )
    return labelled.withColumn(
        "outcome", any_mortality("in_unit_outcome", "in_hospital_outcome")
    )


def within_horizon(gap_days: Column, horizon_days: int) -> Column:
    """Check whether a gap is positive and at most `horizon_days`; a null gap yields false."""
    return coalesce((gap_days > 0) & (gap_days <= horizon_days), lit(False))


def add_readmission_label(
    visits: DataFrame,
    horizon_days: int = Settings.horizon_days,
    start_col: str = "icu_in",
    end_col: str = "icu_out",
    visit_id_col: str = "stay_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Set `readmission` to 1 if the patient's next visit starts within the horizon after this one ends.

    For a patient's last visit, a death within the horizon counts instead. The result keeps the intermediate
    columns: `next` (the next visit's start, ID and `carry` columns), `days_to_next` and `days_to_death`.
    """
    with_next_visit = add_next_start(
        visits, PATIENT_KEY, start_col, visit_id_col, carry
    )
    with_gaps = with_next_visit.withColumns(
        {
            "days_to_next": elapsed_days(
                with_next_visit[end_col], with_next_visit[f"next.{start_col}"]
            ),
            "days_to_death": elapsed_days(
                with_next_visit[end_col], with_next_visit["death_date"]
            ),
        }
    )
    days_to_event = expr("if(next IS NULL, days_to_death, days_to_next)")
    return with_gaps.withColumn(
        "readmission", within_horizon(days_to_event, horizon_days).cast("int")
    )


def build_labelled_stays(
    stays: DataFrame,
    admissions: DataFrame,
    patients: DataFrame,
    horizon_days: int = Settings.horizon_days,
) -> DataFrame:
    """Build one row per ICU stay with timestamps, mortality and readmission labels, length of stay, age and sex."""
    outcomes = add_stay_outcomes(join_stay_context(stays, admissions, patients))
    return add_readmission_label(outcomes, horizon_days).selectExpr(*LABEL_COLUMNS)
