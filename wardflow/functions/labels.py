"""Demographics and mortality labels. Flags and labels are 0 or 1, never null."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, when, year

from wardflow.functions.times import within_interval

AGE_CAP = 90


def sex_flag(gender: Column) -> Column:
    """Return 1 if `gender` is exactly 'M', otherwise 0."""
    return gender.eqNullSafe("M").cast("int")


def age_capped(at: Column, birth: Column, cap: int = AGE_CAP) -> Column:
    """Return the age in calendar years, or null if either timestamp is null.

    Birth dates of the oldest patients are shifted for de-identification, so ages of `cap` or more, and
    ages of 0 or less, are reported as `cap`.
    """
    years = year(at) - year(birth)
    return when(~years.between(1, cap - 1), cap).otherwise(years)


def _died_during(
    death_date: Column, death_time: Column, start: Column, end: Column
) -> Column:
    return (
        within_interval(death_date, start, end)
        | within_interval(death_time, start, end)
    ).cast("int")


def hospital_mortality(
    death_date: Column, death_time: Column, admit_time: Column, discharge_time: Column
) -> Column:
    """Return 1 if the death date or time falls within the admission. A date without a time is treated as midnight."""
    return _died_during(death_date, death_time, admit_time, discharge_time)


def unit_mortality(
    death_date: Column, death_time: Column, icu_in: Column, icu_out: Column
) -> Column:
    """Return 1 if the death date or time falls within the ICU stay."""
    return _died_during(death_date, death_time, icu_in, icu_out)


def any_mortality(unit_flag: Column | str, hospital_flag: Column | str) -> Column:
    """Return 1 if the patient died in the ICU or in the hospital."""
    return greatest(unit_flag, hospital_flag)
