"""Reports on ICU stays and admissions: readmissions, episodes of care, occupancy and outcome rates.

`stays` is always the result of `add_stay_outcomes`: all stay columns plus the mortality labels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    isnull,
    lead,
    max_by,
    min_by,
    product,
    struct,
)

from wardflow.features import Settings
from wardflow.functions.times import to_epoch_day
from wardflow.keys import ADMISSION_KEY, PATIENT_KEY
from wardflow.operators.dedup import dedup_keep_first
from wardflow.operators.ordered import calendar_block, add_running_aggregates
from wardflow.plans.stays import (
    join_admission_patient,
    add_readmission_label,
    within_horizon,
)


def explain_readmission_labels(
    stays: DataFrame, horizon_days: int = Settings.horizon_days
) -> DataFrame:
    """Return each stay's days to the next stay, days to death and the reason for its readmission label."""
    reason = """CASE WHEN readmission = 0 THEN 'none' WHEN next IS NULL THEN 'death'
        WHEN next.admission_id = admission_id THEN 'same_admission' ELSE 'new_admission' END AS reason"""
    return add_readmission_label(
        stays, horizon_days, carry=["admission_id"]
    ).selectExpr(
        "patient_id",
        "stay_id",
        "next.stay_id AS next_stay_id",
        "days_to_next",
        "days_to_death",
        reason,
    )


def label_hospital_readmissions(
    admissions: DataFrame,
    patients: DataFrame,
    horizon_days: int = Settings.horizon_days,
) -> DataFrame:
    """Compute the readmission label for each hospital admission, measuring the horizon from discharge."""
    visits = join_admission_patient(admissions, patients)
    labelled = add_readmission_label(
        visits, horizon_days, "admission_time", "discharge_time", "admission_id"
    )
    return labelled.selectExpr(
        *ADMISSION_KEY,
        "next.admission_id AS next_admission_id",
        "days_to_next",
        "readmission",
    )


def build_readmission_episodes(
    stays: DataFrame, horizon_days: int = Settings.horizon_days
) -> DataFrame:
    """Sessionize each patient's stays, returning one row per episode.

    An episode is a maximal sequence of stays, each within the horizon of the previous one. It is identified
    by the running count of preceding episode ends, so no iteration is needed.
    """
    flagged = add_readmission_label(stays, horizon_days).withColumns(
        {
            "ends": (~within_horizon(col("days_to_next"), horizon_days)).cast("int"),
            "block": calendar_block("icu_in", "stay_id"),
        }
    )
    order_by = ["block", "icu_in", "stay_id"]
    cumulative = add_running_aggregates(
        flagged,
        PATIENT_KEY,
        order_by,
        col("block"),
        "sum",
        {"ends_so_far": col("ends")},
    )
    episodes = cumulative.groupBy(
        *PATIENT_KEY, expr("ends_so_far - ends AS episode")
    ).agg(
        min_by("stay_id", struct("icu_in", "stay_id")).alias("first_stay_id"),
        max_by("stay_id", "ends").alias("last_stay_id"),
        F.min("icu_in").alias("start_time"),
        max_by("icu_out", "ends").alias("end_time"),
        count("*").alias("stay_count"),
        count_distinct("admission_id").alias("admission_count"),
        F.sum("los_hours").alias("los_hours"),
        F.max("outcome").alias("outcome"),
    )
    return episodes.drop("episode")


def compute_daily_census(stays: DataFrame) -> DataFrame:
    """Count stays, arrivals, exits and deaths per care unit for each date on which it is occupied.

    Each stay produces an arrival and an exit event rather than one row per day. Occupancy is the running sum
    of arrivals minus exits, forward-filled at the end over the dates between events.
    """
    events = stays.filter("icu_in <= icu_out").selectExpr(
        "coalesce(first_careunit, 'unknown') AS care_unit",
        "stack(2, date(icu_in), 1, 0, 0, date(icu_out), 0, 1, in_unit_outcome) AS (day, arrivals, exits, deaths)",
    )
    count_columns = ("arrivals", "exits", "deaths")
    daily_counts = events.groupBy("care_unit", "day").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    unit_window = Window.partitionBy("care_unit").orderBy("day")
    occupancy = daily_counts.withColumns(
        {
            "staying": F.sum(expr("arrivals - exits")).over(unit_window),
            "next_day": lead("day").over(unit_window),
        }
    )
    day_offsets = expr(
        "explode(sequence(0, if(staying > 0, datediff(next_day, day) - 1, 0)))"
    )
    return occupancy.withColumn("quiet_days", day_offsets).selectExpr(
        "care_unit",
        "date_add(day, quiet_days) AS census_date",
        "staying + if(quiet_days = 0, exits, 0) AS stay_count",
        *(f"if(quiet_days = 0, {name}, 0) AS {name}" for name in count_columns),
    )


def rollup_outcomes(
    stays: DataFrame, horizon_days: int = Settings.horizon_days
) -> DataFrame:
    """Roll up outcome rates by care unit, sex and age decade. `depth` is a row's number of grouping dimensions."""
    dimensions = ["care_unit", "sex", "age_decade"]
    labelled = add_readmission_label(stays, horizon_days).withColumns(
        {"care_unit": col("first_careunit"), "age_decade": expr("age - pmod(age, 10)")}
    )
    rates = labelled.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        count("*").alias("stay_count"),
        count_distinct("patient_id").alias("patient_count"),
        avg("outcome").alias("mortality_rate"),
        avg("in_unit_outcome").alias("unit_mortality_rate"),
        avg("readmission").alias("readmission_rate"),
        avg("los_hours").alias("mean_los_hours"),
    )
    return rates.select("depth", *(name for name in rates.columns if name != "depth"))


def compute_survival_curves(stays: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival from each patient's first ICU entry.

    Returns one row per care unit and day with a death or censoring. Patients without a death date are
    censored at the study end: the latest ICU entry or death date across all stays. The windows run over
    one row per unit and day, so partition size is bounded by the date range.
    """
    stay_dates = stays.select(
        *PATIENT_KEY,
        "stay_id",
        "icu_in",
        expr("coalesce(first_careunit, 'unknown') AS care_unit"),
        to_epoch_day(stays["icu_in"]).alias("entry"),
        to_epoch_day(stays["death_date"]).alias("death"),
    )
    study_end = stay_dates.select(expr("max(greatest(entry, death))")).scalar()
    first_stays = dedup_keep_first(
        stay_dates.filter("entry IS NOT NULL"), PATIENT_KEY, "struct(icu_in, stay_id)"
    )
    follow_up = first_stays.withColumn(
        "day_no", coalesce("death", study_end) - col("entry")
    ).filter("day_no >= 0")
    event_table = follow_up.groupBy("care_unit", "day_no").agg(
        count("death").alias("deaths"), count_if(isnull("death")).alias("censored")
    )
    unit_window = Window.partitionBy("care_unit")
    event_table = event_table.withColumn(
        "at_risk",
        F.sum(expr("deaths + censored")).over(unit_window.orderBy(desc("day_no"))),
    )
    survival = product(expr("1 - deaths / at_risk")).over(unit_window.orderBy("day_no"))
    return event_table.select(
        "care_unit",
        "day_no",
        "at_risk",
        "deaths",
        "censored",
        survival.alias("survival"),
    )
