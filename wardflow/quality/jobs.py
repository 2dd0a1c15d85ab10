"""Data quality jobs over a directory of raw Parquet tables.

Jobs that take an `output_dir` use the tables saved there, building any that are missing or stale.
"""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.build import open_study
from wardflow.plans.legacy import compute_note_funnel
from wardflow.quality import chart, notes, records
from wardflow.sources.output import save_job_result


def chart_item_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which chart items are mapped by the dictionary, dropped as unmapped, or never charted."""
    study = open_study(spark, data_dir)
    return chart.compute_item_coverage(
        study.raw("chart_events"), study.raw("chart_items")
    )


def coma_label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every GCS label to show where the numeric and one-hot builds would differ."""
    study = open_study(spark, data_dir)
    return chart.audit_gcs_scores(study.raw("chart_events"), study.dictionary)


def item_unit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile readings by item and source unit to detect values charted in the wrong unit."""
    return chart.profile_units(open_study(spark, data_dir).entries())


def chart_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and patients remaining after each step from raw chart events to valid readings."""
    study = open_study(spark, data_dir)
    return chart.compute_event_funnel(study.raw("chart_events"), study.dictionary)


def rejected_chart_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a quarantine table of the mapped chart rows that yield no reading, with their rejection reasons."""
    study = open_study(spark, data_dir)
    rejected = chart.find_rejected_rows(study.raw("chart_events"), study.dictionary)
    return save_job_result(rejected, "rejected_chart_rows", data_dir, output_dir)


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reading keys with conflicting values, including valid values superseded by an invalid last entry."""
    return chart.find_conflicting_entries(open_study(spark, data_dir).entries())


def readings_outside_stay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each stay's readings before ICU entry or after ICU exit, which the panels do not filter out."""
    study = open_study(spark, data_dir, output_dir)
    return chart.audit_reading_times(study.readings(), study.stay_context())


def note_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legacy notes remaining after each cleaning step."""
    return compute_note_funnel(open_study(spark, data_dir).raw("legacy_notes"))


def displaced_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the usable legacy notes dropped because an earlier note has the same deduplication key."""
    return notes.find_notes_dropped_by_dedup(
        open_study(spark, data_dir).raw("legacy_notes")
    )


def cohort_attrition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the admissions and patients remaining after each cohort inclusion criterion."""
    study = open_study(spark, data_dir, output_dir)
    return records.compute_cohort_attrition(
        *map(study.keyed, ("admissions", "patients", "icu_stays")),
        study.charted_admissions(),
        study.keyed("discharge_notes"),
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per table that builds drop because of a null or unmatched foreign key."""
    return records.count_orphan_keys(open_study(spark, data_dir).raw)


def time_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, date-only and unparseable values in every time field that labels depend on."""
    return records.profile_time_fields(open_study(spark, data_dir).raw)


def death_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the admissions with conflicting death records, which make their mortality labels unreliable."""
    study = open_study(spark, data_dir)
    return records.find_death_conflicts(study.raw("admissions"), study.raw("patients"))


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of overlapping ICU stays per patient, which never count as readmissions."""
    return records.find_overlapping_stays(open_study(spark, data_dir).raw("icu_stays"))
