"""Jobs that build the analysis-ready tables from a directory of raw Parquet tables.

Each job returns its table as read back from `output_dir`. Jobs with the same `output_dir` share their
saved tables. If it is omitted, a job uses its own directory under `spark.checkpoint.dir`.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wardflow.features import NORMAL_VALUES, Settings
from wardflow.keys import ADMISSION_DAY_KEY
from wardflow.operators.frames import create_literal_df, union_all
from wardflow.plans.build import (
    STAGE_OUTPUTS,
    Build,
    sort_stages_by_dependency,
    open_study,
    load_saved_settings,
)
from wardflow.plans.cohort import (
    union_record_systems,
    get_earliest_notes,
    get_latest_labels,
)
from wardflow.plans.legacy import build_daily_documents
from wardflow.plans.legacy_build import (
    save_demographics,
    save_first_day_notes,
    save_labelled_notes,
)
from wardflow.plans.panel import impute_missing_values, build_hourly_series
from wardflow.plans.treatments import aggregate_code_lists, build_daily_treatments
from wardflow.session import log, logging_to
from wardflow.sources.output import save_job_result
from wardflow.sources.records import ParquetRecords
from wardflow.sources.scratch import get_job_folder, materialize, new_scratch_path
from wardflow.sources.versions import MissingOutputError

# Request downstream stages before their inputs exist, then rerun them, to exercise each dependency check once.
DEFAULT_STAGE_CALLS = (
    ("icd",),
    ("note", "merge"),
    ("ehr",),
    ("note", "merge"),
    ("icd",),
)


@contextmanager
def _build_context(
    spark: SparkSession,
    table: str,
    data_dir: str,
    output_dir: str | None,
    settings: Settings = Settings(),
    job: str | None = None,
) -> Iterator[Build]:
    """Yield a `Build`, then log the counts for `table` once the caller has built it."""
    build_dir = output_dir or get_job_folder(spark, job or table, data_dir)
    build = Build(ParquetRecords(spark, data_dir), build_dir, settings)
    with logging_to():
        yield build
        build.output.report(table)


def icu_stay_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Label every ICU stay with mortality, readmission, length of stay, age and sex."""
    with _build_context(
        spark, "icu_stay_labels", data_dir, output_dir, settings
    ) as build:
        return build.stay_labels()


def normalized_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate chart events to one valid, unit-converted value per stay, time and variable."""
    return open_study(
        spark,
        data_dir,
        output_dir or get_job_folder(spark, "normalized_readings", data_dir),
    ).readings()


def wide_chart_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Pivot chart events to one row per stay and time, with one numeric column per feature."""
    with _build_context(
        spark, "wide_chart_events", data_dir, output_dir, settings
    ) as build:
        return build.wide_chart()


def wide_chart_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the wide chart with the GCS components as text labels, ready for one-hot encoding."""
    settings = replace(settings, one_hot=True)
    with _build_context(
        spark, "wide_chart_events", data_dir, output_dir, settings, "wide_chart_labels"
    ) as build:
        return build.wide_chart()


def daily_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the labelled daily panel: each admission's latest charted days, plus one row aggregating earlier days."""
    with _build_context(spark, "daily_panel", data_dir, output_dir, settings) as build:
        return build.daily_panel()


def daily_panel_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build the daily panel with its five categorical features one-hot encoded."""
    settings = replace(settings, one_hot=True)
    with _build_context(
        spark, "daily_panel", data_dir, output_dir, settings, "daily_panel_one_hot"
    ) as build:
        return build.daily_panel()


def clean_discharge_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the text of every discharge note and save the notes sorted by patient and time."""
    with _build_context(spark, "clean_discharge_notes", data_dir, output_dir) as build:
        return build.notes()


def multimodal_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge the daily panel with the discharge notes. Admissions present in both form the cohort."""
    with _build_context(
        spark, "multimodal_panel", data_dir, output_dir, settings
    ) as build:
        return build.multimodal_panel()


def multimodal_panel_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Merge the one-hot encoded daily panel with the discharge notes."""
    settings = replace(settings, one_hot=True)
    with _build_context(
        spark,
        "multimodal_panel",
        data_dir,
        output_dir,
        settings,
        "multimodal_panel_one_hot",
    ) as build:
        return build.multimodal_panel()


def _run_cohort_extract(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Build a cohort extract. With `output_dir` the merged table must already exist; otherwise it is built first."""
    with _build_context(spark, name, data_dir, output_dir) as build:
        if output_dir is None:
            build.multimodal_panel()
        return build.extract(name)


def cohort_diagnoses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the diagnoses of the admissions in the saved merged table."""
    return _run_cohort_extract(spark, "cohort_diagnoses", data_dir, output_dir)


def cohort_procedures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the procedures of the admissions in the saved merged table."""
    return _run_cohort_extract(spark, "cohort_procedures", data_dir, output_dir)


def cohort_prescriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the prescriptions of the admissions in the saved merged table, with drug codes as strings."""
    return _run_cohort_extract(spark, "cohort_prescriptions", data_dir, output_dir)


def run_full_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run or resume the build of all eight current-system tables, and report each table's status."""
    build = Build(
        ParquetRecords(spark, data_dir), output_dir or new_scratch_path(spark), settings
    )
    with logging_to():
        build.run()
        return build.output.report()


def build_selected_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calls: Sequence[Sequence[str]] = DEFAULT_STAGE_CALLS,
) -> DataFrame:
    """Run stages in separate calls that share only saved tables, and report each stage's status and row count.

    A stage with missing inputs is reported as 'skipped' or 'failed', and subsequent calls still run.
    """
    build_dir = output_dir or new_scratch_path(spark)
    report_rows = []
    with logging_to():
        for call_no, stages in enumerate(calls, start=1):
            build = Build(ParquetRecords(spark, data_dir), build_dir)
            report_rows += [
                (call_no, stage, *_try_run_stage(build, stage))
                for stage in sort_stages_by_dependency(stages)
            ]
    return create_literal_df(
        spark, report_rows, "call_no int, stage string, status string, row_count bigint"
    )


def _try_run_stage(build: Build, stage: str) -> tuple[str, int | None]:
    try:
        status = build.run_stage(stage)
    except MissingOutputError as error:
        log.error("Stage %s failed: %s", stage, error)
        return "failed", None
    if status == "skipped":
        return status, None
    return (
        status,
        union_all(
            build.output.table(name).read().select() for name in STAGE_OUTPUTS[stage]
        ).count(),
    )


def rebuild_changed_window(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, window: int = 3
) -> DataFrame:
    """Rebuild the saved daily panel with a different window, without rescanning the raw chart events.

    If `output_dir` is omitted, a panel with the default window is first built in a new directory.
    """
    if output_dir is None:
        output_dir = new_scratch_path(spark)
        open_study(spark, data_dir, output_dir).daily_panel()
    settings = replace(load_saved_settings(spark, output_dir), window=window)
    return daily_panel(spark, data_dir, output_dir, settings)


def legacy_first_day_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one cleaned document per legacy admission from its first day of notes."""
    with _build_context(spark, "legacy_first_day_notes", data_dir, output_dir) as build:
        return save_first_day_notes(build.records, build.output)


def legacy_demographics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive age, sex and in-hospital mortality for each legacy admission."""
    with _build_context(spark, "legacy_demographics", data_dir, output_dir) as build:
        return save_demographics(build.records, build.output)


def legacy_labelled_notes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the legacy system's training table: first-day documents with demographics and mortality."""
    with _build_context(spark, "legacy_labelled_notes", data_dir, output_dir) as build:
        return save_labelled_notes(build.records, build.output)


def daily_note_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one readable document per legacy admission and note date. The result is not saved."""
    return build_daily_documents(ParquetRecords(spark, data_dir).read("legacy_notes"))


def hourly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each admission's labelled hourly time series, for models that need finer granularity than days."""
    study = open_study(spark, data_dir, output_dir)
    return save_job_result(
        build_hourly_series(study.stay_labels(), study.wide_chart()),
        "hourly_panel",
        data_dir,
        output_dir,
    )


def filled_daily_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    normal_values: Mapping[str, float] = NORMAL_VALUES,
) -> DataFrame:
    """Impute missing daily panel values by forward fill or with normal values, for models that cannot handle nulls."""
    panel = open_study(spark, data_dir, output_dir).daily_panel()
    return save_job_result(
        impute_missing_values(panel, normal_values),
        "filled_daily_panel",
        data_dir,
        output_dir,
    )


def admission_code_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each cohort admission's diagnoses, procedures and drugs into ordered lists."""
    study = open_study(spark, data_dir, output_dir)
    code_lists = aggregate_code_lists(
        study.cohort,
        *map(study.keyed, ("diagnosis_codes", "procedure_codes", "prescriptions"))
    )
    return save_job_result(code_lists, "admission_code_lists", data_dir, output_dir)


def panel_daily_treatments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the active medications and the procedures performed on each date in the daily panel."""
    study = open_study(spark, data_dir, output_dir)
    admission_days = materialize(study.daily_panel().select(*ADMISSION_DAY_KEY))
    treatments = build_daily_treatments(
        admission_days, study.keyed("prescriptions"), study.keyed("procedure_codes")
    )
    return save_job_result(treatments, "panel_daily_treatments", data_dir, output_dir)


def combined_note_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both record systems' labelled notes into one admission-level table for cross-system studies."""
    study = open_study(spark, data_dir, output_dir)
    combined_df = union_record_systems(
        study.legacy_labelled_notes(),
        get_latest_labels(study.daily_panel()),
        get_earliest_notes(study.notes()),
    )
    return save_job_result(combined_df, "combined_note_cohort", data_dir, output_dir)
