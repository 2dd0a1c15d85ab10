"""Build pipeline for the current record system: eight saved tables, each reused until it becomes stale."""

import json
import tomllib
from collections.abc import Collection, Iterable
from contextlib import ExitStack
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardflow.features import FEATURES, PANEL_LABELS, Settings
from wardflow.keys import ADMISSION_KEY
from wardflow.operators.ordered import sort_records
from wardflow.plans.chart import filter_first_24_hours
from wardflow.plans.cohort import (
    clean_notes,
    build_cohort_extract,
    merge_panel_and_notes,
)
from wardflow.plans.study import CHART_SOURCES, STAY_SOURCES, Study
from wardflow.session import log, logging_to, run_concurrently
from wardflow.sources.files import HadoopPath, signatures
from wardflow.sources.output import OutputFolder
from wardflow.sources.records import (
    NOTE_FILES,
    RECORD_FILES,
    CsvRecords,
    ParquetRecords,
    Records,
    get_source_paths,
)
from wardflow.sources.scratch import materialize, release
from wardflow.sources.standard_items import STANDARD_ITEMS
from wardflow.sources.versions import MissingOutputError

# Maps each cohort extract to its raw source table.
EXTRACTS = {
    "cohort_diagnoses": "diagnosis_codes",
    "cohort_procedures": "procedure_codes",
    "cohort_prescriptions": "prescriptions",
}

# Maps each stage to its output tables, in execution order.
STAGE_OUTPUTS = {
    "ehr": ("daily_panel",),
    "note": ("clean_discharge_notes",),
    "merge": ("multimodal_panel",),
    "icd": tuple(EXTRACTS),
}
STAGES = tuple(STAGE_OUTPUTS)
TABLES = (
    "icu_stay_labels",
    "wide_chart_events",
    *(name for names in STAGE_OUTPUTS.values() for name in names),
)

# Sort keys for the tables that are written in sorted order.
TABLE_SORT_KEYS = {
    "clean_discharge_notes": ("patient_id", "record_time"),
    "multimodal_panel": ("record_id", "record_date", "note_time"),
}

_STAGE_SOURCES = {
    "ehr": (*STAY_SOURCES, *CHART_SOURCES),
    "note": ("discharge_notes",),
    "icd": EXTRACTS.values(),
}
_MERGE_INPUTS = (*STAGE_OUTPUTS["ehr"], *STAGE_OUTPUTS["note"])


class Build(Study):
    """A single run of a study that saves its tables under `output_dir` and its cleaned notes under `note_dir`.

    Each table records a fingerprint: the settings that affect it, the signatures of its raw input files and
    the identity of its upstream saved tables. A table is reused only while its fingerprint is unchanged.
    """

    def __init__(
        self,
        records: Records,
        output_dir: str,
        settings: Settings = Settings(),
        note_dir: str | None = None,
    ):
        super().__init__(records, settings)
        self.output = open_output_folder(self.spark, output_dir, note_dir)
        self._signatures: dict[str | None, str] = {None: repr(STANDARD_ITEMS)}

    def stay_labels(self) -> DataFrame:
        fingerprint = self._raw_state(*STAY_SOURCES) | self._chosen("horizon_days")
        return self.output.reuse_or_build(
            "icu_stay_labels", fingerprint, super().stay_labels
        )

    def readings(self, *variables: str) -> DataFrame:
        readings_df = self.output.reuse_or_build(
            "normalized_readings", self._chart_state(), super().readings
        )
        return (
            readings_df.filter(col("variable").isin(*variables))
            if variables
            else readings_df
        )

    def first_day_readings(self) -> DataFrame:
        return filter_first_24_hours(self.readings(), self.stay_labels())

    def wide_chart(self) -> DataFrame:
        fingerprint = self._chart_state() | self._chosen(
            "features", "one_hot", "scores"
        )
        return self.output.reuse_or_build(
            "wide_chart_events", fingerprint, super().wide_chart
        )

    def daily_panel(self) -> DataFrame:
        stays, wide_df = run_concurrently(self.spark, self.stay_labels, self.wide_chart)
        fingerprint = self.output.state_of("icu_stay_labels", "wide_chart_events")
        fingerprint |= self._chosen("window", "labels", "demographics", "categorical")
        return self.output.reuse_or_build(
            "daily_panel", fingerprint, lambda: self._daily_panel(stays, wide_df)
        )

    def charted_admissions(self) -> DataFrame:
        return self.daily_panel().select(*ADMISSION_KEY).distinct()

    def notes(self) -> DataFrame:
        def build() -> DataFrame:
            # Sorting samples its input, so clean after the sort to avoid cleaning the text twice.
            return clean_notes(
                sort_records(self.raw("discharge_notes"), ["subject_id", "charttime"])
            )

        return self.output.reuse_or_build(
            "clean_discharge_notes", self._raw_state("discharge_notes"), build
        )

    def multimodal_panel(self) -> DataFrame:
        run_concurrently(self.spark, self.daily_panel, self.notes)
        return self.merge_saved()

    def merge_saved(self) -> DataFrame:
        """Merge the saved daily panel and notes without checking whether they are stale."""

        def build() -> DataFrame:
            panel, notes = (self.output.table(name).read() for name in _MERGE_INPUTS)
            return merge_panel_and_notes(panel, notes, self.settings)

        fingerprint = self.output.state_of(*_MERGE_INPUTS) | self._chosen(
            "merged_features"
        )
        return self.output.reuse_or_build(
            "multimodal_panel", fingerprint, build, TABLE_SORT_KEYS["multimodal_panel"]
        )

    def extract(self, name: str) -> DataFrame:
        """Build or reuse one of `EXTRACTS` for the admissions in the saved merged table."""
        merged_table = self.output.table("multimodal_panel")
        if not merged_table.exists():
            raise MissingOutputError(
                f"{name} needs the merged table at {merged_table.path}: run the merge stage first"
            )

        def build() -> DataFrame:
            # Materialize the keys: a size estimate from the merged table and its text is far too large to broadcast.
            cohort = materialize(merged_table.read().select(*ADMISSION_KEY).distinct())
            cleanup.callback(release, cohort)
            return build_cohort_extract(self.raw(EXTRACTS[name]), cohort)

        fingerprint = self._raw_state(EXTRACTS[name]) | self.output.state_of(
            "multimodal_panel"
        )
        with ExitStack() as cleanup:
            return self.output.reuse_or_build(name, fingerprint, build)

    def run(self, stages: Iterable[str] = STAGES) -> dict[str, str]:
        """Run the selected stages in dependency order and return 'built', 'reused' or 'skipped' for each.

        A stage never builds another stage's tables. `merge` is skipped with a warning if an input is
        missing, and `icd` raises `MissingOutputError` if the merged table is missing.
        """
        stages = sort_stages_by_dependency(stages)
        self._raw_state(
            *(table for stage in stages for table in _STAGE_SOURCES.get(stage, ()))
        )
        return {stage: self.run_stage(stage) for stage in stages}

    def run_stage(self, stage: str) -> str:
        """Run one stage and return its status: 'built', 'reused' or 'skipped'."""
        if stage == "merge" and not all(
            self.output.table(name).exists() for name in _MERGE_INPUTS
        ):
            log.warning(
                "Skipping the merge, which needs the tables of the ehr and note stages"
            )
            return "skipped"
        steps = {
            "ehr": [self.daily_panel],
            "note": [self.notes],
            "merge": [self.merge_saved],
            "icd": [partial(self.extract, name) for name in EXTRACTS],
        }
        run_concurrently(self.spark, *steps[stage])
        return (
            "built"
            if any(
                self.output.actions[name] == "built" for name in STAGE_OUTPUTS[stage]
            )
            else "reused"
        )

    def _raw_state(self, *tables: str) -> dict:
        """Return the file signature of each raw table. Signatures are computed once per run and cached."""
        paths = {table: self.source(table) for table in tables}
        if uncached_paths := [
            path for path in paths.values() if path not in self._signatures
        ]:
            self._signatures.update(
                zip(uncached_paths, signatures(self.spark, uncached_paths), strict=True)
            )
        return {table: self._signatures[path] for table, path in paths.items()}

    def _chart_state(self) -> dict:
        log.info(
            "Item dictionary: %s",
            self.source("chart_items") or "none was delivered, so the standard one",
        )
        return self._raw_state(*CHART_SOURCES) | self._chosen("dictionary")

    def _chosen(self, *names: str) -> dict:
        return {
            name: value
            for name, value in asdict(self.settings).items()
            if name in names
        }


def open_output_folder(
    spark: SparkSession, output_dir: str, note_dir: str | None = None
) -> OutputFolder:
    """Open a build's output folder, optionally with a separate directory for the cleaned notes."""
    return OutputFolder(
        spark, output_dir, {"clean_discharge_notes": note_dir or f"{output_dir}/notes"}
    )


def sort_stages_by_dependency(stages: Iterable[str]) -> list[str]:
    """Validate and deduplicate the selected stages, and return them in dependency order."""
    selected_stages = set(stages)
    if unknown_stages := selected_stages - set(STAGES):
        raise ValueError(
            f"Unknown stage(s) {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    return [stage for stage in STAGES if stage in selected_stages]


def load_saved_settings(spark: SparkSession, output_dir: str) -> Settings:
    """Load the settings that the saved daily panel and its inputs were built with. Missing ones use defaults."""
    saved_settings = {}
    for name in ("icu_stay_labels", "wide_chart_events", "daily_panel"):
        saved_settings |= OutputFolder(spark, output_dir).table(name).settings() or {}
    return Settings.from_values(
        {
            name: saved_settings[name]
            for name in asdict(Settings())
            if name in saved_settings
        }
    )


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read settings from a TOML file, or from JSON if `path` ends in `.json`. Omitted settings use defaults."""
    text = HadoopPath(spark, path).read_text()
    return Settings.from_values(
        json.loads(text) if path.endswith(".json") else tomllib.loads(text)
    )


def open_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Study:
    """Open a study that derives numeric tables from a Parquet directory for reports and models.

    With `output_dir`, the study uses the tables saved there with their original window and horizon, so that
    a report never overwrites them with different settings. Otherwise the tables are computed from scratch.
    """
    records = ParquetRecords(spark, data_dir)
    if not output_dir:
        return Study(records)
    settings = load_saved_settings(spark, output_dir)
    if (
        settings.one_hot
        or settings.features != FEATURES
        or settings.stay_columns != PANEL_LABELS
    ):
        raise ValueError(
            f"This job needs the usual labels and all features in numeric form, unlike {output_dir}"
        )
    return Build(records, output_dir, settings)


def build_from_csv(
    spark: SparkSession,
    record_dir: str,
    note_dir: str,
    output_dir: str,
    stages: Iterable[str] = STAGES,
    settings: Settings | str = Settings(),
    log_file: str | None = None,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Run the selected build stages on CSV source files and return each table's counts.

    The cleaned notes are saved next to the raw notes, in `<note_dir>/processed`, because all studies share
    them. Completed tables are reused, so repeating the call resumes an interrupted build.
    `settings` may be the path of a settings file, and `single_line` is passed to `CsvRecords`.
    """
    if isinstance(settings, str):
        settings = read_settings(spark, settings)
    paths = get_source_paths(record_dir, RECORD_FILES) | get_source_paths(
        note_dir, NOTE_FILES
    )
    records = CsvRecords(spark, paths, single_line)
    build = Build(records, output_dir, settings, note_dir=f"{note_dir}/processed")
    with logging_to(log_file):
        build.run(stages)
        return build.output.report()
