"""Legacy record system build: a full refresh of three tables on every run."""

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans.legacy import (
    build_admission_demographics,
    build_first_day_documents,
    join_demographics_notes,
    compute_note_funnel,
)
from wardflow.session import log, logging_to, run_concurrently
from wardflow.sources.output import OutputFolder
from wardflow.sources.records import LEGACY_FILES, CsvRecords, Records, get_source_paths


def save_first_day_notes(records: Records, output: OutputFolder) -> DataFrame:
    """Save the first-day documents and log the number of notes remaining after each filter."""
    notes = records.read("legacy_notes")
    documents, funnel = run_concurrently(
        records.spark,
        lambda: output.replace(
            "legacy_first_day_notes", build_first_day_documents(notes)
        ),
        lambda: compute_note_funnel(notes).collect(),
    )
    for step in funnel:
        log.info("notes left after step '%s': %d", step.step, step.rows_left)
    return documents


def save_demographics(records: Records, output: OutputFolder) -> DataFrame:
    """Save age, sex and mortality per admission."""
    demographics = build_admission_demographics(
        records.read("legacy_admissions"), records.read("legacy_patients")
    )
    return output.replace("legacy_demographics", demographics)


def save_labelled_notes(records: Records, output: OutputFolder) -> DataFrame:
    """Save the demographics and documents concurrently, then join them and save the training table."""
    tables = run_concurrently(
        records.spark,
        lambda: save_demographics(records, output),
        lambda: save_first_day_notes(records, output),
    )
    return output.replace("legacy_labelled_notes", join_demographics_notes(*tables))


def build_legacy_from_csv(
    spark: SparkSession, input_dir: str, output_dir: str, log_file: str | None = None
) -> DataFrame:
    """Build all three tables from CSV files and return their counts."""
    output = OutputFolder(spark, output_dir)
    with logging_to(log_file):
        save_labelled_notes(
            CsvRecords(spark, get_source_paths(input_dir, LEGACY_FILES)), output
        )
        return output.report()
