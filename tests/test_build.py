"""Tests for persisted builds: stages, output reuse, restarts, CSV ingestion and the CLI."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.small_hospital import day, build_small_hospital_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    get_executed_plan,
    session_settings,
    write_csv,
    write_tables,
)
from wardflow.__main__ import main
from wardflow.crosscheck import get_reference_sql
from wardflow.features import MappingFile, Settings
from wardflow.plans import jobs
from wardflow.plans.build import Build, open_study, read_settings
from wardflow.plans.erasure import erase_patients
from wardflow.sources.files import signatures
from wardflow.sources.parquet import SavedTable, sink_parquet
from wardflow.sources.records import (
    LEGACY_FILES,
    NOTE_FILES,
    RECORD_FILES,
    CsvRecords,
    ParquetRecords,
)
from wardflow.sources.schemas import get_column_types
from wardflow.sources.scratch import new_scratch_path
from wardflow.sources.versions import MissingOutputError


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    """Write the edge-case tables as a realistic CSV export: uppercase legacy headers and no chart event row IDs."""
    export_dir = tmp_path_factory.mktemp("delivery")
    tables = generate_edge_case_tables()
    tables["chart_events"].sort(key=lambda row: row["row_id"])
    for table, file in (RECORD_FILES | NOTE_FILES | LEGACY_FILES).items():
        excluded_columns = {
            "chart_events": ("row_id", "caregiver_id"),
            "chart_items": ("choices",),
        }.get(table, ())
        columns = [
            name for name in get_column_types(table) if name not in excluded_columns
        ] + ["site"]
        header = (
            [name.upper() for name in columns] if table in LEGACY_FILES else columns
        )
        csv_rows = (
            [(row | {"site": "007"}).get(name) for name in columns]
            for row in tables[table]
        )
        write_csv(export_dir / f"{file}.csv", [header, *csv_rows])
    return str(export_dir)


def read_saved_rows(table: SavedTable, *columns: str) -> list[tuple]:
    """Read the given columns of a saved table, preserving on-disk row order."""
    files = sorted(Path(table.path).glob("part-*"))
    return [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=list(columns)).to_pylist()
    ]


def assert_plain_parquet(spark, path, expected) -> None:
    assert_same_rows(spark.read.parquet(str(path)), expected)
    assert_same_rows(
        [tuple(row.values()) for row in pq.read_table(path).to_pylist()], expected
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in Path(path).rglob("*.parquet"))
        == expected.count()
    )


def test_stages_require_and_reuse_saved_upstream_tables(
    spark, awkward_dir, tmp_path, caplog
):
    def run_stages(*stages):
        return Build(ParquetRecords(spark, awkward_dir), str(tmp_path)).run(stages)

    with pytest.raises(ValueError, match="Unknown stage"):
        run_stages("notes")
    with pytest.raises(MissingOutputError, match="run the merge stage first"):
        run_stages("icd")
    with pytest.raises(MissingOutputError):
        jobs.cohort_diagnoses(spark, awkward_dir, str(tmp_path))
    assert run_stages("merge") == {"merge": "skipped"}
    assert not get_file_mtimes(tmp_path) and "Skipping the merge" in caplog.text
    assert run_stages("merge", "note") == {"note": "built", "merge": "skipped"}
    assert run_stages("ehr") == {"ehr": "built"}
    assert run_stages("note", "merge", "icd") == {
        "note": "reused",
        "merge": "built",
        "icd": "built",
    }

    mtimes_before = get_file_mtimes(tmp_path)
    assert set(run_stages("ehr", "note", "merge", "icd").values()) == {"reused"}
    assert get_file_mtimes(tmp_path) == mtimes_before

    build = Build(ParquetRecords(spark, awkward_dir), str(tmp_path))
    panel_rows = read_saved_rows(
        build.output.table("multimodal_panel"), "record_id", "record_date"
    )
    note_rows = read_saved_rows(
        build.output.table("clean_discharge_notes"), "patient_id", "record_time"
    )
    assert panel_rows == sorted(panel_rows)
    assert note_rows == sorted(
        note_rows, key=lambda row: (row[0], row[1] is None, row[1] or 0)
    )


def test_changed_raw_files_invalidate_cached_output(spark, tmp_path):
    # The notes are synthetic.
    def write_and_clean_note(text):
        write_tables(
            tmp_path,
            {"discharge_notes": [{"note_id": "N", "subject_id": 1, "text": text}]},
        )
        return jobs.clean_discharge_notes(spark, str(tmp_path))

    first_run_df = write_and_clean_note("One")
    assert (
        jobs.clean_discharge_notes(spark, str(tmp_path)).inputFiles()
        == first_run_df.inputFiles()
    )
    assert_same_rows(write_and_clean_note("Two").select("text"), [("two",)])


def test_signatures_detect_changes_in_files_and_nested_directories(spark, tmp_path):
    paths = [write_csv(tmp_path / "one.csv", [["a"]]), str(tmp_path / "many")]
    write_csv(tmp_path / "many" / "deep" / "first.csv", [["a"]])
    signatures_before = signatures(spark, paths)
    (tmp_path / "many" / "_SUCCESS").write_text("done")
    assert signatures(spark, paths[::-1]) == signatures_before[::-1]
    for changed_file in ("one.csv", "many/deep/second.csv"):
        write_csv(tmp_path / changed_file, [["longer"]])
    assert not set(signatures(spark, paths)) & set(signatures_before)


def test_jobs_run_on_ingested_csv_export(spark, awkward_dir, delivery, tmp_path):
    main(["land", f"{tmp_path}/raw", "--record-dir", delivery])
    main(["run", "chart_event_funnel", f"{tmp_path}/raw", "--to", f"{tmp_path}/funnel"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/funnel"),
        awkward_dir,
        get_reference_sql("chart_event_funnel"),
    )


def test_missing_item_dictionary_falls_back_to_default(spark, tmp_path):
    items_df = CsvRecords(spark, {"chart_items": str(tmp_path / "absent")}).read(
        "chart_items"
    )
    assert_same_rows(
        items_df.selectExpr("count(*)", "count(DISTINCT variable)", "count(choices)"),
        [(37, 16, 3)],
    )


def test_csv_item_dictionary_can_override_default_choices(spark, tmp_path):
    custom_choices = '[{"text": "Awake", "score": 4}]'
    csv_rows = [
        get_column_types("chart_items"),
        (1, "gcs_eye", "Eyes", custom_choices),
        (2, "gcs_verbal", "Speech", ""),
    ]
    items_df = CsvRecords(
        spark, {"chart_items": write_csv(tmp_path / "items.csv", csv_rows)}
    ).read("chart_items")
    assert_same_rows(
        items_df.selectExpr("size(choices)", "choices[0].text"),
        [(1, "Awake"), (12, "1 No Response")],
    )


@pytest.fixture(scope="module")
def small_records(spark, tmp_path_factory):
    return ParquetRecords(
        spark,
        write_tables(
            tmp_path_factory.mktemp("hospital"), build_small_hospital_tables()
        ),
    )


def test_study_settings_configure_labels_vocabularies_and_scores(
    spark, small_records, tmp_path
):
    (tmp_path / "study.toml").write_text("""
        one_hot = true
        labels = ["in_unit_outcome"]
        demographics = []
        merged_features = ["gcs_eye", "gcs_total", "heart_rate->55"]
        categorical = { heart_rate = [55, 100] }
        scores = { gcs_eye = { None = 2 } }
    """)
    settings = read_settings(spark, str(tmp_path / "study.toml"))
    output_dir = str(tmp_path / "out")
    panel_df = Build(small_records, output_dir, settings).multimodal_panel()
    assert panel_df.columns[4:-2] == [
        "in_unit_outcome",
        "gcs_eye",
        "gcs_total",
        "heart_rate->55",
    ]
    first_day_df = panel_df.filter(panel_df["record_date"] == day(0)).select(
        panel_df.columns[4:-2]
    )
    assert_same_rows(first_day_df, [(1, None, 0, 0), (0, " 3", 3, 1)])
    with pytest.raises(ValueError, match="There is no column heart_rate->56"):
        Build(
            small_records,
            output_dir,
            replace(settings, merged_features=("heart_rate->56",)),
        ).multimodal_panel()

    updated_build = Build(
        small_records, output_dir, replace(settings, demographics=("sex",))
    )
    assert "sex" in updated_build.daily_panel().columns
    assert [
        name
        for name, action in updated_build.output.actions.items()
        if action == "built"
    ] == ["daily_panel"]


def test_custom_mapping_file_rebuilds_downstream_tables(
    spark, small_records, tmp_path, caplog
):
    def build_panel(mapping):
        build = Build(
            small_records, str(tmp_path / "out"), Settings(dictionary=mapping)
        )
        return (
            build.daily_panel()
            .filter("admission_id = 21")
            .select("glucose", "mean_bp"),
            build.output.actions,
        )

    path = write_csv(
        tmp_path / "mine.csv",
        [("Code", "Measure", "Caption"), (3, "BLOOD SUGAR", "Sugar, ward")],
    )
    headers = {"itemid": "Code", "variable": "Measure", "label": "Caption"}
    build_panel(None)
    with caplog.at_level("INFO", "wardflow"):
        panel_df, actions = build_panel(
            MappingFile(path, headers, {"BLOOD SUGAR": "glucose"})
        )
    assert_same_rows(panel_df, [(64.0, None), (50.0, None)])
    assert actions == {
        "icu_stay_labels": "reused",
        "wide_chart_events": "built",
        "daily_panel": "built",
    }
    assert f"Item dictionary: {path}" in caplog.text
    assert (
        open_study(spark, small_records.folder, str(tmp_path / "out")).source(
            "chart_items"
        )
        == path
    )
    with pytest.raises(ValueError, match="lacks the column"):
        build_panel(MappingFile(path))
    with pytest.raises(FileNotFoundError):
        build_panel(MappingFile(str(tmp_path / "absent.csv"), headers))


def test_erasure_removes_patient_from_all_files_and_survives_rerun(
    spark, small_records, tmp_path
):
    output_dir = tmp_path / "out"
    build = Build(small_records, str(output_dir))
    build.run()
    report_df = erase_patients(
        build.output, spark.range(1, 1000, 500).toDF("patient_id")
    )
    counts = {name: table_counts for name, *table_counts in report_df.collect()}
    assert len(counts) == 8 and counts["multimodal_panel"] == [16, 1, 3, 2, 2]
    assert counts["cohort_procedures"] == [2, 1, 0, 0, 0]
    assert not any(
        1 in pq.read_table(file)["patient_id"].to_pylist()
        for file in output_dir.rglob("*.parquet")
    )

    mtimes_before = get_file_mtimes(output_dir)
    main(
        [
            "erase",
            write_csv(tmp_path / "withdrawn.csv", [["patient_id"], [1]]),
            str(output_dir),
        ]
    )
    assert (
        set(Build(small_records, str(output_dir)).run().values()) == {"reused"}
        and get_file_mtimes(output_dir) == mtimes_before
    )


def test_extract_avoids_shuffle_for_small_cohort_with_large_text_column(
    spark, tmp_path, monkeypatch
):
    codes = [
        {"subject_id": key, "hadm_id": key, "icd_code": "007"}
        for key in (*range(20), 3)
    ]
    build = Build(
        ParquetRecords(spark, write_tables(tmp_path, {"diagnosis_codes": codes})),
        str(tmp_path / "out"),
    )
    columns = (
        "id % 10 AS patient_id",
        "id % 10 AS admission_id",
        "sha2(string(id), 512) AS text",
    )
    build.output.table("multimodal_panel").replace(
        spark.range(20_000).selectExpr(*columns)
    )
    scratch_dir = new_scratch_path(spark).removeprefix("file:").rpartition("/")[0]
    plans = []
    mtimes_before = get_file_mtimes(scratch_dir)

    def spy_sink_parquet(df, *args):
        plans.append(get_executed_plan(df))
        sink_parquet(df, *args)

    monkeypatch.setattr("wardflow.sources.parquet.sink_parquet", spy_sink_parquet)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        extract_df = build.extract("cohort_diagnoses")
    assert_same_rows(
        extract_df.select("admission_id", "icd_code"),
        [(key, "007") for key in (*range(10), 3)],
    )
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]
    assert get_file_mtimes(scratch_dir) == mtimes_before
