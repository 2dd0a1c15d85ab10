"""Tests that streaming results match batch results despite out-of-order input and a mid-stream crash."""

import os
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from wardflow.crosscheck import get_reference_sql
from wardflow.incremental.chart import ReadingsTable
from wardflow.incremental.notes import CleanNoteTable
from wardflow.incremental.state import StateTable
from wardflow.plans.build import open_study
from wardflow.session import create_session
from wardflow.sources.scratch import materialize
from wardflow.streaming.chart import (
    start_chart_stream,
    follow_charting_load,
    follow_latest_vitals,
)
from wardflow.streaming.feeds import read_file_stream
from wardflow.streaming.notes import start_notes_stream


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return open_study(spark, awkward_dir)


@pytest.fixture(scope="module")
def stays(study):
    return materialize(study.stay_labels())


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def play(spark, awkward_dir, tmp_path):
    """Stream tables in three micro-batches, replaying the second to simulate a crash before its commit."""

    def stage_input_streams(tables, *part_ids):
        for table in tables:
            (tmp_path / table).mkdir(exist_ok=True)
            for part_id in part_ids:
                filename = f"part-{part_id}.parquet"
                (tmp_path / table / filename).write_bytes(
                    Path(awkward_dir, f"{table}.parquet", filename).read_bytes()
                )
        return [
            read_file_stream(spark, str(tmp_path / table), table, files_per_batch=1)
            for table in tables
        ]

    def run_with_restart(start_query, *tables):
        start_query(*stage_input_streams(tables, 2, 0)).awaitTermination()
        (commit_file,) = tmp_path.rglob("commits/1")
        for file in (commit_file, commit_file.with_name(".1.crc")):
            os.remove(file)
        restarted_query = start_query(*stage_input_streams(tables, 1))
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_with_restart


def test_streaming_readings_match_batch(spark, study, awkward_dir, play, output):
    readings_table = ReadingsTable(spark, output, study.dictionary)
    play(
        lambda events_df: start_chart_stream(events_df, readings_table), "chart_events"
    )
    assert_matches_sql(
        readings_table.read(), awkward_dir, get_reference_sql("normalized_readings")
    )


@pytest.mark.parametrize(
    "follow, statement",
    [(follow_latest_vitals, "latest_vitals"), (follow_charting_load, "charting_load")],
)
def test_streaming_aggregates_match_batch(
    spark, study, awkward_dir, play, output, follow, statement
):
    play(lambda events_df: follow(events_df, study.dictionary, output), "chart_events")
    assert_matches_sql(
        StateTable(spark, output).read(), awkward_dir, get_reference_sql(statement)
    )


def test_streaming_discharge_notes_match_batch(spark, awkward_dir, play, output):
    clean_notes_table = CleanNoteTable(spark, output)
    play(
        lambda notes_df: start_notes_stream(notes_df, clean_notes_table),
        "discharge_notes",
    )
    assert_matches_sql(
        clean_notes_table.read(), awkward_dir, get_reference_sql("distinct_clean_notes")
    )


def test_state_partitions_do_not_modify_shared_session(spark, tmp_path):
    stream_session = read_file_stream(
        spark, str(tmp_path), "chart_events", state_partitions=3
    ).sparkSession
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (stream_session, spark)
    ] == ["3", "8"]


def test_state_partitions_apply_after_checkpoint_dir_changes(spark, tmp_path):
    original_checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        create_session(conf={"spark.checkpoint.dir": str(tmp_path / "shared")})
        stream_df = read_file_stream(
            spark, str(tmp_path), "chart_events", state_partitions=3
        )
    finally:
        create_session(conf={"spark.checkpoint.dir": original_checkpoint_dir})
    assert stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "3"
