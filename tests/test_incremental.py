"""Test that incremental merges match a full build, even when batches are reordered, replayed or interrupted."""

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, timestamp_at, create_raw_table
from wardflow.incremental.changes import classify_changes, classify_group_changes
from wardflow.incremental.chart import ChartChangeLog, PanelTable
from wardflow.incremental.merged import MergedPanelTable
from wardflow.incremental.notes import FirstDayNoteTable
from wardflow.operators.frames import create_literal_df
from wardflow.plans.build import open_study
from wardflow.sources.scratch import materialize


@pytest.fixture(scope="module")
def study(spark, awkward_dir):
    return open_study(spark, awkward_dir)


@pytest.fixture(scope="module")
def stays(study):
    return materialize(study.stay_labels())


@pytest.fixture(scope="module")
def pulses(spark, stays):
    """Return a factory that builds synthetic heart rate events for one labelled stay from (row_id, day, text)."""
    stay = stays.first()
    ids = {
        "subject_id": stay.patient_id,
        "hadm_id": stay.admission_id,
        "stay_id": stay.stay_id,
        "itemid": 1,
    }

    def create_events(*rows):
        events = [
            ids | {"row_id": row_id, "charttime": timestamp_at(day), "value": text}
            for row_id, day, text in rows
        ]
        return create_raw_table(spark, "chart_events", events)

    return create_events


def test_correction_deletes_day_and_restores_older_day_to_window(
    spark, study, stays, pulses, tmp_path
):
    def merge_and_read(batch_df, window=1):
        panel = PanelTable(spark, str(tmp_path), stays, study.dictionary, window)
        panel.merge(batch_df)
        return {
            (row.record_date - timestamp_at(0).date()).days: row.heart_rate
            for row in panel.read().collect()
        }

    assert merge_and_read(pulses((1, 0, "60"), (2, 1, "61"), (3, 2, "62"))) == {
        1: 61,
        2: 62,
    }
    assert merge_and_read(pulses((4, 2, "err"))) == {0: 60, 1: 61}
    assert merge_and_read(pulses(), window=0) == {1: 61}
    assert (
        merge_and_read(pulses((3, 2, "62"), (5, 0, "err"), (6, 1, "err")), window=0)
        == {}
    )


def test_refresh_applies_updated_stay_labels(spark, study, stays, pulses, tmp_path):
    PanelTable(spark, str(tmp_path), stays, study.dictionary).merge(
        pulses((1, 0, "60"))
    )
    updated_panel = PanelTable(
        spark, str(tmp_path), stays.withColumn("age", lit(77)), study.dictionary
    )
    updated_panel.refresh(stays)
    assert_same_rows(updated_panel.read().select("age", "heart_rate"), [(77, 60.0)])


def test_only_affected_days_are_recomputed(spark, study, pulses, tmp_path):
    change_log = ChartChangeLog(spark, str(tmp_path), study.dictionary)
    change_log.add(pulses((1, 0, "60"), (2, 1, "61"), (3, 31, "62"), (4, 400, "63")))
    _, recomputed_df = change_log.add(
        pulses((5, 0.5, "70"), (6, 31, "72"), (0, 400, "0"))
    )
    assert_same_rows(
        recomputed_df.select("heart_rate"), [(60.0,), (70.0,), (72.0,), (63.0,)]
    )


def test_single_day_update_skips_unaffected_files_after_bulk_load(
    spark, study, pulses, tmp_path
):
    change_log = ChartChangeLog(spark, str(tmp_path), study.dictionary)
    change_log.add(pulses(*((day, day, "60") for day in range(0, 1090, 10))))
    _, recomputed_df = change_log.add(pulses((5000, 500.5, "70")))
    assert_same_rows(recomputed_df.select("heart_rate"), [(60.0,), (70.0,)])
    assert (
        len(recomputed_df.inputFiles()),
        len(change_log.table.read().inputFiles()),
    ) == (2, 37)


def test_merging_late_note_reads_only_first_day_text(spark, tmp_path, monkeypatch):
    def create_notes(*days):
        # The note text is synthetic.
        note = {"subject_id": 1, "hadm_id": 1, "category": "Nursing", "text": "made up"}
        return create_raw_table(
            spark,
            "legacy_notes",
            [
                note | {"row_id": day, "chartdate": timestamp_at(day).date()}
                for day in days
            ],
        )

    documents = FirstDayNoteTable(spark, str(tmp_path))
    changes = []
    documents.merge(create_notes(*range(0, 700, 20)))
    monkeypatch.setattr(documents.table, "merge", lambda df, _: changes.append(df))
    documents.merge(create_notes(701))
    assert_same_rows(changes[0].select("record_date"), [(timestamp_at(0).date(),)])
    assert sum("progress_notes" in file for file in changes[0].inputFiles()) == 1


def test_merge_reassigns_text_to_earliest_day_and_note(
    spark, study, stays, pulses, tmp_path
):
    stay = stays.first()
    merged_table = MergedPanelTable(spark, str(tmp_path), stays, study.dictionary)

    def merge_and_read(batch_id, events_df, *notes):
        ids = {"subject_id": stay.patient_id, "hadm_id": stay.admission_id}
        notes_df = create_raw_table(
            spark,
            "discharge_notes",
            [
                ids | {"charttime": timestamp_at(day), "text": text}
                for day, text in notes
            ],
        )
        merged_table.merge(events_df, notes_df, batch_id)
        return merged_table.read().selectExpr("day(record_date) - 1", "text")

    assert_same_rows(
        merge_and_read(1, pulses((1, 5, "60")), (9, "Later")), [(5, "later")]
    )
    for _ in range(2):
        result_df = merge_and_read(
            2, pulses((2, 4, "61")), (8, "Earlier"), (8, "Earlier")
        )
        assert_same_rows(
            result_df, [(4, "earlier"), (4, ""), (4, ""), (5, ""), (5, ""), (5, "")]
        )
    assert merge_and_read(3, pulses((3, 4, "err"), (4, 5, "err"))).isEmpty()


def test_classify_changes_uses_null_safe_equality(spark):
    before_df = create_literal_df(
        spark, [(1, None), (2, None), (3, 1), (4, 1)], "key int, value int"
    )
    after_df = create_literal_df(
        spark, [(1, None), (2, 1), (3, 1), (5, None)], "key int, value int"
    )
    expected = [
        (1, None, "unchanged"),
        (2, 1, "updated"),
        (3, 1, "unchanged"),
        (5, None, "inserted"),
    ]
    assert_same_rows(classify_changes(before_df, after_df, ["key"]), expected)


def test_group_is_updated_when_duplicate_count_changes(spark):
    before_df = create_literal_df(
        spark, [(1, None), (1, None), (2, 1)], "key int, value int"
    )
    after_df = create_literal_df(
        spark, [(1, None), (1, None), (2, 1), (2, 1), (3, 1)], "key int, value int"
    )
    expected = [*[(1, None, "unchanged"), (2, 1, "updated")] * 2, (3, 1, "inserted")]
    assert_same_rows(classify_group_changes(before_df, after_df, ["key"]), expected)
