"""Tests for the output tables, with hand-computed expected results. All patients, values and texts are synthetic."""

import math
import re

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_raw_table,
    collect_rows,
    run_sql,
)
from wardflow.crosscheck import get_reference_sql
from wardflow.features import Settings
from wardflow.operators.frames import create_literal_df
from wardflow.plans import jobs
from wardflow.plans.chart import (
    extract_chart_entries,
    find_stays_with_readings,
    readings,
    pivot_chart_events,
)
from wardflow.plans.cohort import build_cohort_extract, merge_panel_and_notes
from wardflow.plans.display import with_display_names
from wardflow.plans.legacy import build_first_day_documents
from wardflow.plans.panel import (
    build_daily_series,
    build_one_hot_series,
    aggregate_stay_days,
)
from wardflow.plans.stays import build_labelled_stays
from wardflow.sources import dictionary as dictionary_module
from wardflow.sources.dictionary import ItemDictionary
from wardflow.sources.standard_items import build_standard_dictionary

PULSE = 220045
GLUCOSE = 220621
WEIGHT = 226512
LINE_SYSTOLIC = 220050
CUFF_SYSTOLIC = 220179
EYE, MOTOR, VERBAL = 220739, 223901, 223900
IDS = {"subject_id": 1, "hadm_id": 1}


@pytest.fixture(scope="module")
def dictionary(spark):
    return ItemDictionary(build_standard_dictionary(spark))


@pytest.fixture(scope="module")
def entries(spark, dictionary):
    """Return a factory that builds chart entries from (stay_id, charttime, itemid, value, valuenum) in row_id order."""

    def create_entries(*rows):
        columns = ("row_id", "stay_id", "charttime", "itemid", "value", "valuenum")
        events = [
            IDS | dict(zip(columns, (row_id, *row), strict=False))
            for row_id, row in enumerate(rows)
        ]
        return extract_chart_entries(
            create_raw_table(spark, "chart_events", reversed(events)), dictionary
        )

    return create_entries


@pytest.fixture(scope="module")
def panel(spark, dictionary, entries):
    """Return a factory that builds the daily panel for one admission in which stay 2 starts before stay 1."""
    stays_df = create_literal_df(
        spark,
        [
            (1, 1, 2, timestamp_at(0), 0, 24.0, 1, 50, 1),
            (1, 1, 1, timestamp_at(hours=6), 0, 48.0, 0, 50, 1),
        ],
        "patient_id long, admission_id long, stay_id long, icu_in timestamp_ntz, "
        "outcome int, los_hours double, readmission int, age int, sex int",
    )

    def build_panel(*rows, settings=Settings()):
        pivoted_df = pivot_chart_events(
            entries(*rows), dictionary, settings.features, settings.one_hot
        )
        if settings.one_hot:
            return build_one_hot_series(stays_df, pivoted_df, dictionary, settings)
        return build_daily_series(
            stays_df,
            aggregate_stay_days(pivoted_df, settings.features),
            settings.features,
        )

    return build_panel


def test_standard_items_are_converted(entries):
    cases = [
        (223761, "98.6", None, 37.0),
        (223761, "100", None, 37.78),
        (223762, "37.456", None, 37.46),
        (226531, "150", None, 68.04),
        (WEIGHT, "1.015", None, 1.01),
        (226707, "70", None, 177.8),
        (226730, "170", None, 170.0),
        (223951, "Normal <3 Seconds", None, 0.0),
        (224308, "Abnormal >3 Seconds", None, 1.0),
        (223951, "Brisk", None, None),
        (EYE, "To Speech", 3.0, 3.0),
        (PULSE, "98F", 98.0, None),
        (223835, "50", None, 50.0),
        (999999, "1", 1.0, None),
    ]
    result_df = readings(
        entries(*((1, timestamp_at(day), *case[:3]) for day, case in enumerate(cases)))
    )
    expected = [
        (timestamp_at(day), case[3])
        for day, case in enumerate(cases)
        if case[3] is not None
    ]
    assert sorted(collect_rows(result_df.select("record_time", "value"))) == expected


def test_deduplication_uses_last_entry_per_variable_even_if_invalid(entries):
    entries_df = entries(
        (1, timestamp_at(0), LINE_SYSTOLIC, "120"),
        (1, timestamp_at(0), CUFF_SYSTOLIC, "110"),
        (1, timestamp_at(1), LINE_SYSTOLIC, "120"),
        (1, timestamp_at(1), CUFF_SYSTOLIC, "err"),
    )
    assert collect_rows(readings(entries_df).select("record_time", "value")) == [
        (timestamp_at(0), 110.0)
    ]


def test_finds_stays_with_valid_readings_after_deduplication(entries):
    entries_df = entries(
        (1, timestamp_at(0), PULSE, "60"),
        (2, timestamp_at(0), PULSE, "60"),
        (2, timestamp_at(1), PULSE, "err"),
        (3, timestamp_at(0), PULSE, "60"),
        (3, timestamp_at(0), PULSE, "err"),
        (4, timestamp_at(0), PULSE, "err"),
    )
    assert_same_rows(
        find_stays_with_readings(entries_df).select("stay_id"), [(1,), (2,)]
    )


def test_results_are_unchanged_when_dictionary_exceeds_broadcast_limit(
    spark, dictionary, monkeypatch
):
    pulse_event = IDS | {
        "row_id": 1,
        "stay_id": 1,
        "charttime": timestamp_at(0),
        "itemid": PULSE,
        "value": "60",
    }
    events_df = create_raw_table(spark, "chart_events", [pulse_event])
    expected = collect_rows(readings(extract_chart_entries(events_df, dictionary)))
    monkeypatch.setattr(dictionary_module, "MAX_BROADCAST_ITEMS", 5)
    large_dictionary = ItemDictionary(dictionary.items)
    assert (
        collect_rows(readings(extract_chart_entries(events_df, large_dictionary)))
        == expected
    )
    assert (large_dictionary.variables(), large_dictionary.scores("gcs_eye")) == (
        dictionary.variables(),
        dictionary.scores("gcs_eye"),
    )


def test_older_days_are_aggregated_into_eighth_latest_day(panel):
    days = [1, 2, 3, 5, 6, 7, 8, 9, 10, 20]
    result_df = panel(
        (1, timestamp_at(1), WEIGHT, "70"),
        *((1, timestamp_at(day), PULSE, str(60 + day)) for day in days),
    )
    expected = [
        (timestamp_at(day).date(), 60.0 + day, 70.0 if day == 3 else None)
        for day in days[2:]
    ]
    assert_same_rows(result_df.select("record_date", "heart_rate", "weight"), expected)


def test_later_stay_takes_precedence_for_non_null_columns(panel):
    result_df = panel(
        (2, timestamp_at(hours=20), GLUCOSE, "100"),
        (2, timestamp_at(hours=20), PULSE, "70"),
        (1, timestamp_at(hours=7), PULSE, "80"),
    )
    assert collect_rows(result_df.select("glucose", "heart_rate", "los_hours")) == [
        (100.0, 80.0, 48.0)
    ]


def test_gcs_total_is_recomputed_per_day(panel, entries, dictionary):
    rows = [
        (1, timestamp_at(hours=8), EYE, "", 4.0),
        (1, timestamp_at(hours=9), MOTOR, "", 6.5),
        (1, timestamp_at(hours=10), PULSE, "80"),
    ]
    assert_same_rows(
        pivot_chart_events(entries(*rows), dictionary).select("gcs_total"),
        [(4.0,), (6.5,), (0.0,)],
    )
    assert collect_rows(panel(*rows).select("gcs_total")) == [(10,)]


def test_custom_feature_list_keeps_every_charted_day(panel):
    result_df = panel(
        (1, timestamp_at(0), PULSE, "80"),
        (1, timestamp_at(1), GLUCOSE, "90"),
        settings=Settings(features=("ph", "heart_rate")),
    )
    assert result_df.columns[8:] == ["ph", "heart_rate"]
    assert_same_rows(result_df.select("heart_rate"), [(80.0,), (None,)])


def test_one_hot_panel_without_gcs_features(panel):
    result_df = panel(
        (1, timestamp_at(0), 223951, "Abnormal"),
        settings=Settings(one_hot=True, features=("capillary_refill", "ph")),
    )
    assert [row[8:] for row in collect_rows(result_df)] == [(None, 0, 1)]


def test_one_hot_panel_requires_vocabularies(entries, dictionary):
    dictionary_without_choices = ItemDictionary(
        dictionary.items.selectExpr(
            "* EXCEPT (choices)", "slice(choices, 1, 0) AS choices"
        )
    )
    with pytest.raises(ValueError, match="choices for gcs_eye"):
        build_one_hot_series(
            entries(),
            pivot_chart_events(entries(), dictionary_without_choices, one_hot=True),
            dictionary_without_choices,
        )


def test_one_hot_panel_with_display_names(panel):
    result_df = panel(
        (1, timestamp_at(0), EYE, "To Speech"),
        (1, timestamp_at(0), MOTOR, "Obeys Commands"),
        (1, timestamp_at(0), VERBAL, "Oriented"),
        (1, timestamp_at(1), EYE, "None"),
        (1, timestamp_at(2), PULSE, "80"),
        settings=Settings(one_hot=True),
    )
    daily_rows = (
        with_display_names(result_df).orderBy("RecordTime").toArrow().to_pylist()
    )
    assert len(daily_rows[0]) == 67
    assert [
        [
            name.split("scale ")[1]
            for name, value in row.items()
            if "->" in name and value
        ]
        for row in daily_rows
    ] == [
        [
            "eye opening->To Speech",
            "motor response->Obeys Commands",
            "total->14",
            "verbal response->Oriented",
        ],
        ["eye opening->None"],
        [],
    ]


def test_one_hot_merge_matches_reference_implementation(spark, awkward_dir, tmp_path):
    panel_df = jobs.daily_panel_one_hot(spark, awkward_dir, str(tmp_path))
    _, notes = run_sql(
        awkward_dir,
        f"{get_reference_sql('clean_discharge_notes')} ORDER BY record_time NULLS LAST, text",
    )
    expected, seen_record_ids = [], set()
    for patient_id, admission_id, date, *values in sorted(collect_rows(panel_df)):
        record_id = f"{patient_id}_{admission_id}"
        for _, time, _, text in (
            note for note in notes if (note[0], note[2]) == (patient_id, admission_id)
        ):
            expected.append(
                (
                    record_id,
                    patient_id,
                    date,
                    admission_id,
                    *values,
                    time,
                    "" if record_id in seen_record_ids else text,
                )
            )
            seen_record_ids.add(record_id)
    assert_same_rows(
        jobs.multimodal_panel_one_hot(spark, awkward_dir, str(tmp_path)), expected
    )


def test_readmission_boundaries(spark):
    cases = [
        (timestamp_at(0), None, 0),
        (timestamp_at(seconds=1), None, 1),
        (timestamp_at(30), None, 1),
        (timestamp_at(30, seconds=1), None, 0),
        (timestamp_at(-0.5), None, 0),
        (None, timestamp_at(9), 1),
        (None, timestamp_at(0), 0),
        (timestamp_at(150), timestamp_at(9), 0),
        (None, None, 0),
    ]
    patients, stays = [], []
    for patient_id, (next_icu_in, death_date, _) in enumerate(cases):
        ids = {"subject_id": patient_id, "hadm_id": patient_id}
        patients.append(ids | {"dod": death_date and str(death_date)})
        stays.append(
            ids
            | {
                "stay_id": patient_id,
                "intime": str(timestamp_at(-3)),
                "outtime": str(timestamp_at(0)),
            }
        )
        stays.append(
            ids
            | {"stay_id": 100 + patient_id, "intime": next_icu_in and str(next_icu_in)}
        )
    parent_dfs = [
        create_raw_table(spark, table, patients) for table in ("admissions", "patients")
    ]
    labels_df = build_labelled_stays(
        create_raw_table(spark, "icu_stays", stays), *parent_dfs
    )
    first_stays_df = labels_df.filter("stay_id < 100").select("stay_id", "readmission")
    assert_same_rows(
        first_stays_df, [(patient_id, case[2]) for patient_id, case in enumerate(cases)]
    )


def test_first_day_document(spark):
    notes = [
        (0, 8, "Radiology", None, "displaces the next, so this day has no usable note"),
        (0, 8, "Nursing", None, "lost"),
        (1, None, "Nursing", None, "C"),
        (1, 8, "Nursing", None, "B"),
        (1, 11, "Physician ", None, "A"),
        (1, 7, "Nursing/other", None, "D"),
        (1, 9, "Nursing", "0", "flagged"),
        (1, 10, "Physician", None, "category without its space"),
        (2, 8, "Physician ", None, "E"),
    ]
    rows = [
        IDS
        | {
            "row_id": row_id,
            "chartdate": timestamp_at(day).date(),
            "charttime": hour and timestamp_at(day, hours=hour),
        }
        | {"category": category, "iserror": error_flag, "text": text}
        for row_id, (day, hour, category, error_flag, text) in enumerate(notes)
    ]
    expected_text = "notes of type physician a notes of type nursing b c notes of type nursingother d"
    assert collect_rows(
        build_first_day_documents(create_raw_table(spark, "legacy_notes", rows))
    ) == [(1, 1, timestamp_at(1).date(), expected_text)]


def test_merge_stores_text_once_and_selects_individual_one_hot_columns(spark, panel):
    panel_df = panel(
        *((1, timestamp_at(day), PULSE, "80") for day in range(3)),
        settings=Settings(one_hot=True),
    )
    notes_df = create_literal_df(
        spark,
        [(1, timestamp_at(5), 1, "addendum"), (1, timestamp_at(4), 1, "summary")],
        "patient_id long, record_time timestamp_ntz, admission_id long, text string",
    )
    merged_df = merge_panel_and_notes(
        panel_df,
        notes_df,
        Settings(merged_features=("heart_rate", "capillary_refill->1.0")),
    )
    assert merged_df.columns[9:] == [
        "heart_rate",
        "capillary_refill->1.0",
        "note_time",
        "text",
    ]
    expected = [
        (
            timestamp_at(day).date(),
            timestamp_at(note_day),
            "summary" if (day, note_day) == (0, 4) else "",
        )
        for day in range(3)
        for note_day in (4, 5)
    ]
    assert_same_rows(merged_df.select("record_date", "note_time", "text"), expected)


def test_cohort_extract_neither_duplicates_nor_deduplicates_rows(spark):
    cohort_df = create_literal_df(
        spark, [(1, 1)] * 3, "patient_id long, admission_id long"
    )
    codes_df = create_raw_table(
        spark,
        "diagnosis_codes",
        [IDS | {"icd_code": "007"}] * 2 + [{"subject_id": 2, "hadm_id": 1}],
    )
    assert (
        collect_rows(
            build_cohort_extract(codes_df, cohort_df).select("record_id", "icd_code")
        )
        == [("1_1", "007")] * 2
    )


@pytest.mark.parametrize(
    "choice",
    [
        {"window": -1},
        {"horizon_days": 0},
        {"features": ("gcs_total",)},
        {"categorical": {"mood": []}},
        {"windows": 1},
    ],
)
def test_invalid_settings_are_rejected(choice):
    with pytest.raises(ValueError):
        Settings.from_values(choice)
