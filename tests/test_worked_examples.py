"""Tests of audits, reports and derived tables against hand-computed results for the small hospital dataset."""

import math
from concurrent.futures import ThreadPoolExecutor
from statistics import correlation
from typing import NamedTuple

import pytest

from tests.small_hospital import day, build_small_hospital_tables
from tests.support import assert_same_rows, timestamp_at, collect_rows, write_tables
from wardflow.__main__ import JOBS

PULSE, EYE = "heart_rate", "gcs_eye"


class ResultSubset(NamedTuple):
    """A filter and column selection to apply to a large result, with the expected rows."""

    where: str
    columns: str
    rows: list[tuple]


def repeat_value(value: float, count: int) -> list[float]:
    return [value] * count


FINEST_GROUPS = [
    ("A", 1, 90, 2, 1, 0, 0, 0.5, 24),
    ("A", 0, 40, 1, 1, 1, 1, 0, 48),
    (None, 1, 90, 1, 1, 0, 0, 0, 12),
    ("B", 1, None, 2, 1, 0, 0, 0, 48),
    ("B", 0, 50, 1, 1, 0, 0, 1, 24),
]

EXPECTED = {
    "chart_item_coverage": [
        (1, PULSE, "Pulse", "mapped", 15, 3, 5, timestamp_at(0), timestamp_at(8)),
        (2, PULSE, "Monitor", "mapped", 1, 1, 1, timestamp_at(0), timestamp_at(0)),
        (
            3,
            "mean_bp",
            "Pressure",
            "mapped",
            4,
            1,
            1,
            timestamp_at(-0.5),
            timestamp_at(0.5),
        ),
        (4, EYE, "Eyes", "mapped", 3, 2, 3, timestamp_at(0), timestamp_at(0.75)),
        (5, "glucose", "Sugar", "unused", 0, 0, 0, None, None),
        (9, None, None, "unmapped", 1, 1, 1, timestamp_at(3), timestamp_at(3)),
    ],
    "coma_label_scores": [
        (4, EYE, "None", True, 0, 1, 0, 1),
        (4, EYE, "Open", True, 4, 1, 0, 0),
        (4, EYE, " 3", False, 3, 1, 1, 0),
    ],
    "item_unit_profile": [
        (1, "bpm", PULSE, 11, 50, 100, 100),
        (2, "", PULSE, 1, 70, 70, 70),
        (3, "", "mean_bp", 4, 50, 62, 65),
        (4, "", EYE, 2, 1, 2.5, 4),
    ],
    "chart_event_funnel": [
        (1, "loaded", 24, 0, 4),
        (2, "mapped", 23, 1, 4),
        (3, "keyed", 22, 1, 4),
        (4, "deduplicated", 20, 2, 4),
        (5, "valid", 18, 2, 3),
    ],
    "rejected_chart_rows": [
        (1, 1, PULSE, "60", "superseded", 2),
        (19, 4, EYE, " 3", "invalid_value", None),
        (20, 1, PULSE, "75", "superseded", 21),
        (21, 1, PULSE, "err", "invalid_value", None),
        (22, 1, PULSE, "1", "missing_key", None),
    ],
    "conflicting_readings": [
        (1, 11, 1, timestamp_at(0), PULSE, 2, 2, 60, 70, 70),
        (4, 41, 7, timestamp_at(0), PULSE, 2, 1, 75, 75, None),
    ],
    "readings_outside_stay": [
        (1, 4, 0, 4, 0, 0),
        (2, 7, 0, 1, 6, 0),
        (3, 0, 0, 0, 0, 0),
        (4, 4, 1, 3, 0, 0),
        (5, 2, 0, 2, 0, 0),
        (6, 1, 0, 1, 0, 0),
        (7, 0, 0, 0, 0, 0),
    ],
    "note_filter_funnel": [
        (1, "loaded", 9, 0),
        (2, "deduplicated", 7, 2),
        (3, "unflagged", 6, 1),
        (4, "category", 5, 1),
        (5, "has_admission", 4, 1),
    ],
    "displaced_notes": [
        (2, 1, 11, day(0), 1, True, True),
        (4, 1, 11, day(1), 3, False, False),
    ],
    "cohort_attrition": [
        (1, "admitted", 7, 5, 0),
        (2, "known_patient", 6, 4, 1),
        (3, "icu_stay", 5, 4, 1),
        (4, "charted", 3, 3, 2),
        (5, "noted", 3, 3, 0),
    ],
    "orphan_key_audit": [
        ("admissions", "patients", 7, 0, 1, 1),
        ("icu_stays", "admissions", 8, 0, 1, 1),
        ("chart_events", "icu_stays", 24, 1, 1, 1),
        ("discharge_notes", "admissions", 7, 2, 0, 0),
        ("diagnosis_codes", "admissions", 12, 0, 0, 0),
        ("procedure_codes", "admissions", 2, 0, 0, 0),
        ("prescriptions", "admissions", 6, 0, 1, 1),
        ("legacy_admissions", "legacy_patients", 1, 0, 0, 0),
        ("legacy_notes", "legacy_admissions", 9, 1, 0, 0),
    ],
    "time_field_audit": ResultSubset(
        "table_name IN ('patients', 'admissions')",
        "*",
        [
            ("patients", "dod", 1, 0, 2, 1, timestamp_at(2), timestamp_at(31)),
            ("admissions", "admittime", 0, 5, 1, 1, timestamp_at(0), timestamp_at(50)),
            ("admissions", "dischtime", 1, 5, 0, 1, timestamp_at(2), timestamp_at(51)),
            (
                "admissions",
                "deathtime",
                5,
                2,
                0,
                0,
                timestamp_at(4),
                timestamp_at(32.5),
            ),
        ],
    ),
    "death_record_conflicts": [
        (2, 21, "no_death_time", None, timestamp_at(2)),
        (3, 31, "no_death_date", timestamp_at(4), None),
        (3, 31, "outside_admission", timestamp_at(4), None),
        (4, 42, "dates_differ", timestamp_at(32.5), timestamp_at(31)),
        (4, 42, "admitted_after_death", timestamp_at(32.5), timestamp_at(31)),
    ],
    "overlapping_stays": [(3, 5, 6, 43_200, True)],
    "next_stay_gaps": [
        (1, 1, 2, 0, None, "none"),
        (1, 2, 3, 30, None, "new_admission"),
        (1, 3, None, None, None, "none"),
        (2, 4, None, None, 0, "none"),
        (3, 5, 6, -0.5, None, "none"),
        (3, 6, None, None, None, "none"),
        (4, 7, None, None, 30, "death"),
    ],
    "hospital_readmissions": [
        (1, 11, 12, 30, 1),
        (4, 41, 42, None, 0),
        *(
            (patient_id, admission_id, None, None, 0)
            for patient_id, admission_id in ((1, 12), (2, 21), (3, 31), (4, 42))
        ),
    ],
    "readmission_chains": [
        (1, 1, 1, timestamp_at(0), timestamp_at(1), 1, 1, 24, 0),
        (1, 2, 3, timestamp_at(1), timestamp_at(32.5), 2, 2, 12, 0),
        (2, 4, 4, timestamp_at(0), timestamp_at(2), 1, 1, 48, 1),
        (3, 5, 5, timestamp_at(0), timestamp_at(1), 1, 1, 24, 0),
        (3, 6, 6, timestamp_at(0.5), timestamp_at(1.5), 1, 1, 72, 0),
        (4, 7, 7, timestamp_at(0), timestamp_at(1), 1, 1, 24, 0),
    ],
    "unit_daily_census": [
        ("A", day(0), 2, 2, 0, 0),
        ("A", day(1), 3, 1, 1, 0),
        ("A", day(2), 2, 0, 2, 1),
        ("B", day(0), 3, 3, 0, 0),
        ("B", day(1), 3, 0, 3, 0),
        ("unknown", day(32), 1, 1, 1, 0),
    ],
    "outcome_rates_rollup": [
        (0, None, None, None, 7, 4, 1 / 7, 1 / 7, 2 / 7, 34),
        (1, "A", None, None, 3, 2, 1 / 3, 1 / 3, 1 / 3, 36),
        (1, "B", None, None, 3, 2, 0, 0, 1 / 3, 40),
        (1, None, None, None, 1, 1, 0, 0, 0, 12),
        *((2, unit, sex, None, *rates) for unit, sex, _, *rates in FINEST_GROUPS),
        *((3, *group) for group in FINEST_GROUPS),
    ],
    "survival_after_icu": [
        ("A", 2, 2, 1, 0, 0.5),
        ("A", 32, 1, 0, 1, 0.5),
        ("B", 31, 2, 1, 0, 0.5),
        ("B", 32, 1, 0, 1, 0.5),
    ],
    "sliding_week_vitals": ResultSubset(
        "day(record_date) IN (7, 8)",
        "*",
        [
            (1, 11, PULSE, day(6), 8, 7, 70, 92.5, 100),
            (1, 11, PULSE, day(7), 7, 7, 90, 690 / 7, 100),
        ],
    ),
    "first_day_vitals": [
        (1, 1, PULSE, 2, 70, 75, 80, 70, 80),
        (1, 1, EYE, 1, *repeat_value(4, 5)),
        (2, 4, "mean_bp", 3, 50, 175 / 3, 65, 60, 50),
        (3, 5, EYE, 1, *repeat_value(1, 5)),
        (3, 5, PULSE, 1, *repeat_value(50, 5)),
        (3, 6, PULSE, 1, *repeat_value(55, 5)),
    ],
    "low_pressure_episodes": [
        (2, 21, 4, timestamp_at(-0.5), timestamp_at(0), 2, 60, timestamp_at(0.25)),
        (2, 21, 4, timestamp_at(0.5), timestamp_at(0.5), 1, 50, None),
    ],
    "vitals_before_prescription": ResultSubset(
        "true",
        "pharmacy_id heart_rate heart_rate_time mean_bp mean_bp_time",
        [
            (1, 70, timestamp_at(0), None, None),
            (2, 80, timestamp_at(0.5), None, None),
            (3, None, None, 60, timestamp_at(0)),
            (4, None, None, None, None),
            (5, 100, timestamp_at(3), None, None),
            (6, None, None, None, None),
        ],
    ),
    "history_cutoffs": [
        (1, 11, 9, day(0), day(8), day(1), 1, 2),
        (2, 21, 2, day(-1), day(0), None, 0, 0),
        (3, 31, 1, day(0), day(0), None, 0, 0),
    ],
    "feature_missingness": ResultSubset(
        "feature IN ('heart_rate', 'gcs_eye', 'glucose')",
        "*",
        [
            (PULSE, 11, 2, 2 / 11, 3, 1, 2),
            (EYE, 11, 9, 9 / 11, 3, 1, 1),
            ("glucose", 11, 11, 1, 3, 3, 0),
        ],
    ),
    "feature_trajectories": ResultSubset(
        "feature = 'heart_rate' AND days_back IN (0, 7) OR feature = 'gcs_total' AND outcome = 1 AND days_back = 0",
        "*",
        [
            (PULSE, 0, 0, 2, 77.5, 66.25, 77.5, 88.75),
            (PULSE, 0, 7, 1, *repeat_value(90, 4)),
            ("gcs_total", 1, 0, 1, *repeat_value(0, 4)),
        ],
    ),
    "feature_correlations": ResultSubset(
        "feature_a IN ('gcs_eye', 'gcs_total') AND feature_b IN ('heart_rate', 'mean_bp')",
        "*",
        [
            (EYE, PULSE, 2, 1),
            (EYE, "mean_bp", 0, None),
            (
                "gcs_total",
                PULSE,
                9,
                correlation(
                    [4, *repeat_value(0, 7), 1], [90, *repeat_value(100, 7), 55]
                ),
            ),
            ("gcs_total", "mean_bp", 2, None),
        ],
    ),
    "cohort_characteristics": [
        ("all", 3, 3, 2 / 3, 1 / 3, 67.5, 55 / math.sqrt(2), 54, 60, 66),
        ("died", 1, 1, 0, 0, 40, None, 48, 48, 48),
        ("survived", 2, 2, 1, 0.5, 95, None, 72, 72, 72),
    ],
    "diagnosis_outcome_rates": [
        ("10:A", 3, 0, 1, 1 / 3, 1 / 3),
        ("10:B", 3, 3, 1, 1 / 3, 1 / 3),
        ("9:007", 1, 0, 1 / 3, 0, 1),
    ],
    "icu_drug_exposure": [
        (1, "gamma", 2, timestamp_at(0.25), timestamp_at(1), 18),
        (2, "gamma", 1, timestamp_at(1), timestamp_at(1.5), 12),
    ],
    "note_drug_reconciliation": [
        ("1_11", "gamma", 2, 1, "both"),
        ("1_11", "gamma forte", 1, 1, "both"),
        ("2_21", "gamma", 1, 0, "prescribed_only"),
        ("3_31", "gamma", 1, 0, "prescribed_only"),
        ("3_31", "delta", 0, 1, "mentioned_only"),
    ],
    "diagnosis_drug_pairs": [
        ("10:A", "gamma", 3, 3, 3, 1),
        ("10:B", "gamma", 3, 3, 3, 1),
    ],
    "frequent_diagnosis_sets": [
        (["10:A"], 1, 3, 1),
        (["10:B"], 1, 3, 1),
        (["10:A", "10:B"], 2, 3, 1),
    ],
    "comorbidity_groups": [
        ("10:A", 3, "10:A", 2),
        ("10:B", 3, "10:A", 2),
        ("9:007", 1, "9:007", 1),
    ],
    "hourly_panel": ResultSubset(
        "admission_id = 31 OR admission_id = 11 AND day(record_hour) = 1",
        "admission_id record_hour los_hours gcs_eye gcs_total heart_rate",
        [
            (11, timestamp_at(0), 24, 4, 4, 70),
            (11, timestamp_at(0.5), 24, None, 0, 80),
            (31, timestamp_at(0.5), 72, 1, 1, 55),
        ],
    ),
    "filled_daily_panel": ResultSubset(
        "day(record_date) IN (1, 3)",
        "admission_id los_hours heart_rate gcs_total carried_count default_count",
        [(11, None, 100, 15, 1, 14), (21, 48, 86, 15, 0, 15), (31, 72, 55, 12, 0, 14)],
    ),
    "admission_code_lists": [
        (
            "1_11",
            1,
            11,
            ["10:B", "10:A", "9:007"],
            ["10:Q", "10:P"],
            ["gamma", "gamma forte"],
        ),
        ("2_21", 2, 21, ["10:B", "10:A"], [], ["gamma"]),
        ("3_31", 3, 31, ["10:B", "10:A"], [], ["gamma"]),
    ],
    "panel_daily_treatments": ResultSubset(
        "size(drug_list) + size(procedure_list) > 0",
        "*",
        [(1, 11, day(1), ["gamma"], ["10:Q"]), (2, 21, day(0), ["gamma"], [])],
    ),
    "combined_note_cohort": [
        ("current", "1_11", 1, 11, 90, 1, 0, day(19), "first gamma forte."),
        ("current", "2_21", 2, 21, 40, 0, 1, None, ""),
        ("current", "3_31", 3, 31, None, 1, 0, day(3), "gammas; delta"),
        (
            "legacy",
            "1_11",
            1,
            11,
            90,
            1,
            0,
            day(1),
            "notes of type physician seen notes of type nursing untimed",
        ),
    ],
    "daily_note_documents": [
        (
            1,
            11,
            day(1),
            1,
            3,
            "Notes of type `Physician`:\nSeen\nNotes of type `Nursing`:\n\nUntimed",
        ),
        (1, 11, day(3), 2, 1, "Notes of type `Nursing/other`:\nEnd"),
    ],
    "last_valid_entries": ResultSubset(
        "stay_id > 4",
        "stay_id heart_rate gcs_total",
        [(5, 50, 1), (6, 55, 0), (7, 75, 0)],
    ),
    "notes_with_text_once": ResultSubset(
        "patient_id IN (1, 4)",
        "text",
        [("",), ("first gamma forte.",), ("uncharted",), ("one",), ("two",)],
    ),
    "folded_entry_days": ResultSubset(
        "observed_date < '2180-01-04'",
        "admission_id observed_date record_date",
        [
            (11, day(0), day(1)),
            *(
                (admission_id, day(offset), day(offset))
                for admission_id, offset in (
                    (11, 1),
                    (11, 2),
                    (21, -1),
                    (21, 0),
                    (31, 0),
                )
            ),
        ],
    ),
}


def as_floats(rows):
    """Convert ints to floats, since the expected rows use int literals for whole numbers."""
    return [
        tuple(float(value) if type(value) is int else value for value in row)
        for row in rows
    ]


def get_expected_subset(name: str) -> ResultSubset:
    return (
        EXPECTED[name]
        if isinstance(EXPECTED[name], ResultSubset)
        else ResultSubset("true", "*", EXPECTED[name])
    )


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Jobs run concurrently because one job on tiny tables leaves most cores idle."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("hospital"), build_small_hospital_tables(), files=2
    )

    def run_job(name):
        return collect_rows(
            JOBS[name](spark, data_dir)
            .filter(get_expected_subset(name).where)
            .select(*get_expected_subset(name).columns.split())
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == "test_by_hand"
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", EXPECTED)
def test_by_hand(results, name):
    assert_same_rows(
        as_floats(results[name].result()), as_floats(get_expected_subset(name).rows)
    )
