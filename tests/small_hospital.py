"""A synthetic hospital dataset small enough to verify by hand. Each row covers a boundary condition of some rule."""

from tests.support import timestamp_at

# Maps stay_id to (subject_id, hadm_id).
STAY_PARENT_IDS = {
    1: (1, 11),
    2: (1, 11),
    3: (1, 12),
    4: (2, 21),
    5: (3, 31),
    6: (3, 31),
    7: (4, 41),
    8: (4, 99),
    77: (1, 11),
}


def day(day_offset: int):
    return timestamp_at(day_offset).date()


def _rows(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=False)) for row in rows]


def _format_times(*times) -> list:
    """Format day offsets as timestamp strings to mimic manual entry. Strings and None pass through unchanged."""
    return [
        time if time is None or isinstance(time, str) else str(timestamp_at(time))
        for time in times
    ]


def _make_stay_row(stay_id, care_unit, in_time, out_time, los_days):
    return (
        stay_id,
        *STAY_PARENT_IDS[stay_id],
        care_unit,
        *_format_times(in_time, out_time),
        los_days,
    )


def _make_chart_event_row(
    row_id, stay_id, chart_time, item_id, value, numeric_value=None
):
    return (
        row_id,
        *STAY_PARENT_IDS[stay_id],
        stay_id,
        chart_time,
        item_id,
        value,
        numeric_value,
        "bpm" if item_id == 1 else None,
    )


def build_small_hospital_tables() -> dict[str, list[dict]]:
    return {
        "patients": _rows(
            "subject_id gender anchor_age dod",
            (1, "M", 95),
            (2, "F", 40, "2180-01-03"),
            (3, "M", None, "unknown"),
            (4, "F", 59, "2180-02-01"),
        ),
        "admissions": _rows(
            "hadm_id subject_id admittime dischtime deathtime",
            (11, 1, *_format_times(0, 20)),
            (12, 1, *_format_times(50, 51)),
            (21, 2, *_format_times("2180-01-01", 2)),
            (31, 3, *_format_times(0, 3, 4)),
            (41, 4, *_format_times(0, "2180-02-30")),
            (42, 4, *_format_times(32, 33, 32.5)),
            (91, 9, " 2180-01-01", ""),
        ),
        "icu_stays": _rows(
            "stay_id subject_id hadm_id first_careunit intime outtime los",
            _make_stay_row(1, "A", 0, 1, 1.0),
            _make_stay_row(2, "A", 1, 2, None),
            _make_stay_row(3, None, 32, 32.5, 0.5),
            _make_stay_row(4, "A", 0, 2, 2.0),
            _make_stay_row(5, "B", 0, 1, 1.0),
            _make_stay_row(6, "B", 0.5, 1.5, 3.0),
            _make_stay_row(7, "B", 0, 1, 1.0),
            _make_stay_row(8, "B", None, None, None),
        ),
        "chart_items": _rows(
            "itemid variable label choices",
            (1, "heart_rate", "Pulse"),
            (2, "heart_rate", "Monitor"),
            (3, "mean_bp", "Pressure"),
            (
                4,
                "gcs_eye",
                "Eyes",
                [{"text": "None", "score": 0}, {"text": "Open", "score": 4}],
            ),
            (5, "glucose", "Sugar"),
        ),
        "chart_events": _rows(
            "row_id subject_id hadm_id stay_id charttime itemid value valuenum valueuom",
            _make_chart_event_row(1, 1, timestamp_at(0), 1, "60"),
            _make_chart_event_row(2, 1, timestamp_at(0), 2, "70"),
            _make_chart_event_row(3, 1, timestamp_at(0.5), 1, "80"),
            _make_chart_event_row(4, 1, timestamp_at(1), 1, "90"),
            *(
                _make_chart_event_row(
                    3 + day_offset, 2, timestamp_at(day_offset), 1, "100"
                )
                for day_offset in range(2, 9)
            ),
            _make_chart_event_row(12, 4, timestamp_at(-0.5), 3, "64"),
            _make_chart_event_row(13, 4, timestamp_at(0), 3, "60"),
            _make_chart_event_row(14, 4, timestamp_at(0.25), 3, "65"),
            _make_chart_event_row(15, 4, timestamp_at(0.5), 3, "50"),
            _make_chart_event_row(16, 5, timestamp_at(0.5, minutes=30), 4, "None", 1.0),
            _make_chart_event_row(17, 5, timestamp_at(0.5, minutes=30), 1, "50"),
            _make_chart_event_row(18, 6, timestamp_at(0.5), 1, "55"),
            _make_chart_event_row(19, 6, timestamp_at(0.75), 4, " 3"),
            _make_chart_event_row(20, 7, timestamp_at(0), 1, "75"),
            _make_chart_event_row(21, 7, timestamp_at(0), 1, "err"),
            (22, 1, 11, None, None, 1, "1"),
            _make_chart_event_row(23, 77, timestamp_at(3), 9, "comment"),
            _make_chart_event_row(24, 1, timestamp_at(0), 4, "Open", 4.0),
        ),
        "discharge_notes": _rows(
            "note_id subject_id hadm_id charttime text",
            ("N1", 1, 11, timestamp_at(20), "Addendum"),
            ("N2", 1, 11, timestamp_at(19), "First: GAMMA forte."),
            ("N3", 2, 21),
            ("N4", 3, 31, timestamp_at(3), "gammas; Delta"),
            ("N5", 4, 41, timestamp_at(1), "Uncharted"),
            ("N6", 4, None, timestamp_at(1), "One"),
            ("N7", 4, None, timestamp_at(2), "Two"),
        ),
        "diagnosis_codes": _rows(
            "subject_id hadm_id seq_num icd_code icd_version",
            *(
                (*STAY_PARENT_IDS[stay_id], seq_num, code, 10)
                for stay_id in (1, 4, 5)
                for seq_num, code in ((2, "A"), (1, " B "))
            ),
            *[(1, 11, None, "007", 9)] * 2,
            (1, 11, 3, "", 9),
            (2, 21, 3, "A", 10),
            (2, 21, 1, "C"),
            (4, 41, 1, "Z", 10),
        ),
        "procedure_codes": _rows(
            "subject_id hadm_id seq_num chartdate icd_code icd_version",
            (1, 11, 1, day(1), "Q", 10),
            (1, 11, 2, day(0), "P", 10),
        ),
        "prescriptions": _rows(
            "pharmacy_id subject_id hadm_id drug starttime stoptime",
            (1, 1, 11, " GAMMA ", timestamp_at(0.25), timestamp_at(0.75)),
            (2, 1, 11, "gamma", timestamp_at(0.5), timestamp_at(1.5)),
            (3, 2, 21, "gamma", timestamp_at(0), timestamp_at(0)),
            (4, 3, 31, "gamma", None, timestamp_at(1)),
            (5, 1, 11, "Gamma forte", timestamp_at(3), timestamp_at(2)),
            (6, 1, 21, "delta", timestamp_at(0), timestamp_at(1)),
        ),
        "legacy_patients": _rows(
            "row_id subject_id gender dob", (1, 1, "M", "2180-01-01")
        ),
        "legacy_admissions": _rows(
            "row_id subject_id hadm_id admittime dischtime",
            (1, 1, 11, *_format_times(0, 5)),
        ),
        "legacy_notes": _rows(
            "row_id subject_id hadm_id chartdate charttime category text iserror",
            (1, 1, 11, day(0), timestamp_at(0), "Nursing", "Same", "0"),
            (2, 1, 11, day(0), timestamp_at(0), "Nursing", "Same"),
            (3, 1, 11, day(1), None, "Nursing", "Untimed"),
            (4, 1, 11, day(1), None, "Nursing", "Other"),
            (5, 1, 11, day(1), timestamp_at(1.25), "Nursing"),
            (6, 1, 11, day(1), timestamp_at(1.5), "Physician ", "Seen"),
            (7, 1, 11, day(2), timestamp_at(2), "Physician", "Near miss"),
            (8, 1, None, day(2), timestamp_at(2), "Nursing", "Outpatient"),
            (9, 1, 11, day(3), timestamp_at(3), "Nursing/other", "End"),
        ),
    }
