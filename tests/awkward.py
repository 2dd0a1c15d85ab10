"""Generate a small synthetic hospital dataset covering edge cases.

All patients, values and texts are synthetic, and many are deliberately corrupted. Timestamps are drawn from
a coarse grid so that ties are common, and the grid spans a daylight saving time transition. The data is
skewed: one patient accounts for about a third of every table.
"""

import random
from datetime import datetime, timedelta

START = datetime(2150, 3, 1)
SENTINEL_DATE = datetime(9999, 12, 31)
LONG_STAY_PATIENT_ID = 2**40 + 4

INVALID_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "0000-00-00 00:00:00",
    "2150-02-30",
    "2150-03-05 24:00:00",
    "2150-03-05 10:00:60",
    " 2150-03-05",
    "2150-03-05\n",
    "2150-03-05T10:00:00",
    "2150-3-5",
    "2150-03-05 10:00:00.5",
]
MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "err",
    "98F",
    "72d",
    "1_0",
    "12,5",
    "NaN",
    "inf",
    "1e999",
    "1e",
    ".",
    "0x1F",
    "７２",
]
MALFORMED_NUMBERS += [
    " +7.25e1\t",
    "-0",
    ".5",
    "64.",
    "1e9",
    "1.015",
    "65",
    "80\n",
    "80\u2028",
    'a "b", c\\\r\nd',
]
NOTE_PHRASES = [
    "Name: ___ Unit No: ___\r\nAdmission Date: ___ Discharge Date: ___\nDate of Birth: ___ Sex: F",
    'BP 120/80, T=98.6! Said "fine", then\\left.',
    "_-_-_ a__b a___b\0",
    "Café cafe\u0301 m² İ ΟΔΟΣ 😀 中文",
    "\u00a0wide\u2003space\x1f\x85\u200b",
    "  ",
    "",
]
NOTE_CATEGORIES = ["Physician ", "Nursing", "Nursing/other"] * 3 + [
    "Physician",
    "nursing",
    "Radiology",
    None,
]


def _choices(*pairs: tuple[str, int | None]) -> list[dict]:
    return [{"text": text, "score": score} for text, score in pairs]


ITEMS = [
    {"itemid": itemid, "variable": variable, "label": label, "choices": choices}
    for itemid, variable, label, choices in [
        (1, "heart_rate", "Pulse", None),
        (2, "mean_bp", "Cuff", None),
        (3, "mean_bp", "Line", None),
        (4, "temperature", "Temp °F", None),
        (5, "temperature", "Temp °C", None),
        (6, "weight", "Scale, LBS", None),
        (7, "weight", "Scale, kg", None),
        (8, "height", "Stature", None),
        (9, "height", "Stature (Cm)", None),
        (10, "capillary_refill", "Nail bed", None),
        (
            11,
            "gcs_eye",
            "Eyes",
            _choices(("None", 0), ("Open", 4), ("Open", 1), ("2", 3)),
        ),
        (
            12,
            "gcs_motor",
            "Movement",
            _choices(("Does as asked", 6), ("won't `move`\\", 1), ("5", None)),
        ),
        (13, "gcs_verbal", "Speech", _choices(("V1.0 tube/airway", 1), ("Lucid", 5))),
        (14, "lactate", "A variable that is no feature", None),
        (15, "systolic_bp", "Cuff, upper", None),
        (2**35, "ph", "Never charted", None),
    ]
]


class _HospitalDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random.random() < null_rate else value

    def time(self, days: int = 16) -> datetime:
        return START + timedelta(
            days=self.random.randrange(days), hours=self.pick([0, 2.5, 2.75, 12, 23.5])
        )

    def time_text(self, timestamp: datetime) -> str | None:
        return self.pick(
            [str(timestamp)] * 7
            + [str(timestamp.date()), self.pick(INVALID_TIMESTAMPS)]
        )

    def span(self, start: datetime) -> tuple[str | None, str | None]:
        return self.time_text(start), self.time_text(
            start + timedelta(days=self.pick([-1, 0, 0.5, 1, 1, 3, 40]))
        )

    def text(self) -> str | None:
        return self.maybe(
            " ".join(self.random.choices(NOTE_PHRASES, k=self.pick([1, 1, 3])))
        )

    def parent(self, rows: list[dict], *keys: str) -> dict:
        """Sample foreign keys from `rows`, skewed toward the first row and occasionally with a wrong `subject_id`."""
        row = rows[0] if self.random.random() < 1 / 3 else self.pick(rows)
        ids = {key: row[key] for key in ("subject_id", *keys)}
        return (
            ids | {"subject_id": self.pick([7, 999])}
            if self.random.random() < 0.05
            else ids
        )

    def patients(self) -> list[dict]:
        return [
            {
                "row_id": patient_id,
                "subject_id": patient_id,
                "gender": self.pick(["M", "M", "F", "m", "M ", None]),
                "anchor_age": self.pick([18, 45, 49, 91, -3, None]),
                "dob": self.time_text(
                    datetime(self.pick([1850, 2060, 2061, 2100, 2150, 2151]), 6, 1)
                ),
                "dod": self.maybe(self.time_text(self.time(50)), 0.4),
            }
            for patient_id in [LONG_STAY_PATIENT_ID, *range(1, 25)]
        ]

    def admissions(self, patients: list[dict]) -> list[dict]:
        rows = []
        for i in range(45):
            admit_time, discharge_time = self.span(self.time())
            death_time = self.maybe(self.time_text(self.time()), 0.7)
            timestamps = {
                "admittime": admit_time,
                "dischtime": discharge_time,
                "deathtime": death_time,
            }
            ids = self.parent(patients) if i else {"subject_id": LONG_STAY_PATIENT_ID}
            rows.append(ids | timestamps | {"row_id": i, "hadm_id": 2**33 + i})
        return rows

    def stays(self, admissions: list[dict]) -> list[dict]:
        rows = []
        for i in range(90):
            in_time, out_time = self.span(self.time(self.pick([16, 16, 90])))
            rows.append(
                self.parent(admissions, "hadm_id")
                | {"stay_id": 2**34 - i, "intime": in_time, "outtime": out_time}
                | {
                    "first_careunit": self.pick(
                        ["North", "North", "South ", "unknown", None]
                    )
                }
                | {"los": self.pick([0.0, 0.5, 1.25, 2.0, 7.75, float("nan"), None])}
            )
        rows[0] |= {key: admissions[0][key] for key in ("subject_id", "hadm_id")}
        return rows

    def chart(self, stays: list[dict]) -> list[dict]:
        choices_by_item = {
            item["itemid"]: [choice["text"] for choice in item["choices"] or ()]
            for item in ITEMS
        }
        choices_by_item[10] = ["Refill NORMAL", "Abnormal, slow", "Quick"]
        rows = []
        for id_offset in self.random.sample(range(10**4), 4000):
            item_id = self.pick([*range(1, 18), 2, 2, 3])
            timestamp = self.time()
            valid_value = self.pick(
                choices_by_item.get(item_id)
                or [str(self.random.randrange(550, 750) / 10)]
            )
            ids = self.parent(stays[:70], "hadm_id", "stay_id")
            rows.append(
                ids
                | {
                    "row_id": 2**32 + id_offset,
                    "itemid": item_id,
                    "stay_id": self.maybe(ids["stay_id"], 0.02),
                }
                | {
                    "charttime": self.maybe(
                        timestamp + timedelta(microseconds=self.pick([0] * 9 + [250])),
                        0.02,
                    )
                }
                | {
                    "storetime": self.maybe(
                        timestamp + timedelta(hours=self.pick([0, 24, 25, 9000, 50000]))
                    )
                }
                | {
                    "value": self.pick(
                        [valid_value] * 4 + [self.pick(MALFORMED_NUMBERS)]
                    )
                }
                | {
                    "valuenum": self.pick(
                        [1.0, 2.0, 3.5, 4.0, 5.0] * 4
                        + [None, float("nan"), float("inf"), 3e9]
                    )
                }
                | {"valueuom": self.pick(["u", "U ", "", None])}
            )
        return rows

    def discharge_notes(self, admissions: list[dict]) -> list[dict]:
        rows = []
        for i in range(80):
            ids = self.parent(admissions, "hadm_id")
            rows.append(
                ids
                | {
                    "note_id": f"N{i}",
                    "hadm_id": self.maybe(ids["hadm_id"]),
                    "note_seq": self.pick([1, 2, None]),
                }
                | {
                    "charttime": self.maybe(self.time(2), 0.2),
                    "storetime": self.maybe(self.time(2000)),
                }
                | {"text": self.text()}
            )
        return self.with_copies(rows)

    def codes(self, admissions: list[dict]) -> list[dict]:
        codes = [
            "001",
            " 001 ",
            "1",
            "a2",
            "A2",
            "",
            " ",
            None,
            *(f"R{i}" for i in range(25)),
        ]
        return self.with_copies(
            [
                self.parent(admissions, "hadm_id")
                | {
                    "icd_code": self.pick(codes[: self.pick([4, 33])]),
                    "icd_version": self.pick([9, 9, 9, 10, None]),
                }
                | {
                    "seq_num": self.pick([1, 2, 3, None]),
                    "chartdate": self.maybe(self.time().date()),
                }
                for _ in range(600)
            ]
        )

    def prescriptions(self, admissions: list[dict]) -> list[dict]:
        rows = []
        for i in range(400):
            start = self.time(30)
            stop = self.pick(
                [start + timedelta(days=days) for days in (-1, 0, 0.25, 1, 2, 17)]
                + [SENTINEL_DATE]
            )
            rows.append(
                self.parent(admissions, "hadm_id")
                | {
                    "pharmacy_id": self.maybe(i // 2),
                    "starttime": self.maybe(start),
                    "stoptime": self.maybe(stop),
                }
                | {
                    "drug": self.pick(
                        [
                            "Alfazol",
                            " ALFAZOL ",
                            "Betavar",
                            "Émulin",
                            "zetol",
                            " ",
                            None,
                        ]
                    )
                }
                | {
                    "gsn": self.pick(["000123", "000123 004567", None]),
                    "ndc": self.pick(["0", "00042"]),
                }
            )
        return self.with_copies(rows)

    def legacy_notes(self, admissions: list[dict]) -> list[dict]:
        rows = []
        for row_id in self.random.sample(range(1000), 400):
            ids = self.parent(admissions, "hadm_id")
            timestamp = self.time(4)
            rows.append(
                ids
                | {
                    "row_id": row_id,
                    "hadm_id": self.maybe(ids["hadm_id"]),
                    "storetime": self.maybe(self.time(2000)),
                }
                | {
                    "chartdate": self.maybe(timestamp.date()),
                    "charttime": self.maybe(timestamp, 0.2),
                    "text": self.text(),
                }
                | {
                    "category": self.pick(NOTE_CATEGORIES),
                    "iserror": self.pick([None] * 10 + ["0", "1"]),
                }
            )
        return rows

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 5)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all twelve raw tables, keyed by table name."""
    generator = _HospitalDataGenerator(seed)
    patients = generator.patients()
    admissions = generator.admissions(patients)
    stays = generator.stays(admissions)
    conflicting_admissions = [
        row | {"row_id": -row["row_id"], "admittime": "2151-01-01"}
        for row in admissions[1::4]
    ]
    return {
        "patients": patients,
        "admissions": admissions,
        "icu_stays": stays,
        "chart_items": ITEMS,
        "chart_events": generator.chart(stays),
        "discharge_notes": generator.discharge_notes(admissions),
        "diagnosis_codes": generator.codes(admissions),
        "procedure_codes": generator.codes(admissions),
        "prescriptions": generator.prescriptions(admissions),
        "legacy_patients": generator.with_copies(patients),
        "legacy_admissions": admissions + conflicting_admissions,
        "legacy_notes": generator.legacy_notes(admissions),
    }
