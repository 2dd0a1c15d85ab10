"""Unit tests for column expressions, with hand-computed expected results. All test data is synthetic."""

import re
import sys
import unicodedata
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from tests.support import timestamp_at, collect_rows
from wardflow.functions.codes import drug_name, record_id, versioned_code
from wardflow.functions.coma import choices_literal, gcs_total, label_to_score
from wardflow.functions.labels import (
    age_capped,
    hospital_mortality,
    sex_flag,
    unit_mortality,
)
from wardflow.functions.numbers import parse_numeric
from wardflow.functions.text import clean_text
from wardflow.functions.times import elapsed_days, parse_timestamp, to_hour
from wardflow.operators.frames import create_literal_df

HEADER = "Name: ___ Unit No: ___\nAdmission Date: ___ Discharge Date: ___\nDate of Birth: ___ "


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks a column function against (*inputs, expected) cases."""

    def assert_cases(function, input_types, cases):
        schema = ", ".join(
            f"c{index} {data_type}" for index, data_type in enumerate(input_types)
        )
        input_df = create_literal_df(spark, [case[:-1] for case in cases], schema)
        results = collect_rows(input_df.select(function(*map(col, input_df.columns))))
        assert [result for (result,) in results] == [case[-1] for case in cases]

    return assert_cases


def reference_clean_text(text: str) -> str:
    """Clean text character by character in pure Python, as a reference for `clean_text`."""
    valid_chars = [
        char
        for char in "".join(re.split("_{3,}", text))
        if unicodedata.category(char)[0] in "LN" or char.isspace() or char in "_.,!?;"
    ]
    normalized = " ".join("".join(valid_chars).lower().split())
    return normalized.replace(
        "name unit no admission date discharge date date of birth ", ""
    )


def test_clean_text(check):
    cases = [
        (HEADER + "Sex: F", "sex f"),
        (HEADER, "name unit no admission date discharge date date of birth"),
        ("BP 120/80, T=98.6!", "bp 12080, t98.6!"),
        ("a__b a___b", "a__b ab"),
        ("_-_-_", "___"),
        (" Café  m²\t", "café m²"),
        ("a - b $1 \\", "a b 1"),
        ("ΟΔΟΣ İ", "οδος i\u0307"),
        (None, ""),
    ]
    check(clean_text, ["string"], cases)


def test_clean_text_does_not_truncate_long_text(check):
    texts = ["word " * 400_000 + "END!", "é" * 500_000 + "#", "#" * 200_000 + "x"]
    check(
        clean_text, ["string"], [(text, reference_clean_text(text)) for text in texts]
    )


def test_clean_text_normalizes_all_unicode_whitespace(check):
    spaces = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
    check(clean_text, ["string"], [(f"{space}a{space}b", "a b") for space in spaces])


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ9é中_ \t\r\n\xa0\u2028\u0301.,;-$\\😀", max_size=30),
        min_size=50,
        max_size=50,
    )
)
def test_clean_text_matches_reference_implementation(check, texts):
    check(
        clean_text, ["string"], [(text, reference_clean_text(text)) for text in texts]
    )


def test_parse_numeric(check):
    valid_cases = [
        ("72", 72.0),
        (" +7.2E1\t", 72.0),
        (".5", 0.5),
        ("5.", 5.0),
        ("-3", -3.0),
    ]
    invalid_inputs = [
        "98F",
        "72d",
        "1_0",
        "12,5",
        "NaN",
        "inf",
        "1e999",
        "1e",
        ".",
        "",
        "0x1F",
        "７２",
        "7\u2028",
        None,
    ]
    check(
        parse_numeric,
        ["string"],
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_parse_timestamp(check):
    valid_cases = [
        ("2180-02-29 02:30:00", datetime(2180, 2, 29, 2, 30)),
        ("1850-01-02", datetime(1850, 1, 2)),
    ]
    invalid_inputs = [
        "2181-02-29",
        "2180-01-01 24:00:00",
        "0000-01-01",
        "2180-01-01 ",
        "2180-01-01 10:00",
        "today",
        "",
        None,
    ]
    check(
        parse_timestamp,
        ["string"],
        valid_cases + [(text, None) for text in invalid_inputs],
    )


def test_strict_parsing_accepts_fractional_seconds_and_raises_on_invalid_input(check):
    def parse_strict(text):
        return parse_timestamp(text, strict=True)

    check(
        parse_strict,
        ["string"],
        [("2180-01-01 00:00:00.25", timestamp_at(seconds=0.25)), (None, None)],
    )
    with pytest.raises(Exception, match="Unreadable time: soon"):
        check(parse_strict, ["string"], [("soon", None)])


def test_time_functions_ignore_daylight_saving(check):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    check(
        to_hour,
        ["timestamp_ntz"],
        [(dst_gap_time, datetime(2024, 3, 10, 2)), (None, None)],
    )
    check(
        elapsed_days,
        ["timestamp_ntz"] * 2,
        [
            (dst_gap_time, datetime(2024, 3, 10, 14, 30), 0.5),
            (timestamp_at(1), timestamp_at(0), -1.0),
        ],
    )


def test_mortality_treats_date_without_time_as_midnight(check):
    def build_mortality_labels(date, time, icu_in, icu_out, admit_time, discharge_time):
        return array(
            unit_mortality(date, time, icu_in, icu_out),
            hospital_mortality(date, time, admit_time, discharge_time),
        )

    stay_times = (
        timestamp_at(hours=10),
        timestamp_at(4, hours=9),
        timestamp_at(hours=8),
        timestamp_at(9, hours=12),
    )
    cases = [
        (None, None, [0, 0]),
        (timestamp_at(0), None, [0, 0]),
        (timestamp_at(0), timestamp_at(hours=20), [1, 1]),
        (timestamp_at(4), timestamp_at(4, hours=23), [1, 1]),
        (None, timestamp_at(9, hours=12), [0, 1]),
        (timestamp_at(10), None, [0, 0]),
    ]
    check(
        build_mortality_labels,
        ["timestamp_ntz"] * 6,
        [(date, time, *stay_times, labels) for date, time, labels in cases],
    )


def test_age_is_capped_at_both_ends(check):
    birth_date_cases = [
        (datetime(2130, 12, 31), 50),
        (datetime(2091, 1, 1), 89),
        (datetime(1880, 1, 1), 90),
        (timestamp_at(0), 90),
    ]
    check(
        age_capped,
        ["timestamp_ntz"] * 2,
        [(timestamp_at(0), *case) for case in [*birth_date_cases, (None, None)]],
    )


def test_sex_flag(check):
    check(sex_flag, ["string"], [("M", 1), ("m", 0), ("M ", 0), ("F", 0), (None, 0)])


def test_gcs_scores(check):
    choices = choices_literal({"None": 0, "Lucid": 5, "2": 3})
    cases = [
        ("None", 0.0),
        ("Lucid", 5.0),
        ("2", 3.0),
        ("lucid", None),
        (" 4.5", 4.5),
        (None, None),
    ]
    check(lambda text: label_to_score(text, choices), ["string"], cases)
    check(
        gcs_total,
        ["double"] * 3,
        [(4.0, 6.0, 5.0, 15.0), (4.0, None, None, 4.0), (None, None, None, 0.0)],
    )


def test_formats_record_ids_codes_and_drug_names(check):
    check(record_id, ["bigint"] * 2, [(2**40, 7, "1099511627776_7"), (1, None, None)])
    check(
        versioned_code,
        ["int", "string"],
        [(9, " 0a1 ", "9:0a1"), (9, " ", None), (None, "1", None)],
    )
    check(drug_name, ["string"], [(" ALFAZOL ", "alfazol"), (" ", None), (None, None)])
