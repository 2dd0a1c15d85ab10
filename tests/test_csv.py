"""Tests for the CSV readers. Input files are written with Python's csv module and contain synthetic text."""

import gzip
import random

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    collect_rows,
    session_settings,
    write_csv,
)
from wardflow.plans.study import Study
from wardflow.sources.csv import scan_csv, scan_csv_multiline, scan_csv_ordered
from wardflow.sources.landing import (
    ingest_admissions,
    ingest_chart_events,
    ingest_notes,
)
from wardflow.sources.records import CsvRecords

COLUMNS = {"id": "bigint", "text": "string"}


def generate_adversarial_texts(count: int, fragments: list[str]) -> list[str]:
    rng = random.Random(3)
    fragments = [
        *fragments,
        "a",
        " ",
        '"',
        '""',
        ",",
        "\\",
        "\t",
        "é😀",
        "None",
        "NaN",
        "#",
        "id,text",
        "\0",
        "\ufeff",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 40])))
        for _ in range(count)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("multiline", [False, True])
def test_round_trip_preserves_text_and_row_order(spark, tmp_path, multiline, line_end):
    texts = [
        *generate_adversarial_texts(400, ["\n", "\r\n", "\n\n", "\r"]),
        "long line\n" * 2000,
    ]
    texts = texts if multiline else [text.replace("\n", "") for text in texts]
    rows = [(text, row_id, texts[row_id - 1]) for row_id, text in enumerate(texts)]
    path = write_csv(
        tmp_path / "my notes.csv", [("TEXT", "ID", "MORE"), *rows], line_end
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        scanned_df = scan_csv(
            spark,
            path,
            {"line": "bigint", **COLUMNS, "more": "string"},
            multiline,
            order="line",
        )
        assert (scanned_df.rdd.getNumPartitions() == 1) == multiline
        ordered_rows = collect_rows(scanned_df.orderBy("line").drop("line"))
    assert ordered_rows == [
        (row_id, text or None, more or None) for text, row_id, more in rows
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_parses_quoted_carriage_return_and_quote_in_unquoted_field(
    spark, tmp_path, multiline
):
    (tmp_path / "a.csv").write_bytes(b'id,text\n1,"a\rb"\n2,70"\n3,plain\n4,71"\n')
    expected = [(1, "a\rb"), (2, '70"'), (3, "plain"), (4, '71"')]
    assert_same_rows(scan_csv(spark, str(tmp_path), COLUMNS, multiline), expected)


def test_filters_never_parse_headers_partial_records_or_blank_lines(spark, tmp_path):
    for filename, first_id in (("a.csv", 1), ("b.csv", 3)):
        write_csv(
            tmp_path / filename,
            [COLUMNS, (first_id, "one line"), (), (first_id + 1, "two,\nlines, too")],
        )
    filtered_df = scan_csv_multiline(spark, str(tmp_path), COLUMNS).filter("id > 1")
    assert_same_rows(
        filtered_df, [(2, "two,\nlines, too"), (3, "one line"), (4, "two,\nlines, too")]
    )


def test_order_column_missing_from_some_files_raises(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [COLUMNS, (7, "x")])
    write_csv(tmp_path / "b.csv", [["text"], ["y"]])
    with pytest.raises(ValueError, match="b.csv lacks id"):
        scan_csv(spark, str(tmp_path), COLUMNS, order="id")


def test_unterminated_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,text," + "x" * 100_000)
    with pytest.raises(ValueError, match="no header line"):
        scan_csv(spark, str(tmp_path), COLUMNS)


def test_line_numbers_are_contiguous_across_files_and_splits(spark, tmp_path):
    rows = list(enumerate(generate_adversarial_texts(900, []), start=1))
    for filename, file_rows in {
        "c.csv": rows[500:],
        "a.csv": rows[:20],
        "b/empty.csv": [],
        "b/more.csv": rows[20:500],
    }.items():
        write_csv(tmp_path / filename, [COLUMNS, *file_rows])
    (tmp_path / "_SUCCESS").touch()
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_df = scan_csv_ordered(spark, str(tmp_path), COLUMNS)
        assert_same_rows(
            numbered_df, [(row_id, row_id, text or None) for row_id, text in rows]
        )


def test_resolves_columns_by_name_per_file(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [("\ufeffid", "text"), (1, "007")])
    with gzip.open(tmp_path / "b.csv.gz", "wt") as file:
        file.write(',"Text",site,ID,id\n0,x,north,2,3\n')
    assert_same_rows(scan_csv(spark, str(tmp_path), COLUMNS), [(1, "007"), (2, "x")])
    all_columns_df = scan_csv(
        spark,
        str(tmp_path),
        COLUMNS | {"seen": "date"},
        optional=["seen"],
        keep_extra=True,
    )
    assert_same_rows(
        all_columns_df.select("id", "site", "seen"),
        [(1, None, None), (2, "north", None)],
    )


def test_missing_column_or_file_fails_fast(spark, tmp_path):
    with pytest.raises(ValueError, match="a.csv lacks the column.* text"):
        scan_csv(spark, write_csv(tmp_path / "a.csv", [("id", "note")]), COLUMNS)
    with pytest.raises(FileNotFoundError):
        scan_csv(spark, str(tmp_path / "absent"), COLUMNS)


def test_malformed_id_raises(spark, tmp_path):
    with pytest.raises(Exception, match="Unreadable id: one"):
        scan_csv(
            spark, write_csv(tmp_path / "a.csv", [COLUMNS, ("one", "x")]), COLUMNS
        ).collect()


CHART_HEADER = "subject_id hadm_id stay_id caregiver_id charttime storetime itemid value valuenum valueuom".split()


def test_ingest_chart_events(spark, tmp_path):
    row = (1, 2, 3, None, timestamp_at(0), None, 4, " None ", "NaN", "")
    ingested_df = ingest_chart_events(
        spark,
        write_csv(tmp_path / "chart.csv", [CHART_HEADER, row, row]),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        ingested_df,
        [
            (row_id, 1, 2, 3, None, timestamp_at(0), None, 4, " None ", None, None)
            for row_id in (1, 2)
        ],
    )


def test_malformed_chart_time_raises_and_writes_no_output(spark, tmp_path):
    path = write_csv(
        tmp_path / "chart.csv",
        [CHART_HEADER, (1, 2, 3, None, "2180-02-30", None, 4, "", "", "")],
    )
    with pytest.raises(Exception, match="Unreadable time: 2180-02-30"):
        ingest_chart_events(spark, path, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("single_line", [[], ["chart_events"]])
def test_chart_events_without_row_ids_use_single_scan_with_column_pruning(
    spark, tmp_path, single_line
):
    def load_readings(filename, *rows):
        path = write_csv(
            tmp_path / filename,
            [CHART_HEADER, *((1, 2, 3, "?", *row, "", "") for row in rows)],
        )
        return Study(
            CsvRecords(
                spark,
                {"chart_events": path, "chart_items": f"{path}-none"},
                single_line,
            )
        ).readings()

    heart_rate_item_id = 220045
    readings_df = load_readings(
        "a.csv",
        (timestamp_at(0), "?", heart_rate_item_id, "60"),
        (timestamp_at(0), "?", heart_rate_item_id, "50"),
        ("?", "?", 1, "unmapped"),
    )
    assert_same_rows(readings_df.select("value"), [(50.0,)])
    (scan,) = [
        line
        for line in get_executed_plan(readings_df).splitlines()
        if "FileScan" in line
    ]
    assert "FileScan csv" in scan and "storetime" not in scan
    with pytest.raises(Exception, match="Unreadable time"):
        load_readings(
            "b.csv", ("?", timestamp_at(0), heart_rate_item_id, "60")
        ).collect()


def test_ingest_notes_unions_discharge_and_legacy_sources(spark, tmp_path):
    shared_columns = ("subject_id", "hadm_id", "charttime", "text")
    discharge_path = write_csv(
        tmp_path / "d.csv",
        [("note_id", *shared_columns), ("N1", 1, None, timestamp_at(0), "a\r\nb")],
    )
    legacy_path = write_csv(
        tmp_path / "l.csv",
        [(*shared_columns, "category", "row_id"), (2, 3, None, "", "Physician ", 9)],
    )
    assert_same_rows(
        ingest_notes(spark, discharge_path, legacy_path, str(tmp_path / "out")),
        [
            ("discharge_notes", "N1", 1, None, timestamp_at(0), None, "a\r\nb"),
            ("legacy_notes", "9", 2, 3, None, "Physician ", None),
        ],
    )


def test_ingest_admissions_flags_malformed_timestamp_columns(spark, tmp_path):
    header = ("deathtime", "dischtime", "admittime", "hadm_id", "subject_id")
    path = write_csv(
        tmp_path / "a.csv",
        [
            header,
            ("?", "", "2180-02-30", 2, 1),
            ("", "2180-01-02", timestamp_at(0), 3, 1),
        ],
    )
    ingested_df = ingest_admissions(spark, path, str(tmp_path / "out"))
    assert sorted(collect_rows(ingested_df)) == [
        (1, 2, None, None, None, "admittime,deathtime"),
        (1, 3, timestamp_at(0), timestamp_at(1), None, ""),
    ]


@pytest.fixture
def log_in_parts(spark, tmp_path):
    """Write IDs 1 to 30 across three CSV files and yield their directory with automatic broadcast joins disabled."""
    for part in range(3):
        write_csv(
            tmp_path / f"{part}.csv",
            [
                ("id", "text"),
                *((10 * part + line_number, "x") for line_number in range(1, 11)),
            ],
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield str(tmp_path)


def test_adds_order_column_without_shuffle(spark, log_in_parts):
    scanned_df = scan_csv(
        spark, log_in_parts, {"line": "bigint", **COLUMNS}, order="line"
    )
    assert [row[1] for row in sorted(collect_rows(scanned_df))] == list(range(1, 31))
    assert "Exchange hashpartitioning" not in get_executed_plan(scanned_df)


def test_assigns_line_numbers_without_shuffle(spark, log_in_parts):
    numbered_df = scan_csv_ordered(spark, log_in_parts, COLUMNS)
    assert_same_rows(
        numbered_df, [(line_number, line_number, "x") for line_number in range(1, 31)]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(numbered_df)
