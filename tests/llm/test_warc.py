import base64
import gzip
import hashlib
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table
from tests.support import assert_same_rows, collect_rows
from wardflow.llm import frames
from wardflow.llm.jobs import archived_pages, read_table
from wardflow.llm.warc import read_archives, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if (other_html or "") == (html or "") and other_id is not None
            ),
            default=None,
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n\tline\r\ncontent-length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def test_sample_pages_round_trip(spark, sample_dir):
    pages = collect_rows(read_table(spark, sample_dir, "pages"))
    assert_same_rows(
        archived_pages(spark, sample_dir).drop("url"), expected_records(pages)
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_text(1, 400_000),
    ]
    pages = [(100 - i, f"http://a/{i}", text) for i, text in enumerate(texts * 2)]
    pages += [
        (None, None, "one"),
        (None, "", "alone"),
        (-1, "http://é/a b\r\nPage-ID: 9", "tie"),
        (-1, None, "tie"),
    ]
    colliding_df = table(spark, pages, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest", "original"], lit(1))
    )
    colliding_df.write.parquet(str(tmp_path / "pages.parquet"))
    output_dir = tmp_path / "out put"
    records_df = archived_pages(spark, str(tmp_path), str(output_dir))
    assert_same_rows(records_df.drop("url"), expected_records(pages))
    assert ("http://é/a%20b%0D%0APage-ID:%209",) in collect_rows(
        records_df.select("url")
    )

    payloads = collect_rows(
        read_archives(spark, str(output_dir), 300_000).select("payload").distinct()
    )
    assert {payload.decode() for (payload,) in payloads} == {
        html or "" for _, _, html in pages
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_archives(colliding_df, str(output_dir))


def test_deduplicates_payloads_with_bloom_filter_fallback(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 5)
    pages = [(i, f"http://a/{i}", generate_text(i % 70, 5)) for i in range(100)]
    table(spark, pages, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        archived_pages(spark, str(tmp_path)).drop("url"), expected_records(pages)
    )


def test_skips_deduplication_below_min_revisit_bytes(spark, tmp_path):
    pages_df = table(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    assert write_archives(pages_df, str(tmp_path / "out"), min_revisit_bytes=3) == 4
    headers = {
        row.headers["page-id"]: row.headers
        for row in read_archives(spark, str(tmp_path / "out")).collect()
    }
    assert [headers[page_id]["warc-type"] for page_id in "1234"] == ["response"] * 3 + [
        "revisit"
    ]
    assert headers["4"]["warc-refers-to"] == headers["3"]["warc-record-id"]
    assert (
        len({record_headers["warc-record-id"] for record_headers in headers.values()})
        == 4
    )


def test_reads_each_record_once_regardless_of_split_boundaries(spark, tmp_path):
    """Uncompressed payloads containing gzip magic bytes or nested archives must not be mistaken for records."""
    random_bytes = random.Random(1).randbytes
    nested_archive = b"".join(make_gzip_member(random_bytes(200)) for _ in range(300))
    blocks = [
        b"first",
        nested_archive,
        b"\x1f\x8b\x08" * 500,
        gzip.compress(b"no record"),
        random_bytes(90_000),
        b"",
        make_gzip_member(b"last"),
    ]
    members = [make_gzip_member(block, level=0) for block in blocks]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()
    expected = [
        (sum(map(len, members[:i])), block, "folded line")
        for i, block in enumerate(blocks)
    ]
    for split_bytes in (9001, expected[2][0], expected[2][0] + 1, 1 << 20):
        records_df = read_archives(spark, str(tmp_path), split_bytes)
        assert_same_rows(
            records_df.selectExpr("offset", "payload", "headers['note']"), expected
        )


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-5], lambda data: data[:5500] + b"????" + data[5504:]]
)
def test_corrupt_archive_raises_on_read(spark, tmp_path, damage):
    # The archive is corrupted on purpose.
    archive_bytes = b"".join(
        make_gzip_member(random.Random(seed).randbytes(100)) for seed in range(50)
    )
    (tmp_path / "a.warc.gz").write_bytes(damage(archive_bytes))
    with pytest.raises(PythonException, match="has no WARC record"):
        read_archives(spark, str(tmp_path), 5000).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_archives(table(spark, [], PAGE_SCHEMA), str(tmp_path / "out")) == 0
    assert read_archives(spark, str(tmp_path / "out")).count() == 0
