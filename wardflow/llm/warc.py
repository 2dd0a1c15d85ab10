"""Read and write web archives (WARC, ISO 28500) with one gzip member per record.

These files can be read in parallel without an index. Each task scans its input split for the gzip magic number
and validates each candidate offset by decompressing it and parsing a WARC header. A task owns the records that
start within its split, and reads past the end of the split to finish the last one.

Tasks open files through PyArrow, so the folder must be on a supported filesystem: HDFS, S3, GCS, Azure or a mount.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    sha1,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardflow.llm.frames import sparse_join
from wardflow.llm.words import SLICE_BYTES, slice_by_weight, estimate_text_bytes
from wardflow.sources.files import HadoopPath
from wardflow.sources.scratch import materialize

SPLIT_BYTES = 32 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
# Deflate stores incompressible data verbatim, in blocks of at most this size.
_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 8192
_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when no complete WARC record is found at the expected offset."""


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write `page_id`, `url` and `html` rows to a new `folder`, one file per task, and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID is written as
    a response record and the rest as revisit records. IDs are stored in the `Page-ID` and `Refers-To-Page-ID`
    headers. Files are renamed into place only when complete, so failed or retried tasks leave no extra records.

    Null html is written as an empty payload. A null ID or URL omits that header, and spaces and control characters
    in URLs are percent-encoded. All duplicate rows are written, and rows tied for the lowest ID are all responses.
    Other columns are ignored, and empty input produces a folder with no archives.
    """
    target = HadoopPath(pages_df.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists")
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("digest")
    )
    digest_groups = payloads_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = digest_groups.agg(
        F.min("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    joined_df = sparse_join(
        payloads_df, materialize(originals_df.drop("pages")), "digest", "left"
    )
    records_df = joined_df.withColumns(
        {
            "original": nullif("original", "page_id"),
            "row": monotonically_increasing_id(),
        }
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts_df = records_df.mapInArrow(
        partial(_write_file, target.qualified(), date, level), "records long"
    )
    total = counts_df.agg(F.sum("records")).first()[0] or 0
    HadoopPath(pages_df.sparkSession, f"{folder}/_SUCCESS").create("")
    return total


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the `*.warc.gz` files at `path`, with one input split of `split_bytes` per task.

    Returns one row per record: its `file` and `offset`, `headers` keyed by lowercase name, `http_head` if it
    contains an HTTP message, the remaining `payload`, and `payload_digest` as base32 SHA-1. The digest is computed
    from the payload, except for revisit records, which have no payload and use the digest in their header. Results
    do not depend on `split_bytes`. A corrupt or truncated file fails the read; an empty file yields no records.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    starts = expr(f"explode(sequence(0L, length - 1, {split_bytes}L))")
    splits_df = files_df.select("path", "length", starts.alias("start"))
    partitioned_df = splits_df.repartitionByRange(
        max(splits_df.count(), 1), "path", "start"
    )
    return partitioned_df.mapInArrow(
        partial(_read_splits, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_weight(
            estimate_text_bytes(batch["payload"]), SLICE_BYTES
        )
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, folder = _resolve_filesystem(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    record_count = 0
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path) as file:
        for chunk in chain([first_chunk], chunks):
            members = (
                zlib.compress(_encode_record(date, **page), level, _GZIP_FORMAT)
                for page in chunk.to_pylist()
            )
            file.write(b"".join(members))
            record_count += len(chunk)
    fs.move(temp_path, f"{folder}/part-{TaskContext.get().partitionId():05d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _encode_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: int | None,
    row: int,
) -> bytes:
    def make_record_id(name: object) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {name} {digest.hex()}').urn}>"

    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        block += payload
        fields = {"WARC-Type": "response", "WARC-Record-ID": make_record_id(page_id)}
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": make_record_id(f"revisit {row}"),
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "Refers-To-Page-ID": original,
        }
    fields |= {
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


@dataclass(frozen=True)
class _Record:
    start: int
    end: int
    headers: Mapping[str, str]
    block: bytes


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, file_path = _resolve_filesystem(split["path"])
        with fs.open_input_file(file_path) as file:
            reader = _ArchiveReader(file, split["path"], split["length"])
            records = reader.records(split["start"], split["start"] + split_bytes)
            yield from _to_record_batches(
                _record_to_row(split["path"], record) for record in records
            )


class _ArchiveReader:
    """A buffered WARC reader that uses large reads to minimize requests to remote storage."""

    def __init__(self, file: pa.NativeFile, path: str, size: int):
        self.file, self.path, self.size = file, path, size
        self.window, self.window_start = b"", 0

    def records(self, start: int, stop: int) -> Iterator[_Record]:
        """Yield the records that start in the byte range `[start, stop)`.

        Also validates as far ahead as the next split does when checking its first record. Corruption that would
        make the next split skip valid records therefore raises an error in this one.
        """
        offset = self._first_record(start, stop) if start else 0
        if offset is None:
            return
        for record in self._run(offset, stop):
            offset = record.end
            yield record
        self._check_run(offset)

    def _first_record(self, start: int, stop: int) -> int | None:
        while start < min(stop, self.size):
            magic_index = self._read(start, _READ_BYTES + len(_GZIP_MAGIC) - 1).find(
                _GZIP_MAGIC
            )
            start += _READ_BYTES if magic_index < 0 else magic_index
            if magic_index >= 0 and start < stop:
                try:
                    self._check_run(start)
                    return start
                except CorruptArchiveError:
                    start += 1
        return None

    def _check_run(self, offset: int) -> None:
        """Validate a record boundary by parsing consecutive records for more than one stored block, or to EOF.

        Records of an archive nested in a payload also parse, but cannot continue past a Deflate stored block.
        """
        for _ in self._run(offset, offset + _STORED_BLOCK_BYTES + 1):
            pass

    def _run(self, offset: int, stop: int) -> Iterator[_Record]:
        while offset < min(stop, self.size):
            record = self._record(offset)
            offset = record.end
            yield record

    def _record(self, start: int) -> _Record:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        chunks = []
        offset = start
        try:
            while not decompressor.eof:
                data = self._read(offset, _READ_BYTES)
                offset += len(data)
                chunks.append(decompressor.decompress(data))
                if not data or not _VERSION_PATTERN.match(chunks[0]):
                    raise ValueError("not the start of a whole record")
            header_bytes, _, body = b"".join(chunks).partition(b"\r\n\r\n")
            lines = re.sub(
                r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
            ).split("\r\n")[1:]
            headers = {
                name.lower(): value.strip(" \t")
                for name, _, value in (line.partition(":") for line in lines)
            }
            length = int(headers["content-length"])
            if not 0 <= length <= len(body) or body[length:].strip():
                raise ValueError("the member is not exactly one record")
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptArchiveError(
                f"{self.path} has no WARC record at byte {start}: {error}"
            ) from error
        return _Record(
            start, offset - len(decompressor.unused_data), headers, body[:length]
        )

    def _read(self, offset: int, size: int) -> bytes:
        if (
            not self.window_start
            <= offset
            <= min(offset + size, self.size)
            <= self.window_start + len(self.window)
        ):
            self.window, self.window_start = (
                self.file.read_at(SLICE_BYTES, offset),
                offset,
            )
        return self.window[
            offset - self.window_start : offset - self.window_start + size
        ]


def _record_to_row(path: str, record: _Record) -> dict:
    http_head, payload = None, record.block
    if record.headers.get("content-type", "").startswith("application/http"):
        header_bytes, _, payload = record.block.partition(b"\r\n\r\n")
        http_head = header_bytes.decode("latin-1")
    if record.headers.get("warc-type") == "revisit":
        digest = (
            record.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    values = (
        path,
        record.start,
        list(record.headers.items()),
        http_head,
        payload,
        digest,
    )
    return dict(zip(_RECORD_SCHEMA.names, values, strict=True))


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row["payload"]) + 512
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD_SCHEMA)
