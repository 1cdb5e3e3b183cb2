"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory containing ``bundles/`` in the :mod:`meterlake.llm.seekable_zstd` format
and a Parquet ``index/`` that maps each record ID to its bundle, frame and offset. Each task attempt
writes to unique file names and readers only use bundles in the committed index, so a lost executor
leaves an orphaned file at worst.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake import storage
from meterlake.llm.arrays import SLICE_BYTES, text_slices
from meterlake.llm.seekable_zstd import BundleReader, BundleWriter, RecordLocation
from meterlake.operators.lookup import attach
from meterlake.task_files import TaskFileSystem

INDEX_SCHEMA = "record_id string, bundle string, frame long, offset long, length long"
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BLANK_LINE = b"\r\n\r\n"


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    *,
    captured_at: datetime | None = None,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the index.

    Identical payloads are deduplicated: the page with the highest ID is written as a response record
    and the rest as revisit records. Null IDs sort lowest, and the URL breaks ties. ``captured_at``
    sets the record date and defaults to now. The write fails if the archive already has an index.

    A null ``html`` becomes an empty payload, and an oversized payload extends its frame. A null or
    empty ``url`` becomes ``about:blank``; spaces and control characters in URLs are percent-encoded.
    Duplicate rows are each written with the same record ID. Empty input produces an empty index.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    fs = TaskFileSystem.of(spark)
    root = storage.qualify_path(spark, archive_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in text_slices(batch["payload"])
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            bundle = f"bundles/{uuid.uuid4().hex}.warc.zst"
            with fs.create(f"{root}/{bundle}") as file:
                writer = BundleWriter(file, frame_bytes, level)
                for page in chain([first_row], rows):
                    writer.add(page["record_id"], _serialize_record(page, warc_date))
                    if file.tell() >= bundle_bytes:
                        break
                writer.finish()
            yield pa.RecordBatch.from_pylist(
                [
                    {"record_id": record_id, "bundle": bundle, **loc._asdict()}
                    for record_id, loc in writer.directory
                ]
            )

    _with_originals(pages).mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(
        storage.join(archive_dir, "index")
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: each record's bundle, frame, and offset and length within the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(storage.join(archive_dir, "index"))


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records into a DataFrame with :data:`RECORD_SCHEMA`.

    Revisit records have a null ``payload`` but include the size and digest of the referenced payload.
    The job fails if a response's payload does not match its digest.
    """
    fs = TaskFileSystem.of(spark)
    root = storage.qualify_path(spark, archive_dir)

    def read_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in chain.from_iterable(
            batch["bundle"].to_pylist() for batch in batches
        ):
            with fs.open(f"{root}/{bundle}") as file:
                reader = BundleReader(file)
                yield from _parse_record_batches(
                    reader.records(loc for _, loc in reader.directory())
                )

    bundles = read_index(spark, archive_dir).select("bundle").distinct()
    partitioned_bundles = bundles.repartition(spark.sparkContext.defaultParallelism)
    return partitioned_bundles.mapInArrow(
        read_bundles, from_arrow_schema(RECORD_SCHEMA)
    )


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Look up records by ``record_id``, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    fs = TaskFileSystem.of(spark)
    root = storage.qualify_path(spark, archive_dir)

    def read_indexed_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = chain.from_iterable(batch.to_pylist() for batch in batches)
        for bundle, group in groupby(entries, key=lambda entry: entry["bundle"]):
            locations = [
                RecordLocation(entry["frame"], entry["offset"], entry["length"])
                for entry in group
            ]
            with fs.open(f"{root}/{bundle}") as file:
                yield from _parse_record_batches(BundleReader(file).records(locations))

    entries = read_index(spark, archive_dir).join(
        record_ids.select("record_id"), "record_id", "left_semi"
    )
    entries_by_bundle = entries.repartition("bundle").sortWithinPartitions("bundle")
    return entries_by_bundle.mapInArrow(
        read_indexed_records, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add ``record_id`` and, for duplicate payloads, the ``original`` record that stores the payload."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.make_valid_utf8("url").alias("url")
    # Deduplicate on SHA-256, because the SHA-1 used for record digests has known collisions.
    hashed = pages.select(
        F.col("page_id").cast("long"),
        url,
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_id())
    originals = hashed.groupBy("content").agg(
        F.max(F.struct("page_id", "url", "record_id")).alias("original"),
        F.count("*").alias("copies"),
    )
    return attach(
        hashed, originals.where("copies > 1").drop("copies"), ["content"], "left"
    ).drop("content")


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that record IDs are stable across task retries."""
    hex_digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or _PLACEHOLDER_URL
    )


def _serialize_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["record_id"] != page["record_id"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in warc_headers.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _split_header_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_header_and_body(record)
    http_headers, payload = _split_header_and_body(
        body[: int(warc_headers["Content-Length"])]
    )
    digest = warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http_headers["Content-Length"])
    is_response = warc_headers["WARC-Type"] == "response"
    if is_response and (_payload_digest(payload), len(payload)) != (digest, size):
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )

    def get_int_header(name: str) -> int | None:
        return int(warc_headers[name]) if name in warc_headers else None

    return {
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "page_id": get_int_header("Page-ID"),
        "url": warc_headers["WARC-Target-URI"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": get_int_header("Refers-To-Page-ID"),
        "refers_to_record": (
            None if is_response else warc_headers["WARC-Refers-To"].strip("<>")
        ),
        "payload": payload if is_response else None,
    }


def _parse_record_batches(records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in records:
        rows.append(_parse_record(record))
        batch_bytes += len(record)
        if batch_bytes >= 8 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
