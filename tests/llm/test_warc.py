"""Tests for WARC archives: round trips and compatibility with a standard Zstandard decoder."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark import TaskContext

from meterlake.llm.seekable_zstd import BundleReader, BundleWriter
from meterlake.llm.warc import fetch_records, read_archive, write_archive
from meterlake.schemas import LONG, TEXT, build_schema
from meterlake.sources.tables import create_small_df
from tests.llm.texts import generate_text
from tests.support import assert_rows, rows_of

PAGES_SCHEMA = build_schema(
    page_id=LONG, url=TEXT, html=TEXT, record_id=TEXT, content=TEXT
)


def make_pages_df(spark, rows):
    return create_small_df(
        spark, [(*row, "extra", "extra") for row in rows], PAGES_SCHEMA
    )


def make_archive_bytes(records):
    buffer = io.BytesIO()
    writer = BundleWriter(buffer, frame_bytes=1000, level=3)
    for i, record in enumerate(records):
        writer.add(f"r{i}", record)
    writer.finish()
    return buffer.getvalue()


RECORDS = [generate_text(i, 20 + 9 * i).encode() for i in range(30)]


def test_bundle_is_valid_zstd_with_complete_seek_table():
    bundle = make_archive_bytes(RECORDS)
    stream = zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True)
    assert stream.readall() == b"".join(RECORDS)
    num_frames, _, magic = struct.unpack("<IBI", bundle[-9:])
    compressed_sizes, decompressed_sizes = zip(
        *struct.iter_unpack("<II", bundle[-9 - 8 * num_frames : -9])
    )
    assert magic == 0x8F92EAB1 and 5 < num_frames < len(RECORDS)
    assert (sum(compressed_sizes) + 17 + 8 * num_frames, sum(decompressed_sizes)) == (
        len(bundle),
        sum(map(len, RECORDS)),
    )


def test_record_lookup_skips_preceding_frames():
    bundle = bytearray(make_archive_bytes(RECORDS))
    # Simulate corruption in the first frame.
    bundle[30:40] = bytes(10)
    reader = BundleReader(io.BytesIO(bundle))
    locations = dict(reader.directory())
    assert list(reader.records([locations["r17"]])) == [RECORDS[17]]
    with pytest.raises(zstandard.ZstdError):
        list(reader.records([locations["r0"]]))
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(bundle[:-1]))


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, any_scale):
    html_with_warc_header = "<p>é</p>\r\n\r\nWARC/1.1\r\n"
    long_text = generate_text("long", 200_000)
    cases = [
        ((1, "http://a/1", html_with_warc_header), "http://a/1", 7),
        (
            (7, "http://a/x y\r\nEvil: 1", html_with_warc_header),
            "http://a/x%20y%0D%0AEvil:%201",
            None,
        ),
        ((None, "http://a/é", html_with_warc_header), "http://a/é", 7),
        ((2, None, None), "about:blank", 3),
        ((3, "", ""), "about:blank", None),
        ((4, "http://a/4", long_text), "http://a/4", None),
        *[((5, "http://a/5", "twice"), "http://a/5", None)] * 2,
    ]
    write_archive(make_pages_df(spark, [page for page, _, _ in cases]), str(tmp_path))
    expected = []
    for (page_id, _, html), url, refers_to in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", refers_to, None) if refers_to else ("response", None, payload)
        )
        expected.append((page_id, url, len(payload), digest, *record_fields))
    columns = "page_id url payload_bytes payload_digest record_type refers_to payload"
    assert_rows(read_archive(spark, str(tmp_path)), columns, expected)


def test_fetches_records_by_id_across_bundles(spark, tmp_path):
    rows = [
        (page_id, f"http://a/{page_id}", generate_text(page_id, 200))
        for page_id in range(60)
    ]
    index_df = write_archive(
        make_pages_df(spark, rows).coalesce(1),
        str(tmp_path),
        frame_bytes=4000,
        bundle_bytes=8000,
    )
    assert len(set(rows_of(index_df, "bundle"))) > 2 and max(
        rows_of(index_df, "offset")
    ) > (0,)
    requested_df = read_archive(spark, str(tmp_path)).where("page_id in (3, 41)")
    assert_rows(
        fetch_records(requested_df, str(tmp_path)),
        "payload",
        [(rows[n][2].encode(),) for n in (3, 41)],
    )


def test_ignores_bundles_from_failed_task_attempts(spark, tmp_path, configure):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Stands in for a lost executor")

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    pages_df = make_pages_df(
        spark, [(page_id, "http://a", f"page {page_id}") for page_id in range(20)]
    ).coalesce(1)
    write_archive(
        pages_df.mapInArrow(fail_on_first_attempt, pages_df.schema), str(tmp_path)
    )
    Path(tmp_path, "bundles", "unlisted.warc.zst").write_bytes(b"cut off")
    assert_rows(
        read_archive(spark, str(tmp_path)),
        "page_id",
        [(page_id,) for page_id in range(20)],
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archive(make_pages_df(spark, []), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).count() == 0
