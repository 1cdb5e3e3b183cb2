"""Read per-file metadata from Parquet footers."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from meterlake import storage
from meterlake.schemas import LONG, TEXT, build_schema
from meterlake.sources.tables import create_empty_df, create_small_df
from meterlake.task_files import TaskFileSystem

logger = logging.getLogger(__name__)

FILE_METADATA_SCHEMA = build_schema(
    path=TEXT, byte_count=LONG, layout=TEXT, row_count=LONG, problem=TEXT
)

# A Parquet file ends with a 4-byte footer length followed by these magic bytes.
_MAGIC = b"PAR1"
_TRAILER_BYTES = 8
_BUFFER_BYTES = 1 << 20

# Spark types used to read Parquet's unsigned integers.
_UNSIGNED_TYPE_MAP = {
    "uint8": "short",
    "uint16": "integer",
    "uint32": "long",
    "uint64": "decimal(20,0)",
}


def inspect_files(
    spark: SparkSession, paths: Sequence[str], *, verify_pages: bool = False
) -> DataFrame:
    """Return one metadata row per data file at or under ``paths``, including zero-byte files.

    Readable files have a ``row_count`` and a ``layout`` (the Spark schema as JSON). Unreadable files
    have an error message in ``problem``. By default only footers are read, which detects non-Parquet
    and truncated files; ``verify_pages`` also decodes each file incrementally to detect corrupt pages.

    Files are read on the executors through Arrow. If Arrow cannot access the file system, the
    driver reads them sequentially through Hadoop.

    Storage errors are propagated and never reported as file corruption.
    """
    if not paths:
        return create_empty_df(spark, FILE_METADATA_SCHEMA)
    paths_df = storage.list_data_files(spark, paths)
    filesystem = TaskFileSystem.of(spark)

    def inspect_file(path: str, handle: BinaryIO) -> dict:
        with handle as file:
            return {"path": path, **_read_file_metadata(file, verify_pages)}

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                inspect_file(path, filesystem.open(path))
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(
                records, to_arrow_schema(FILE_METADATA_SCHEMA)
            )

    if filesystem.can_reach(storage.qualify_path(spark, paths[0])):
        return paths_df.mapInArrow(inspect_batches, FILE_METADATA_SCHEMA)
    logger.warning(
        "Arrow cannot reach %s, so footers are fetched one after another", paths[0]
    )
    records = (
        inspect_file(path, storage.ReadableFile(spark, path))
        for (path,) in paths_df.toLocalIterator()
    )
    return create_small_df(
        spark,
        (map(record.get, FILE_METADATA_SCHEMA.names) for record in records),
        FILE_METADATA_SCHEMA,
    )


def _read_file_metadata(file: BinaryIO, verify_pages: bool) -> dict:
    size = file.seek(0, 2)
    footer = _read_footer(file, size)
    try:
        parquet = pq.ParquetFile(pa.BufferReader(footer))
    except (pa.ArrowException, OSError) as error:
        return {"byte_count": size, "problem": str(error)}
    if verify_pages and (page_error := _detect_page_corruption(file)):
        return {"byte_count": size, "problem": page_error}
    fields = [
        {"name": field.name, "type": _to_spark_type(field.type)}
        for field in parquet.schema_arrow
    ]
    return {
        "byte_count": size,
        "layout": json.dumps({"fields": fields}),
        "row_count": parquet.metadata.num_rows,
    }


def _read_footer(file: BinaryIO, size: int) -> bytes:
    """Return the footer as a metadata-only Parquet file, or the trailing bytes if there is no footer."""
    file.seek(max(size - _TRAILER_BYTES, 0))
    trailer = file.read(_TRAILER_BYTES)
    footer_length = int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    if not trailer.endswith(_MAGIC) or footer_length > size:
        return trailer
    file.seek(size - footer_length)
    return _MAGIC + file.read(footer_length)


def _detect_page_corruption(file: BinaryIO) -> str | None:
    """Return the page decoding error, if any. Arrow raises the same error for storage failures."""

    def get_decoding_error() -> str | None:
        try:
            pq.ParquetFile(
                file, buffer_size=_BUFFER_BYTES, page_checksum_verification=True
            ).scan_contents()
        except (pa.ArrowException, OSError) as error:
            return str(error)
        return None

    if get_decoding_error() is None:
        return None
    # Rule out a storage failure: report corruption only if every byte is readable and decoding fails again.
    file.seek(0)
    while file.read(_BUFFER_BYTES):
        pass
    return get_decoding_error()


def _to_spark_type(arrow_type: pa.DataType) -> str | dict:
    """Convert an Arrow type to a Spark type in JSON form.

    Unsupported types fall back to binary, so that only jobs that read the column fail.
    """
    try:
        return (
            _UNSIGNED_TYPE_MAP.get(str(arrow_type))
            or from_arrow_type(arrow_type).jsonValue()
        )
    except PySparkTypeError:
        return "binary"
