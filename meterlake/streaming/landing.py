"""Ingestion of raw JSON responses, one per file, into the response tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from meterlake.schemas import TEXT, build_schema
from meterlake.streaming.runner import create_file_stream_reader


def read_response_files(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Read the ``*.json`` files arriving in ``landing_dir`` as a stream of responses with ``schema``.

    Request parameters come from the partition directories, as in ``site=h00012/`` or
    ``fsym=BTC/tsym=USD/``. ``fetched_at`` is the file's modification time and ``response_id`` is a
    hash of its path. Producers should write atomically, giving a file its final name only once it
    is complete.
    """
    derived_columns = {
        "response_id": F.xxhash64("_metadata.file_path"),
        "fetched_at": F.col("_metadata.file_modification_time"),
        "body": F.col("value"),
    }
    partition_fields = {
        name: TEXT for name in schema.names if name not in derived_columns
    }
    reader = create_file_stream_reader(
        spark, build_schema(value=TEXT, **partition_fields), files_per_batch
    )
    files = reader.text(landing_dir, wholetext=True, pathGlobFilter="*.json")
    return files.withColumns(derived_columns).select(*schema.names)


def land_responses(responses: DataFrame, table_path: str) -> DataStreamWriter:
    """Append each response once to a Parquet table, compacting many small responses into one file."""
    return responses.writeStream.format("parquet").option("path", table_path)
