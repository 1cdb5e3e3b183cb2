"""Streaming jobs that load incoming responses and files into the bronze and silver layers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.functions.times import utc_day
from meterlake.operators.distinct import distinct_by_range_partition
from meterlake.plans.daily_prices import merge_all_pairs_silver
from meterlake.plans.electricity_silver import build_electricity_silver
from meterlake.plans.sensor_bronze import screened
from meterlake.schemas import (
    ELECTRICITY_SILVER_SCHEMA,
    TIMESTAMP,
    READING_ORDER,
    TEXT,
    build_schema,
)
from meterlake.sinks.batches import append_batch
from meterlake.sinks.merge import append_new
from meterlake.sinks.partitions import append_to_partitions
from meterlake.sources.day_folders import scan_files, retry_with_page_verification
from meterlake.sources.series_responses import POINT_KEY, to_fixed_width_points

READING_KEY_SCHEMA = build_schema(
    timestamp=TIMESTAMP, entity_id=TEXT, measurement=TEXT, value=TEXT
)


def sensor_bronze(
    responses: DataFrame, bronze_path: str, quarantine_path: str
) -> DataStreamWriter:
    """Append each point to bronze once, with a fixed schema regardless of the input's column names.

    Points are keyed by their position in their response. Only the first micro-batch after a start
    can be a retry, so only that one is deduplicated against the stored keys.
    """
    last_started_batch_id = None

    def append(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_started_batch_id
        may_be_retry, last_started_batch_id = (
            last_started_batch_id != batch_id - 1,
            batch_id,
        )
        with screened(
            batch_df, quarantine_path, strict=False, find_columns=False
        ) as validation:
            points = to_fixed_width_points(validation.parsed)
            if may_be_retry:
                append_new(points, bronze_path, "date", POINT_KEY)
            else:
                append_to_partitions(points, bronze_path, "date")

    return responses.writeStream.foreachBatch(append)


def price_silver(
    responses: DataFrame, silver_path: str, quarantine_path: str
) -> DataStreamWriter:
    """Upsert each micro-batch into the all-pairs silver table. Stale fetches never overwrite newer ones."""

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        merge_all_pairs_silver(batch_df, silver_path, quarantine_path=quarantine_path)

    return responses.writeStream.foreachBatch(upsert)


def electricity_silver(files: DataFrame, silver_path: str) -> DataStreamWriter:
    """Append electrical rows from new bronze ``files``, a stream of paths, to silver's date partitions.

    Like the batch job, it reads legacy files that store doubles and skips unreadable files. Both
    jobs write the same layout, so the batch job may overwrite partitions between micro-batches.
    """

    def append(batch_df: DataFrame, batch_id: int) -> None:
        paths = sorted(path for (path,) in batch_df.collect())
        # Hash the paths to distinguish this batch from one with the same ID in another stream.
        batch_name = (
            f"{batch_id}-{hashlib.sha256(repr(paths).encode()).hexdigest()[:16]}"
        )

        def scan_and_append(verify_pages: bool) -> None:
            scan = scan_files(
                batch_df.sparkSession,
                paths,
                ELECTRICITY_SILVER_SCHEMA,
                verify_pages=verify_pages,
            )
            append_batch(build_electricity_silver(scan.rows), silver_path, batch_name)

        retry_with_page_verification(scan_and_append)

    return files.select("path").writeStream.foreachBatch(append)


def distinct_readings(readings: DataFrame, target_path: str) -> DataStreamWriter:
    """Append deduplicated readings, no matter how often or how late they are redelivered."""
    key_columns = READING_KEY_SCHEMA.names

    def append(batch_df: DataFrame, _batch_id: int) -> None:
        dated_df = batch_df.withColumn("date", utc_day("timestamp"))
        append_new(
            distinct_by_range_partition(dated_df, READING_ORDER),
            target_path,
            "date",
            key_columns,
        )

    valid_readings = readings.where(F.col("timestamp").isNotNull()).select(*key_columns)
    return valid_readings.writeStream.foreachBatch(append)
