"""Read a job's input, detecting its storage layout."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterlake import storage
from meterlake.periods import ALL_DAYS, Days, in_days
from meterlake.sources.day_folders import (
    DAY_PREFIX,
    Scan,
    conform_to_schema,
    find_day_folders,
    scan_folders,
)
from meterlake.sources.tables import STREAM_LOG, require_table
from meterlake.sources.versions import RUN_PREFIX, get_current_partition_paths


def scan_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    days: Days = ALL_DAYS,
    skip_unreadable: bool = False,
    verify_pages: bool = False,
) -> Scan:
    """Read ``days`` from a date-partitioned table, a versioned table, or a flat table with a date column.

    Streaming output is read as a flat table, because only its metadata log identifies the committed files.
    """
    require_table(spark, path)
    entries = storage.list_visible_children(spark, path)
    is_versioned, is_partitioned = (
        any(name.startswith(prefix) for name in entries)
        for prefix in (RUN_PREFIX, DAY_PREFIX)
    )
    is_flat = bool(entries) and not (is_versioned or is_partitioned)
    if is_flat or storage.exists(spark, storage.join(path, STREAM_LOG)):
        return Scan(
            conform_to_schema(spark.read.parquet(path), schema).where(
                in_days("date", days)
            )
        )
    partition_paths = (
        get_current_partition_paths(spark, path, days)
        if is_versioned
        else find_day_folders(spark, path, days)
    )
    return scan_folders(
        spark,
        path,
        partition_paths,
        schema,
        skip_unreadable=skip_unreadable,
        verify_pages=verify_pages,
    )
