"""Performance tuning settings, read from the Spark session. They never affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

from meterlake.functions.times import DAY

SLICE_SECONDS = "spark.meterlake.sliceSeconds"
HEAVY_GROUP_ROWS = "spark.meterlake.heavyGroupRows"
TASK_ROWS = "spark.meterlake.taskRows"
BROADCAST_BYTES = "spark.meterlake.broadcastBytes"

# Assumed skew: the hottest key accounts for one in this many rows.
_ROWS_PER_HOT_ROW = 3


def slice_seconds(spark: SparkSession) -> int:
    """Return the width of the time slices that spread a key across tasks. It must divide a day evenly.

    Wider slices mean fewer boundaries to join across, so the default is the widest slice for which
    the hottest key gives no core more than its share of one day's rows: eight hours on 8 cores, and
    about a minute on 4000.
    """
    configured = spark.conf.get(SLICE_SECONDS, None)
    if configured is None:
        max_seconds = max(
            1, DAY * _ROWS_PER_HOT_ROW // spark.sparkContext.defaultParallelism
        )
        return next(
            seconds for seconds in range(max_seconds, 0, -1) if DAY % seconds == 0
        )
    seconds = int(configured)
    if seconds <= 0 or DAY % seconds:
        raise ValueError(f"{SLICE_SECONDS} must divide {DAY}, got {seconds}")
    return seconds


def heavy_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to assign to a single task."""
    return int(spark.conf.get(HEAVY_GROUP_ROWS, "200000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target row count for tasks that must hold all their rows in memory."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))
