"""Shared writer that overwrites only the partitions present in a batch.

Uses Spark's dynamic partition overwrite. Tasks write to a hidden staging directory, and existing
partitions are replaced only after every task succeeds, so a failed job leaves the table unchanged.
"""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake import settings, storage
from meterlake.functions.names import column_named
from meterlake.schemas import TEXT
from meterlake.sources.day_folders import EMPTIED_MARKER, Scan, find_day_folders
from meterlake.sources.tables import STREAM_LOG, create_empty_df
from meterlake.sources.versions import has_versioned_runs

logger = logging.getLogger(__name__)

BATCH_ID = "batch_id"

# Directory prefix for uncommitted writes. The leading dot hides them from readers.
STAGING_PREFIX = ".spark-staging-"

PARQUET_OPTIONS = {
    # Timestamps have high cardinality, so a dictionary would be built only to be discarded.
    "parquet.enable.dictionary#timestamp": "false",
    # Each open file buffers one row group, and a task may have several files open.
    "parquet.block.size": str(16 * 2**20),
}

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# By default Spark packs up to 32 files into one scan task, each possibly from a different date. Stay above that.
_MAX_OPEN_FILES = 40

# Per-session reference count of active writes that use the temporary open-file limit.
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()

# Distributes rows across write tasks, given the partition column. A task writes one file per
# partition value it receives, so this determines both task balance and the output file count.
WriteDistribution = Callable[[DataFrame, str], DataFrame]

_SKEW_SALT_BUCKETS = 16


def gathered(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance unclustered rows by ``column``. AQE splits large partitions and coalesces small ones."""
    return rows.hint("rebalance", column)


def as_read(rows: DataFrame, _column: str) -> DataFrame:
    """Return rows unchanged. Data read directly from partition directories needs no shuffle."""
    return rows


def gathered_if_scattered(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance a plain scan unless it has enough tasks and each would write a few reasonably sized files."""
    spark = rows.sparkSession
    if 2 * rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism:
        return gathered(rows, column)
    file_stats = (
        rows.select(F.spark_partition_id().alias("_task"), column)
        .groupBy("_task", column)
        .count()
    )
    task_stats = file_stats.groupBy("_task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    under_file_limit = F.max("files") < int(
        spark.conf.get(MAX_WRITERS_CONFIG_KEY, str(_MAX_OPEN_FILES))
    )
    meets_min_size = F.sum("rows") >= F.sum("files") * (settings.task_rows(spark) // 10)
    return (
        rows
        if task_stats.agg(under_file_limit & meets_min_size).first()[0]
        else gathered(rows, column)
    )


def dealt_out(rows: DataFrame, column: str) -> DataFrame:
    """Hash-partition across all cores. Suits many small partitions, where file-open overhead dominates."""
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, F.xxhash64(column)
    )


def salted(rows: DataFrame, column: str) -> DataFrame:
    """Salt the partition key before rebalancing. Suits a few heavily skewed partitions."""
    salt = F.pmod(
        F.xxhash64(*map(column_named, rows.columns)), F.lit(_SKEW_SALT_BUCKETS)
    )
    return (
        rows.withColumn("_salt", salt).hint("rebalance", column, "_salt").drop("_salt")
    )


def in_time_order(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance with :func:`gathered`, then sort by timestamp so time filters can skip Parquet pages."""
    partition_columns = [name for name in (column, BATCH_ID) if name in rows.columns]
    return gathered(rows, column).sortWithinPartitions(*partition_columns, "timestamp")


def choose_write_distribution(scan: Scan) -> WriteDistribution:
    """Choose the distribution for writing a scan by date, skipping the shuffle if it reads date partitions."""
    return as_read if scan.groups else gathered


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, so tasks keep a file open per partition instead of sorting.

    Spark only reads this setting from the session, so it stays set until the last active write ends.
    An already configured limit is left unchanged. A task that reaches the limit sorts its remaining rows.
    """
    with _active_writes_lock:
        manages_config = (
            spark in _active_writes
            or spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None
        )
        if manages_config:
            spark.conf.set(MAX_WRITERS_CONFIG_KEY, _MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if manages_config:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_WRITERS_CONFIG_KEY)


@dataclass(frozen=True)
class WriteReport:
    """Summary of a write: sorted partition values, rows written, and rows dropped for a missing partition key.

    ``leftovers`` lists staging directories from other runs that remain in the table.
    """

    partitions: tuple = ()
    row_count: int = 0
    dropped_rows: int = 0
    leftovers: tuple[str, ...] = ()


def has_partition_key(rows: DataFrame, column: str) -> Column:
    """Return a predicate for rows with a valid partition key: neither null nor an empty string."""
    is_not_null = F.col(column).isNotNull()
    return (
        is_not_null & (F.col(column) != "")
        if rows.schema[column].dataType == TEXT
        else is_not_null
    )


def collect_partitions_expr(rows: DataFrame, column: str) -> Column:
    """Return an aggregate expression that collects the sorted partition values ``rows`` would be written to."""
    return F.sort_array(
        F.collect_set(F.when(has_partition_key(rows, column), F.col(column)))
    )


def get_partition_values(rows: DataFrame, column: str) -> list:
    """Return the sorted partition values that ``rows`` would be written to."""
    values = rows.where(has_partition_key(rows, column)).select(column).distinct()
    return sorted(value for (value,) in values.collect())


def list_staging_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a table's staging directories, regardless of which run created them."""
    return storage.list_children(spark, path, STAGING_PREFIX)


def report_leftover_staging(
    report: WriteReport, spark: SparkSession, path: str
) -> WriteReport:
    """Log any staging directories that remain after a completed write and add them to its report."""
    leftovers = tuple(list_staging_folders(spark, path))
    for name in leftovers:
        logger.warning("%s holds %s, which another run made", path, name)
    return replace(report, leftovers=leftovers)


def require_plain_table(spark: SparkSession, path: str) -> None:
    """Raise ValueError if versioning or a streaming log would hide plain partition writes from readers."""
    if has_versioned_runs(spark, path):
        raise ValueError(
            f"{path} is versioned, so its readers would not see plain day folders"
        )
    if storage.exists(spark, storage.join(path, STREAM_LOG)):
        raise ValueError(
            f"{path} has a stream's log, so its readers would not see other files"
        )


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    *,
    arrange: WriteDistribution = gathered,
    check_empty: bool = True,
) -> WriteReport:
    """Overwrite the partitions present in ``rows``, leaving all others untouched.

    Rows without a partition key are dropped and counted. If no rows remain, nothing is written.
    The emptiness check is cheap for a scan but recomputes any shuffles in the plan, so pass
    ``check_empty=False`` when the input is known to be non-empty.

    Spark removes this write's staging directory. Others are logged but not deleted: they may belong
    to a running job, or hold the only copy of a partition whose commit was interrupted.
    """
    if check_empty and rows.where(has_partition_key(rows, column)).isEmpty():
        logger.info("No rows for %s, so nothing is written", path)
        return WriteReport(dropped_rows=rows.count())
    return report_leftover_staging(
        overwrite_partitions(arrange(rows, column), path, column),
        rows.sparkSession,
        path,
    )


def overwrite_partitions(rows: DataFrame, path: str, column: str) -> WriteReport:
    """Run only the write step of :func:`replace_partitions`, for rows already checked and distributed."""
    return _write(rows, path, [column], "overwrite")


def replace_batch(
    rows: DataFrame,
    path: str,
    column: str,
    batch_id: int,
    *,
    arrange: WriteDistribution = gathered,
) -> WriteReport:
    """Write a micro-batch to ``batch_id`` subpartitions, which a retry of the batch overwrites."""
    batch = rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    return _write(arrange(batch, column), path, [column, BATCH_ID], "overwrite")


def append_to_partitions(
    rows: DataFrame, path: str, column: str, *, arrange: WriteDistribution = gathered
) -> WriteReport:
    """Append rows to their partitions, preserving existing data."""
    return _write(arrange(rows, column), path, [column], "append")


def truncate_partitions(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[date]
) -> tuple[date, ...]:
    """Overwrite each existing partition in ``days`` with an empty file and return the truncated dates.

    Dynamic partition overwrite only affects dates that have rows in the batch, so it cannot empty a
    partition. A truncated partition keeps its directory but no longer counts as an existing partition.
    """
    partition_dirs = find_day_folders(spark, path, set(days))
    for partition_dir in partition_dirs.values():
        create_empty_df(spark, schema).drop("date").write.mode("overwrite").parquet(
            partition_dir
        )
        storage.touch(spark, storage.join(partition_dir, EMPTIED_MARKER))
    return tuple(partition_dirs)


def _write(
    rows: DataFrame, path: str, partition_columns: list[str], mode: str
) -> WriteReport:
    require_plain_table(rows.sparkSession, path)

    # Observe metrics in the write stage, where a retried task is counted only once.
    observation = Observation()
    has_key = has_partition_key(rows, partition_columns[0])
    observed = rows.observe(
        observation,
        collect_partitions_expr(rows, partition_columns[0]).alias("partitions"),
        F.count_if(has_key).alias("row_count"),
        F.count_if(~has_key).alias("dropped_rows"),
    )
    writer = (
        observed.where(has_key)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
    )
    with side_by_side(rows.sparkSession):
        writer.options(**PARQUET_OPTIONS).partitionBy(*partition_columns).parquet(path)

    metrics = observation.get
    partitions = tuple(metrics["partitions"])
    row_count = metrics["row_count"]
    logger.info(
        "Wrote %d rows to %d partitions of %s", row_count, len(partitions), path
    )
    return WriteReport(partitions, row_count, metrics["dropped_rows"])
