"""Merge a batch into a partitioned table, rewriting only the affected partitions.

Existing rows stay in place until the write commits, so they can be reread after an executor loss.
Concurrent merges into one table are not supported. The batch is materialized first to find the
affected partitions; the initial load has nothing to merge with and skips this step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake import settings, storage
from meterlake.functions.times import HOUR, time_bucket
from meterlake.operators.joins import join_null_safe
from meterlake.operators.lookup import estimate_size_bytes
from meterlake.periods import in_hours
from meterlake.sinks.partitions import (
    BATCH_ID,
    WriteDistribution,
    WriteReport,
    append_to_partitions,
    as_read,
    gathered,
    in_time_order,
    collect_partitions_expr,
    replace_partitions,
)
from meterlake.sources.column_names import resolve_name_collisions
from meterlake.sources.tables import create_empty_df, read_partitions
from meterlake.workspace import materialize_with_metrics


@dataclass(frozen=True)
class _StagedBatch:
    """A materialized batch, its affected partitions, and whether its keys can be broadcast.

    ``hours`` holds the batch's hour buckets if the keys include ``timestamp``, otherwise None.
    """

    rows: DataFrame
    partitions: list
    has_small_keys: bool
    hours: list[int] | None


def _stage_batch(
    rows: DataFrame, column: str, keys: Sequence[str] = ()
) -> _StagedBatch:
    hour_buckets = (
        F.collect_set(time_bucket("timestamp", HOUR))
        if "timestamp" in keys
        else F.lit(None)
    )
    materialized, metrics = materialize_with_metrics(
        rows,
        partitions=collect_partitions_expr(rows, column),
        key_bytes=estimate_size_bytes(rows.select(*keys).schema),
        hours=hour_buckets,
    )
    can_broadcast = metrics["key_bytes"] <= settings.broadcast_bytes(rows.sparkSession)
    return _StagedBatch(
        materialized, list(metrics["partitions"]), can_broadcast, metrics["hours"]
    )


def merge_into(
    rows: DataFrame,
    path: str,
    column: str,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    arrange: WriteDistribution = gathered,
) -> WriteReport:
    """Overwrite the partitions present in ``rows`` with ``merge_fn(existing, rows)``."""
    spark = rows.sparkSession
    if storage.exists(spark, path):
        batch = _stage_batch(rows, column)
        if not batch.partitions:
            return WriteReport()
        merged = merge_fn(
            read_partitions(spark, path, rows.schema, column, batch.partitions),
            batch.rows,
        )
    else:
        merged = merge_fn(create_empty_df(spark, rows.schema), rows)
    return replace_partitions(merged, path, column, arrange=arrange, check_empty=False)


def upsert_into(
    rows: DataFrame,
    path: str,
    column: str,
    keys: Sequence[str],
    read_existing: Callable[[list], DataFrame],
) -> WriteReport:
    """Upsert ``rows``, replacing all existing rows with the same key. Key matching is null-safe.

    ``read_existing`` reads the affected partitions. Columns from both sides are kept. If the batch's
    keys are small enough to broadcast, existing rows are rewritten without a shuffle. Otherwise both
    sides are range-partitioned by ``keys``, with no further shuffle if the first key is ``column``.
    """
    if not storage.exists(rows.sparkSession, path):
        return replace_partitions(rows, path, column, check_empty=False)
    batch = _stage_batch(rows, column, keys)
    if not batch.partitions:
        return WriteReport()
    existing = read_existing(batch.partitions)
    if batch.has_small_keys:
        unmatched = join_null_safe(
            existing, F.broadcast(batch.rows.select(*keys)), keys, "left_anti"
        )
        merged = unmatched.unionByName(
            gathered(batch.rows, column), allowMissingColumns=True
        )
    else:
        merged = _upsert_by_range_partition(existing, batch.rows, keys)
    distribution = as_read if batch.has_small_keys or keys[0] == column else gathered
    return replace_partitions(
        merged, path, column, arrange=distribution, check_empty=False
    )


def _upsert_by_range_partition(
    existing: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``rows`` into ``existing`` by key. Temporary flag columns are named to avoid collisions."""
    keep_column, is_new_column = resolve_name_collisions(
        ["_is_kept", "_is_new"], taken=[*existing.columns, *rows.columns]
    ).values()
    target = existing.withColumn(is_new_column, F.lit(False))
    source = rows.withColumn(is_new_column, F.lit(True))
    return (
        target.unionByName(source, allowMissingColumns=True)
        .repartitionByRange(*keys)
        .withColumn(
            keep_column,
            F.col(is_new_column)
            == F.max(is_new_column).over(Window.partitionBy(*keys)),
        )
        .where(F.col(keep_column))
        .drop(is_new_column, keep_column)
    )


def merge_partial_aggregates(
    rows: DataFrame,
    batch_id: int,
    path: str,
    column: str,
    combine_fn: Callable[[DataFrame], DataFrame],
) -> WriteReport:
    """Merge a micro-batch of partial aggregates into the stored aggregates, exactly once.

    Addition is not idempotent, so each partition records the ID of the last batch applied. When a
    batch is retried after a failure, it is skipped for partitions that already include it.
    The broadcast side has at most one row per partition.
    """
    batch_id_expr = F.lit(batch_id).cast("bigint")

    def merge(existing: DataFrame, partials: DataFrame) -> DataFrame:
        committed_partitions = (
            existing.where(F.col(BATCH_ID) == batch_id_expr).select(column).distinct()
        )
        pending = partials.join(F.broadcast(committed_partitions), column, "left_anti")
        return combine_fn(existing.unionByName(pending).drop(BATCH_ID)).withColumn(
            BATCH_ID, batch_id_expr
        )

    return merge_into(rows.withColumn(BATCH_ID, batch_id_expr), path, column, merge)


def append_new(
    rows: DataFrame, path: str, column: str, keys: Sequence[str]
) -> WriteReport:
    """Append rows whose ``keys`` do not yet exist in their partition. Key matching is null-safe.

    If the keys include ``timestamp``, files are sorted by it and reads are limited to the batch's
    hours. If the batch's keys are small enough to broadcast, a semi join prefilters the existing
    rows to avoid shuffling them all.
    """
    spark = rows.sparkSession
    distribution = in_time_order if "timestamp" in keys else gathered
    if not storage.exists(spark, path):
        return append_to_partitions(rows, path, column, arrange=distribution)
    batch = _stage_batch(rows, column, keys)
    if not batch.partitions:
        return WriteReport()
    schema = rows.select(*keys, column).schema
    existing_keys = read_partitions(
        spark, path, schema, column, batch.partitions
    ).select(*keys)
    if batch.hours is not None:
        existing_keys = existing_keys.where(
            in_hours("timestamp", batch.hours) | F.col("timestamp").isNull()
        )
    if batch.has_small_keys:
        existing_keys = join_null_safe(
            existing_keys, F.broadcast(batch.rows.select(*keys)), keys, "left_semi"
        )
    new_rows = join_null_safe(batch.rows, existing_keys, keys, "left_anti")
    return append_to_partitions(new_rows, path, column, arrange=distribution)
