"""Partition balancing for inputs with few files or skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake import settings
from meterlake.operators.lookup import Lookup

Transform = Callable[[DataFrame], DataFrame]


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan across all cores, for rows that are expensive to process.

    A scan that already has enough splits, as any large one does, is returned unchanged.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism, key)
    )


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count: one if the rows fit in a task, otherwise at least one per core.

    Spark sizes tasks by compressed bytes, but readings are many times larger in memory.
    """
    min_partitions = -(-row_count // settings.task_rows(spark))
    return (
        1
        if min_partitions <= 1
        else max(min_partitions, spark.sparkContext.defaultParallelism)
    )


def transform_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    *,
    light: Transform,
    heavy: Transform,
    split_by: str | None = None,
) -> DataFrame:
    """Apply one of two equivalent transforms to each group, based on its size. Keys must not be null.

    ``light`` receives the groups known to fit in one task, already partitioned by ``keys``, so it
    needs no further shuffle. ``heavy`` receives the skewed groups, if any, and must distribute each
    across many tasks. With ``split_by``, they are pre-partitioned by the keys and that column. The
    partition count scales with the row count, so partition sizes stay bounded.
    """
    group_size = F.col("count")
    row_counts = Observation()
    is_heavy = group_size > settings.heavy_group_rows(df.sparkSession)
    group_sizes_df = (
        df.groupBy(*keys)
        .count()
        .observe(
            row_counts,
            F.coalesce(F.sum(F.when(~is_heavy, group_size)), F.lit(0)).alias("light"),
            F.coalesce(F.sum(F.when(is_heavy, group_size)), F.lit(0)).alias("heavy"),
        )
    )
    heavy_keys = Lookup.of(group_sizes_df.where(is_heavy).select(*keys), keys)
    if heavy_keys.is_empty:
        return light(_repartition_by_row_count(df, row_counts.get["light"], keys))
    light_df = _repartition_by_row_count(
        heavy_keys.attach(df, "left_anti"), row_counts.get["light"], keys
    )
    heavy_df = heavy_keys.attach(df, "left_semi")
    if split_by is not None:
        heavy_df = _repartition_by_row_count(
            heavy_df, row_counts.get["heavy"], [*keys, split_by]
        )
    return light(light_df).unionByName(heavy(heavy_df))


def _repartition_by_row_count(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        df.repartition(*keys)
        if num_partitions == 1
        else df.repartition(num_partitions, *keys)
    )
