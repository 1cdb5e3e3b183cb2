"""Exact order statistics and row numbering for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.lookup import attach
from meterlake.operators.skew import Transform, transform_by_group_size
from meterlake.workspace import materialize

# Maps a group's row count to a 1-based position in ascending order.
Position = Callable[[Column], Column]

# Buckets have a relative width of 0.1%, so fewer than 1.5 million cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 1024


class Ranker(Protocol):
    """Adds one column per named position, containing the value at that position in the row's group."""

    def __call__(
        self, rows: DataFrame, keys: Sequence[str], value: str, **positions: Position
    ) -> DataFrame: ...


def lower_middle(count: Column) -> Column:
    """Return the median position, using the lower of the two for an even count."""
    return F.ceil(count / 2)


def upper_middle(count: Column) -> Column:
    """Return the median position, using the upper of the two for an even count."""
    return F.floor(count / 2) + 1


def rank_by_sorting(
    rows: DataFrame, keys: Sequence[str], value: str, **positions: Position
) -> DataFrame:
    """Sort-based :class:`Ranker` for groups that fit in one task. Null values are not ranked."""
    rank_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(value))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_stats = {
        name: F.max(
            F.when(F.col("_place") == position(F.col("_size")), F.col(value))
        ).over(group_window)
        for name, position in positions.items()
    }
    return (
        rows.withColumn("_place", F.row_number().over(rank_window))
        .withColumn("_size", F.count(value).over(group_window))
        .withColumns(order_stats)
        .drop("_place", "_size")
    )


def rank_by_counting(
    rows: DataFrame, keys: Sequence[str], value: str, **positions: Position
) -> DataFrame:
    """Histogram-based :class:`Ranker` for groups of any size. Null values are not ranked.

    Rows are counted in narrow value buckets. The cumulative count identifies the bucket containing
    each position, and only that bucket's distinct values are sorted. The input is scanned three
    times, so it should be materialized.
    """
    value_expr = F.col(value)
    bucket = F.floor(
        F.signum(value_expr) * F.log1p(F.abs(value_expr)) * _BUCKETS_PER_LOG_UNIT
    )
    bucketed_df = rows.where(value_expr.isNotNull()).select(
        *keys, value, bucket.alias("_band")
    )

    def contains_position(position: Position) -> Column:
        count_below = F.col("_below")
        return position(F.col("_size")).between(
            count_below + 1, count_below + F.col("count")
        )

    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    target_buckets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .count()
        .withColumn("_below", F.sum("count").over(bucket_window) - F.col("count"))
        .withColumn("_size", F.sum("count").over(Window.partitionBy(*keys)))
        .where(
            F.array_contains(F.array(*map(contains_position, positions.values())), True)
        )
        .drop("count")
    )
    value_window = Window.partitionBy(*keys, "_band").orderBy(value)
    order_stats_df = (
        attach(bucketed_df, target_buckets_df, [*keys, "_band"])
        .groupBy(*keys, "_band", "_below", "_size", value)
        .count()
        .withColumn(
            "_below",
            F.col("_below") + F.sum("count").over(value_window) - F.col("count"),
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(contains_position(position), value_expr)).alias(name)
                for name, position in positions.items()
            )
        )
    )
    return attach(rows, order_stats_df, keys, "left")


def apply_with_ranker(
    rows: DataFrame,
    keys: Sequence[str],
    prepare: Transform,
    compute: Callable[[DataFrame, Ranker], DataFrame],
) -> DataFrame:
    """Run ``prepare`` and then ``compute`` on all groups, choosing the ranker by group size.

    ``compute`` may call the ranker any number of times, with ``keys`` or any finer grouping.
    """
    return transform_by_group_size(
        rows,
        keys,
        light=lambda df: compute(prepare(df), rank_by_sorting),
        heavy=lambda df: compute(materialize(prepare(df)), rank_by_counting),
    )


def with_ordinal(rows: DataFrame, order_col: str) -> DataFrame:
    """Add ``ordinal``, a global 1-based row number ordered by ``order_col``.

    The table is sorted within range partitions, and only their row counts are collected.
    """
    partitioned_df = materialize(rows).repartitionByRange(order_col)
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = F.lit(
        list(
            accumulate(
                (partition_sizes.get(index, 0) for index in partition_ids), initial=0
            )
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(order_col)
    )
    return partitioned_df.withColumn(
        "ordinal", F.get(offsets, "_range") + local_row_number
    ).drop("_range")
