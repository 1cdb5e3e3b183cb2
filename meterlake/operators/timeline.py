"""Ordered time-series operations that avoid processing an entire key in one task.

Each key's timeline is split into time slices, and rows are only sorted within one slice of one key.
State that crosses a slice boundary is carried by one or two rows per slice, so per-key work scales
with the time range rather than the row count.

Throughout, ``order_cols`` starts with a timestamp column and orders each key's rows without ties.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake import settings
from meterlake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    floor_div,
    micros_between,
    time_bucket,
)

SLICE_COLUMN = "_slice"


def with_time_slice(
    df: DataFrame, time_col: str, period_seconds: int = DAY
) -> DataFrame:
    """Add each row's time slice index. Slices never cross a ``period_seconds`` boundary."""
    slice_seconds = math.gcd(settings.slice_seconds(df.sparkSession), period_seconds)
    return df.withColumn(SLICE_COLUMN, time_bucket(time_col, slice_seconds))


def boundary_partition_key(is_boundary: Column) -> Column:
    """Build a partition key that co-locates a key's boundary rows and partitions the rest by slice."""
    return F.when(~is_boundary, F.col(SLICE_COLUMN))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous row; null for its first row."""
    values_struct = F.struct(*columns)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(*order_cols)
    is_boundary = F.col("previous").isNull() | F.col("_next").isNull()
    return (
        with_time_slice(df, order_cols[0])
        .withColumn("previous", F.lag(values_struct).over(slice_window))
        .withColumn("_next", F.lead(SLICE_COLUMN).over(slice_window))
        .withColumn("_lane", boundary_partition_key(is_boundary))
        .withColumn(
            "previous",
            F.coalesce("previous", F.lag(values_struct).over(boundary_window)),
        )
        .drop(SLICE_COLUMN, "_next", "_lane")
    )


def summarize_steps(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    period_seconds: int = DAY,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate the steps between consecutive rows into one row per key and time slice.

    ``aggregates`` can reference ``previous_at`` and ``previous_value``, which are null for the
    first row of a slice. That cross-slice step can be derived from the result, where the two
    columns describe the row before the slice. The result also contains ``first_at``,
    ``first_value``, ``last_at``, ``last_value`` and ``row_count``, and is partitioned by ``keys``.
    """
    time_col = order_cols[0]
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    steps_df = with_time_slice(df, time_col, period_seconds).withColumns(
        {
            "previous_at": F.lag(time_col).over(slice_window),
            "previous_value": F.lag(value_col).over(slice_window),
            "_next_at": F.lead(time_col).over(slice_window),
        }
    )
    summaries_df = steps_df.groupBy(*keys, SLICE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.min(time_col).alias("first_at"),
        F.max(F.when(F.col("previous_at").isNull(), F.col(value_col))).alias(
            "first_value"
        ),
        F.max(time_col).alias("last_at"),
        F.max(F.when(F.col("_next_at").isNull(), F.col(value_col))).alias("last_value"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return summaries_df.withColumns(
        {
            "previous_at": F.lag("last_at").over(key_window),
            "previous_value": F.lag("last_value").over(key_window),
        }
    ).drop(SLICE_COLUMN)


def with_position(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add each row's 1-based ``position`` in its key's timeline and the next row's timestamp.

    That timestamp, ``next_at``, is null for the key's last row. Keys must not be null.
    """
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    sliced_df = with_time_slice(df, time_col)
    offsets_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.count("*").alias("_rows"), F.min(time_col).alias("_first_at"))
        .select(
            *keys,
            SLICE_COLUMN,
            (F.sum("_rows").over(key_window) - F.col("_rows")).alias("_before"),
            F.lead("_first_at").over(key_window).alias("_next_slice_at"),
        )
    )
    return sliced_df.join(offsets_df, [*keys, SLICE_COLUMN]).select(
        *df.columns,
        (F.col("_before") + F.row_number().over(slice_window)).alias("position"),
        F.coalesce(F.lead(time_col).over(slice_window), "_next_slice_at").alias(
            "next_at"
        ),
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, threshold_seconds: int
) -> DataFrame:
    """Return gaps longer than ``threshold_seconds`` as ``paused_at`` and ``resumed_at``.

    Each key's last row starts an open-ended gap with null ``resumed_at``. No such gap fits inside a
    bucket of ``threshold_seconds``, so only each bucket's first and last timestamps are shuffled.
    """
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    exceeds_threshold = (
        micros_between("paused_at", "resumed_at")
        > threshold_seconds * MICROS_PER_SECOND
    )
    return (
        df.groupBy(*keys, time_bucket(time_col, threshold_seconds).alias(SLICE_COLUMN))
        .agg(F.min(time_col).alias("_first_at"), F.max(time_col).alias("paused_at"))
        .select(
            *keys, "paused_at", F.lead("_first_at").over(key_window).alias("resumed_at")
        )
        .where(exceeds_threshold | F.col("resumed_at").isNull())
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    tolerance_seconds: int,
) -> DataFrame:
    """Fill each of ``columns`` with its latest non-null value at most ``tolerance_seconds`` old.

    This is an as-of join with a tolerance. Values from the last ``tolerance_seconds`` of a slice
    are replicated into the next one, so each slice can be processed independently.
    """
    slice_seconds = max(tolerance_seconds, settings.slice_seconds(df.sparkSession))
    source_slice = time_bucket(time_col, slice_seconds)
    expiry_slice = floor_div(
        F.unix_micros(time_col) + tolerance_seconds * MICROS_PER_SECOND,
        slice_seconds * MICROS_PER_SECOND,
    )
    should_replicate = (expiry_slice > source_slice) & F.coalesce(*columns).isNotNull()
    target_slices = F.when(
        should_replicate, F.array(source_slice, expiry_slice)
    ).otherwise(F.array(source_slice))
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def fill_column(name: str) -> Column:
        last_seen_at = F.max(F.when(F.col(name).isNotNull(), F.col(time_col))).over(
            running_window
        )
        within_tolerance = (
            micros_between(last_seen_at, time_col)
            <= tolerance_seconds * MICROS_PER_SECOND
        )
        return F.when(
            within_tolerance, F.last(name, ignorenulls=True).over(running_window)
        )

    return (
        df.withColumn(SLICE_COLUMN, F.explode(target_slices))
        .withColumns({name: fill_column(name) for name in columns})
        .where(F.col(SLICE_COLUMN) == source_slice)
        .drop(SLICE_COLUMN)
    )
