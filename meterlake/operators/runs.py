"""Gaps-and-islands grouping of consecutive rows into episodes, sessions and validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.times import MICROS_PER_SECOND, micros_between
from meterlake.operators.timeline import (
    SLICE_COLUMN,
    boundary_partition_key,
    with_time_slice,
)


def _run_number(is_continuation: Column, window: WindowSpec) -> Column:
    """Number runs from 1, given whether each row continues the previous row's run."""
    run_start_flag = F.when(is_continuation, 0).otherwise(1)
    return F.sum(run_start_flag).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _span_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("row_count").alias("row_count"),
    ]


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    *,
    value: str | None = None,
    max_pause_seconds: int | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null label.

    A null label or a gap longer than ``max_pause_seconds`` ends a run. Timestamps must be unique
    within a key. The result contains the keys, the label, ``started_at``, ``ended_at``,
    ``row_count`` and the ``min_value``, ``max_value`` and ``sum_value`` of ``value``.

    Runs are first detected within time slices. Only the first and last run of each slice are then
    grouped by key, to merge runs that cross a slice boundary.
    """
    value_expr = F.col(value) if value else F.lit(None).cast("double")

    def continues_run(window: WindowSpec, start_col: str, end_col: str) -> Column:
        same_label = F.col(label_col) == F.lag(label_col).over(window)
        if max_pause_seconds is None:
            return same_label
        gap_micros = micros_between(F.lag(end_col).over(window), start_col)
        return same_label & (gap_micros <= max_pause_seconds * MICROS_PER_SECOND)

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    neighbour_flags = {
        "_continues": continues_run(slice_window, time_col, time_col),
        "_repeats": F.col(label_col) == F.lead(label_col).over(slice_window),
        "_opens_slice": F.lag(time_col).over(slice_window).isNull(),
        "_ends_slice": F.lead(time_col).over(slice_window).isNull(),
    }
    # Once the lag/lead flags are computed, interior rows that cannot be in a qualifying run can be dropped.
    is_candidate = (
        F.col("_continues") | F.col("_repeats")
        if min_rows > 1
        else F.col(label_col).isNotNull()
    )
    partial_runs_df = (
        with_time_slice(df, time_col)
        .withColumns(neighbour_flags)
        .where(is_candidate | F.col("_opens_slice") | F.col("_ends_slice"))
        .withColumn("_piece", _run_number(F.col("_continues"), slice_window))
        .groupBy(*keys, SLICE_COLUMN, "_piece", label_col)
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.count("*").alias("row_count"),
            F.min(value_expr).alias("min_value"),
            F.max(value_expr).alias("max_value"),
            F.sum(value_expr).alias("sum_value"),
            F.max("_ends_slice").alias("_ends_slice"),
        )
    )

    is_first_in_slice = F.col("_piece") == 1
    is_boundary = is_first_in_slice | F.col("_ends_slice")
    is_valid_run = F.col(label_col).isNotNull() & (F.col("row_count") >= min_rows)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy("started_at")
    return (
        partial_runs_df.where(is_boundary | is_valid_run)
        .withColumn("_lane", boundary_partition_key(is_boundary))
        .withColumn(
            "_continues",
            is_first_in_slice
            & continues_run(boundary_window, "started_at", "ended_at"),
        )
        .withColumn("_run", _run_number(F.col("_continues"), boundary_window))
        .groupBy(*keys, "_lane", "_run", label_col)
        .agg(
            *_span_aggregates(),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("sum_value").alias("sum_value"),
        )
        .where(is_valid_run)
        .drop("_lane", "_run")
    )


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], max_pause_seconds: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_pause_seconds`` apart.

    Spans have ``started_at``, ``ended_at`` and ``row_count``. They are sorted per key, so they
    must be pre-aggregated, with their number bounded by the time range covered.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_max_gap = (
        micros_between(previous_max_end, "started_at")
        <= max_pause_seconds * MICROS_PER_SECOND
    )
    return (
        spans_df.withColumn("_continues", within_max_gap)
        .withColumn("_run", _run_number(F.col("_continues"), key_window))
        .groupBy(*keys, "_run")
        .agg(*_span_aggregates())
        .drop("_run")
    )
