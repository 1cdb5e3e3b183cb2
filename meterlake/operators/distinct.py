"""Removal of exact duplicate rows before a partitioned write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterlake.operators.skew import estimate_num_partitions


def distinct_by_range_partition(
    df: DataFrame, range_cols: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Deduplicate rows with a single shuffle into task-sized ranges of ``range_cols``.

    Each task gets few values of the first column, so the write can be partitioned by it without
    another shuffle. There is no map-side aggregation; duplicates land in the same task, which keeps
    one copy. Triggers a count unless ``row_count`` is provided.
    """
    num_partitions = estimate_num_partitions(
        df.sparkSession, df.count() if row_count is None else row_count
    )
    return (
        df.repartition(range_cols[0])
        if num_partitions == 1
        else df.repartitionByRange(num_partitions, *range_cols)
    ).distinct()
