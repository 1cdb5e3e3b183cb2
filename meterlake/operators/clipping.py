"""Sigma clipping: iteratively remove each group's outliers until none remain.

Each pass computes the mean and population standard deviation of the remaining values, then removes
all values more than ``num_sigmas * stddev + slack`` from the mean. Both functions return one row
per group: the keys, ``reading_count``, ``kept_count``, the number of ``passes`` that removed
outliers, and the ``min_value``, ``max_value`` and ``mean_value`` of the remaining values.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.lookup import Lookup, attach
from meterlake.schemas import DOUBLE, INT, LONG, build_schema
from meterlake.workspace import materialize

_RESULT_SCHEMA = build_schema(
    reading_count=LONG,
    kept_count=LONG,
    passes=INT,
    min_value=DOUBLE,
    max_value=DOUBLE,
    mean_value=DOUBLE,
)


def clip_in_task(
    rows: DataFrame, keys: Sequence[str], value: str, num_sigmas: float, slack: float
) -> DataFrame:
    """Sigma-clip groups that are known to be small, running all passes for a group in one task."""
    columns = _RESULT_SCHEMA.names

    def clip_group(sample):
        inliers, passes = sample, 0
        while (
            is_outlier := abs(inliers - inliers.mean())
            > num_sigmas * inliers.std() + slack
        ).any():
            inliers, passes = inliers[~is_outlier], passes + 1
        return (
            len(sample),
            len(inliers),
            passes,
            inliers.min(),
            inliers.max(),
            inliers.mean(),
        )

    @F.pandas_udf(_RESULT_SCHEMA)
    def clip_udf(samples: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, samples), columns=columns)

    return (
        rows.groupBy(*keys)
        .agg(F.collect_list(value).alias("sample"))
        .select(*keys, clip_udf("sample").alias("outcome"))
        .select(*keys, "outcome.*")
    )


def clip_across_tasks(
    rows: DataFrame, keys: Sequence[str], value: str, num_sigmas: float, slack: float
) -> DataFrame:
    """Sigma-clip groups of any size, using one distributed aggregation per pass.

    A group's inliers always form an interval, so the input is materialized once and each pass only
    narrows the group's lower and upper bounds. Converged groups are skipped in later passes.

    Values are centered on the group's median for numerical stability. Otherwise, rounding error from
    summing many large, nearly equal values could exceed their spread and mark them all as outliers.
    """
    rows = materialize(rows.select(*keys, value))
    medians = rows.groupBy(*keys).agg(
        F.percentile_approx(value, 0.5, 100).alias("pivot")
    )
    rows = attach(rows, medians, keys)
    centered = F.col(value) - F.col("pivot")

    def build_aggregates() -> list[Column]:
        threshold = num_sigmas * F.stddev_pop(centered) + slack
        return [
            F.count("*").alias("kept_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.max("pivot") + F.avg(centered)).alias("mean_value"),
            threshold.alias("reach"),
        ]

    def is_outlier(col_name: str) -> Column:
        return F.abs(F.col(col_name) - F.col("mean_value")) > F.col("reach")

    has_outliers = is_outlier("min_value") | is_outlier("max_value")
    initial_counts = {"reading_count": F.col("kept_count"), "passes": F.lit(0)}
    state = Lookup.of(
        rows.groupBy(*keys).agg(*build_aggregates()).withColumns(initial_counts), keys
    )
    while not state.rows.where(has_outliers).isEmpty():
        clipped_stats = (
            state.where(has_outliers)
            .attach(rows)
            .where(
                F.col(value).between(F.col("min_value"), F.col("max_value"))
                & ~is_outlier(value)
            )
            .groupBy(*keys, "reading_count", (F.col("passes") + 1).alias("passes"))
            .agg(*build_aggregates())
        )
        group_stats = state.rows.where(~has_outliers).unionByName(clipped_stats)
        state = Lookup.of(group_stats.hint("rebalance"), keys)
    return state.rows.select(*keys, *_RESULT_SCHEMA.names)
