"""Deterministic selection of the latest rows per key. Null keys are treated as equal.

Spark plans both variants as a window group limit before the shuffle, so each input task shuffles
only its own latest rows per key, regardless of how many rows it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the single latest row for each key, ordered by ``order_cols``."""
    return _filter_top_ranked(df, keys, order_cols, F.row_number())


def latest_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all rows tied for latest for each key, ordered by ``order_cols``."""
    return _filter_top_ranked(df, keys, order_cols, F.rank())


def _filter_top_ranked(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], rank_expr: Column
) -> DataFrame:
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_place", rank_expr.over(newest_first))
        .where(F.col("_place") == 1)
        .drop("_place")
    )
