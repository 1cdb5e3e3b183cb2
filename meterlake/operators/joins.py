"""Null-safe joins and range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *extra_conditions: Column,
) -> DataFrame:
    """Join on null-safe key equality and ``extra_conditions``, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(key_aliases), [*key_conditions, *extra_conditions], how
    ).drop(*key_aliases.values())


def join_points_in_range(
    ranges_df: DataFrame,
    points_df: DataFrame,
    *,
    range_bins: tuple[Column, Column],
    point_bin: Column,
    inside: Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left-join each range to the points that match on ``keys`` and satisfy ``inside``.

    Each range is exploded into one row per bin it covers, which turns the inequality join into an
    equi-join. A bin without points produces a row with null point columns, so aggregate the
    result per range.
    """
    key_aliases = {key: f"_point_{key}" for key in (*keys, "_bin")}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    binned_ranges_df = ranges_df.withColumn(
        "_bin", F.explode_outer(F.sequence(*range_bins))
    )
    binned_points_df = points_df.withColumn("_bin", point_bin).withColumnsRenamed(
        key_aliases
    )
    joined_df = binned_ranges_df.join(
        binned_points_df, [*key_conditions, inside], "left"
    )
    return joined_df.drop("_bin", *key_aliases.values())
