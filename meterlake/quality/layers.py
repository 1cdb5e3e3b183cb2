"""Duplicate detection for bronze and freshness checks for the downstream layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.electricity_silver import build_electricity_silver
from meterlake.schemas import READING_KEY


def repeats(bronze: DataFrame) -> DataFrame:
    """Count duplicated reading keys per date, and how many of them have conflicting values.

    Compaction removes exact duplicates. Conflicting duplicates require an upsert.
    """
    has_mixed_nulls = F.count("value").between(1, F.count("*") - 1)
    has_conflict = has_mixed_nulls | (F.min("value") != F.max("value"))
    return (
        bronze.groupBy(*READING_KEY)
        .agg(F.count("*").alias("copies"), has_conflict.alias("conflicting"))
        .groupBy("date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("reading_count"),
            F.count_if(F.col("copies") > 1).alias("repeated_readings"),
            F.count_if("conflicting").alias("conflicting_readings"),
        )
    )


def _daily_checksums(df: DataFrame, columns: Sequence[str], prefix: str) -> DataFrame:
    """Compute a row count and an order-independent checksum (the sum of row hashes) per date."""
    # xxhash64 skips nulls, so include null flags to distinguish which columns are null.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return df.groupBy("date").agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(row_hash.cast("decimal(20, 0)")).alias(f"{prefix}_hash"),
    )


def _compare_days(expected_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compare row counts and checksums per date, using only the columns of ``expected_df``."""
    expected_rows = F.col("expected_rows")
    stored_rows = F.col("stored_rows")
    is_match = (expected_rows == stored_rows) & (
        F.col("expected_hash") == F.col("stored_hash")
    )
    status = (
        F.when(stored_rows == 0, "missing")
        .when(expected_rows == 0, "orphaned")
        .when(is_match, "current")
        .otherwise("stale")
    )
    return (
        _daily_checksums(expected_df, expected_df.columns, "expected")
        .join(
            _daily_checksums(stored_df, expected_df.columns, "stored"), "date", "full"
        )
        .fillna(0, ["expected_rows", "stored_rows"])
        .select("date", status.alias("status"), expected_rows, stored_rows)
    )


def silver_freshness(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Check whether each silver partition matches a rebuild from the current bronze data.

    The ``status`` is current, stale, missing (not in silver) or orphaned (no longer in bronze). Each
    layer is scanned once, and only one row per task and date is shuffled.
    """
    return _compare_days(build_electricity_silver(bronze), silver)


def check_gold_freshness(expected_df: DataFrame, gold: DataFrame) -> DataFrame:
    """Check whether each gold partition matches ``expected_df``, a fresh aggregation of silver.

    Uses the same statuses as :func:`silver_freshness`. Means are compared at single precision because
    their last digits depend on summation order.
    """
    mean = F.col("mean_value").cast("float")
    return _compare_days(
        expected_df.withColumn("mean_value", mean), gold.withColumn("mean_value", mean)
    )
