"""Gold job: aggregate electrical readings into daily statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_or_null
from meterlake.periods import ALL_DAYS, Days, parse_day
from meterlake.plans.electricity_silver import build_electricity_silver
from meterlake.schemas import ELECTRICITY_SILVER_SCHEMA
from meterlake.sinks.partitions import WriteReport, replace_partitions
from meterlake.sources.inputs import scan_source
from meterlake.sources.tables import create_empty_df, read_table

# Aggregates silver rows into a gold table with a date column.
Summary = Callable[[DataFrame], DataFrame]


def _summary_aggregates() -> list[Column]:
    finite_value = finite_or_null(F.col("value"))
    return [
        F.count("*").alias("row_count"),
        F.count(finite_value).alias("numeric_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.avg(finite_value).alias("mean_value"),
    ]


def per_entity(silver: DataFrame) -> DataFrame:
    """Compute row counts and the min, max and mean of finite values per date, device class, entity and unit."""
    group_keys = ("date", "device_class_str", "entity_id", "measurement")
    return silver.groupBy(*group_keys).agg(*_summary_aggregates())


def per_class(silver: DataFrame) -> DataFrame:
    """Compute the :func:`per_entity` statistics and a distinct entity count per date, device class and unit."""
    entity_count = F.count_distinct("entity_id").alias("entity_count")
    return silver.groupBy("date", "device_class_str", "measurement").agg(
        *_summary_aggregates(), entity_count
    )


def write_gold(silver: DataFrame, gold_path: str, summary: Summary) -> WriteReport:
    """Aggregate ``silver`` and overwrite the matching date partitions in gold."""
    if silver.isEmpty():
        return WriteReport()
    return replace_partitions(summary(silver), gold_path, "date", check_empty=False)


def read_gold(spark: SparkSession, gold_path: str, summary: Summary) -> DataFrame:
    """Read a gold table using the output schema of ``summary``."""
    return read_table(
        spark,
        gold_path,
        summary(create_empty_df(spark, ELECTRICITY_SILVER_SCHEMA)).schema,
    )


def run_daily_aggregation(
    spark: SparkSession,
    source_path: str,
    gold_path: str,
    date: str | None = None,
    *,
    summary: Summary = per_entity,
) -> WriteReport:
    """Aggregate one YYYY-MM-DD date, or all dates, and overwrite the matching gold partitions.

    The source can be silver or bronze, since the silver transformation is applied before aggregating.
    """
    days: Days = [parse_day(date)] if date else ALL_DAYS
    scan = scan_source(spark, source_path, ELECTRICITY_SILVER_SCHEMA, days=days)
    return write_gold(build_electricity_silver(scan.rows), gold_path, summary)
