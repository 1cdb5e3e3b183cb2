"""Low-cost summary statistics for bronze, using sketches and map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from meterlake.functions.names import is_electrical
from meterlake.functions.numbers import is_finite_number
from meterlake.functions.times import explode_periods
from meterlake.schemas import DATE, LONG, TEXT, build_schema
from meterlake.sinks.partitions import WriteReport, dealt_out, replace_partitions
from meterlake.sources.tables import read_table

ENTITY_SKETCHES = build_schema(
    date=DATE, device_class_str=TEXT, row_count=LONG, sketch=BinaryType()
)

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# HyperLogLog with 2^14 registers: about 8 kB, and a standard error of 0.8%.
_REGISTER_BITS = 14


def value_quantiles(bronze: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate p50, p95 and p99 per day, electrical device class and unit, within ``rank_error``."""
    value = F.col("value")
    quantiles = F.percentile_approx(
        value.try_cast("double"), list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        bronze.where(is_electrical() & is_finite_number(value))
        .groupBy("date", "device_class_str", "measurement")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def store_entity_sketches(bronze: DataFrame, path: str) -> WriteReport:
    """Write an HLL sketch of entity ids per day and electrical device class, overwriting those date partitions."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("entity_id"), _REGISTER_BITS)
    sketches = (
        bronze.where(F.col("entity_id").isNotNull() & is_electrical())
        .groupBy("date", "device_class_str")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )
    return replace_partitions(
        sketches, path, "date", arrange=dealt_out, check_empty=False
    )


def estimate_active_entities(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Estimate distinct entities per device class by day, week and month, using only stored sketches."""
    return (
        read_table(spark, sketch_path, ENTITY_SKETCHES)
        .select("*", explode_periods("date", "day", "week", "month"))
        .groupBy("period", "period_start", "device_class_str")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("entity_estimate"),
        )
    )


def chatty_entities(bronze: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: entities that account for at least ``min_share`` of a day's rows.

    With partial aggregation, a hot key shuffles only one row per task, so ``row_estimate`` can be
    an exact count. The broadcast table has one row per calendar day.
    """
    entity_counts = (
        bronze.where(F.col("entity_id").isNotNull())
        .groupBy("date", "entity_id")
        .agg(F.count("*").alias("row_estimate"))
    )
    daily_totals = entity_counts.groupBy("date").agg(
        F.sum("row_estimate").alias("day_rows")
    )
    return (
        entity_counts.join(F.broadcast(daily_totals), "date")
        .where(F.col("row_estimate") >= min_share * F.col("day_rows"))
        .select("date", "entity_id", "day_rows", "row_estimate")
    )
