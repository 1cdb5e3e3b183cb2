"""Queries for entity metadata, name history and sensor health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import entities, sketches
from meterlake.quality import sensors
from meterlake.queries.scratch import read_bronze_table, new_lake


def entity_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's reporting period and its latest known device class, unit and name."""
    return entities.catalog(read_bronze_table(spark, data_dir))


def entity_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's display name history with validity periods (SCD Type 2)."""
    return entities.name_history(read_bronze_table(spark, data_dir))


def entity_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the entity IDs that belong to the same sensor across renames and re-pairings."""
    return entities.lineage(read_bronze_table(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting gaps longer than six hours, including ongoing outages."""
    return sensors.reporting_gaps(read_bronze_table(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find electrical gauges stuck at the same non-zero value across consecutive readings."""
    return sensors.stuck_sensors(read_bronze_table(spark, data_dir))


def sigma_clipped_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's plausible range by sigma clipping until no outliers remain."""
    ranges = sensors.plausible_ranges(read_bronze_table(spark, data_dir))
    return ranges.withColumnRenamed("passes", "rounds")


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles per day, electrical device class and unit."""
    return sketches.value_quantiles(read_bronze_table(spark, data_dir))


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate distinct entity counts per day, week and month."""
    sketch_path = new_lake(spark).gold
    sketches.store_entity_sketches(read_bronze_table(spark, data_dir), sketch_path)
    return sketches.estimate_active_entities(spark, sketch_path)


def approx_chatty_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: entities with a large estimated share of a date partition's rows."""
    return sketches.chatty_entities(read_bronze_table(spark, data_dir))
