"""Helpers for reading input tables and creating an isolated scratch lake for each query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans.sensor_lake import Lake
from meterlake.sinks.partitions import append_to_partitions, gathered_if_scattered
from meterlake.sources.tables import read_input
from meterlake.workspace import make_unique_path


def new_lake(spark: SparkSession) -> Lake:
    """Return unique paths for a new lake without creating it."""
    return Lake.under(make_unique_path(spark, "lake"))


def create_seeded_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a lake and load ``tables`` into bronze, partitioned by date and preserving each table's schema."""
    lake = new_lake(spark)
    for table in tables:
        append_to_partitions(
            read_input(spark, data_dir, table),
            lake.bronze,
            "date",
            arrange=gathered_if_scattered,
        )
    return lake


def read_bronze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze sensor readings."""
    return read_input(spark, data_dir, "sensor_bronze")


def read_refetched_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending batch of refetched readings, keeping only the bronze columns."""
    return read_input(spark, data_dir, "sensor_refetch").drop("row_id")
