"""Streaming queries. Each replays a full table in several micro-batches, with one restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries.scratch import read_bronze_table, new_lake
from meterlake.schemas import (
    ALL_PAIRS_SILVER_SCHEMA,
    ELECTRICITY_SILVER_SCHEMA,
    LONG,
    READINGS_SCHEMA,
    build_schema,
)
from meterlake.sources.tables import read_input, read_table
from meterlake.streaming import layers, live_tables
from meterlake.streaming.apparent_power import APPARENT_POWER_SCHEMA, apparent_power
from meterlake.streaming.replay import replay

_SAMPLE_COLUMNS = ("timestamp", "entity_id", "device_class_str", "measurement", "value")


def stream_sensor_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sensor responses into bronze, writing each point exactly once, and return the table."""
    lake = new_lake(spark)
    responses = read_input(spark, data_dir, "series_responses")
    replay(
        responses,
        lambda stream: layers.sensor_bronze(stream, lake.bronze, lake.quarantine),
    )
    return read_table(
        spark, lake.bronze, build_schema(READINGS_SCHEMA, response_id=LONG)
    ).select(
        "response_id",
        "timestamp",
        "date",
        "measurement",
        "entity_id",
        "device_class_str",
        "value",
    )


def stream_price_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily prices for all pairs from streamed responses and return the silver table."""
    lake = new_lake(spark)
    responses = read_input(spark, data_dir, "price_responses")
    replay(
        responses,
        lambda stream: layers.price_silver(stream, lake.silver, lake.quarantine),
    )
    return read_table(spark, lake.silver, ALL_PAIRS_SILVER_SCHEMA).drop("response_id")


def stream_electricity_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on bronze files as they arrive and return the silver table."""
    lake = new_lake(spark)
    readings = read_bronze_table(spark, data_dir).select(*READINGS_SCHEMA.names)
    replay(
        readings,
        lambda stream: layers.electricity_silver(stream, lake.silver),
        as_paths=True,
    )
    return read_table(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA)


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of readings from overlapping fetches and return the result."""
    lake = new_lake(spark)
    columns = layers.READING_KEY_SCHEMA.names
    existing = read_bronze_table(spark, data_dir).select(*columns)
    refetched = read_input(spark, data_dir, "sensor_refetch").select(*columns)
    replay(
        existing.union(refetched),
        lambda stream: layers.distinct_readings(stream, lake.silver),
    )
    return read_table(spark, lake.silver, layers.READING_KEY_SCHEMA)


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of readings into hourly statistics per electrical entity."""
    lake = new_lake(spark)
    readings = read_bronze_table(spark, data_dir).select(*_SAMPLE_COLUMNS)
    replay(readings, lambda stream: live_tables.hourly_stats(stream, lake.gold))
    return read_table(spark, lake.gold, live_tables.HOURLY_STATS_SCHEMA)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and return the latest reading for each entity in the stream."""
    lake = new_lake(spark)
    readings = read_bronze_table(spark, data_dir).select(*_SAMPLE_COLUMNS)
    replay(readings, lambda stream: live_tables.latest_state(stream, lake.gold))
    return live_tables.read_latest_state(spark, lake.gold)


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of readings and return each site's online sessions."""
    lake = new_lake(spark)
    readings = read_bronze_table(spark, data_dir).select("timestamp", "entity_id")
    replay(readings, lambda stream: live_tables.online_sessions(stream, lake.gold))
    return live_tables.read_sessions(spark, lake.gold)


def stream_apparent_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each device's streamed voltage and current readings and return the apparent power."""
    lake = new_lake(spark)
    readings = read_bronze_table(spark, data_dir).select(*_SAMPLE_COLUMNS)
    replay(readings, lambda stream: apparent_power(stream, lake.gold, lake.silver))
    return read_table(spark, lake.gold, APPARENT_POWER_SCHEMA)
