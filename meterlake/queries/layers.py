"""Queries for the silver and gold jobs, their run windows and data quality audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.times import week_start
from meterlake.periods import ALL_DAYS, in_days
from meterlake.plans.bronze_upkeep import latest_changes, upsert_readings
from meterlake.plans.daily_gold import (
    per_class,
    per_entity,
    read_gold,
    run_daily_aggregation,
)
from meterlake.plans.electricity_silver import refresh_silver, run_electricity_silver
from meterlake.plans.erasure import erase_sites
from meterlake.plans.sensor_lake import (
    rebuild_stale_days,
    refresh_layers,
    replace_and_refresh,
    run_sensor_lake,
)
from meterlake.quality import run_requests, values
from meterlake.quality.layers import repeats, silver_freshness
from meterlake.queries.scratch import (
    read_bronze_table,
    create_seeded_lake,
    new_lake,
    read_refetched_batch,
)
from meterlake.schemas import ELECTRICITY_SILVER_SCHEMA, READINGS_SCHEMA
from meterlake.sinks.partitions import replace_partitions
from meterlake.sources.day_folders import stored_days
from meterlake.sources.tables import input_path, read_input, read_table

SILVER_BOUNDS = ("2024-02-17", "2024-03-10")
SCHEDULED_ON = (
    date(2024, 2, 21),
    date(2024, 3, 4),
    date(2024, 3, 10),
    date(2024, 3, 13),
)
SITES_TO_ERASE = ("h00002",)

_GOLD_KEY = ("date", "device_class_str", "measurement")


def electricity_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job on legacy and current bronze files for a date range and return the silver table."""
    lake = create_seeded_lake(spark, data_dir, "sensor_legacy", "sensor_bronze")
    run_electricity_silver(spark, lake.bronze, lake.silver, *SILVER_BOUNDS)
    return read_table(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA)


def electricity_silver_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job with its default date range on each scheduled date and count the resulting rows."""
    lake = new_lake(spark)
    source_path = input_path(data_dir, "sensor_bronze")
    for run_date in SCHEDULED_ON:
        run_electricity_silver(spark, source_path, lake.silver, today=run_date)
    silver = read_table(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA)
    weekly = silver.withColumn("week_start", week_start("date"))
    return values.count_numeric_values(weekly, "date", "device_class_str", "week_start")


def daily_aggregation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job for all dates and return daily statistics per electrical entity."""
    lake = new_lake(spark)
    run_daily_aggregation(spark, input_path(data_dir, "sensor_bronze"), lake.gold)
    return read_gold(spark, lake.gold, per_entity)


def sensor_lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw sensor responses through bronze, silver and gold and return the gold table."""
    lake = new_lake(spark)
    run_sensor_lake(spark, input_path(data_dir, "series_responses"), lake)
    metric_columns = (
        "row_count",
        "entity_count",
        "min_value",
        "max_value",
        "mean_value",
    )
    return read_gold(spark, lake.gold, per_class).select(*_GOLD_KEY, *metric_columns)


def layer_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, overwrite and refresh only the refetched partitions, and return the gold table."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    refresh_layers(spark, lake, stored_days(spark, lake.bronze))
    report = replace_and_refresh(read_refetched_batch(spark, data_dir), lake)
    is_refreshed = in_days("date", report.bronze.partitions).alias("refreshed")
    gold = read_gold(spark, lake.gold, per_class)
    return gold.select(*_GOLD_KEY, "row_count", "mean_value", is_refreshed)


def layer_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, upsert into bronze, rebuild stale downstream partitions, and return the gold table."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    refresh_layers(spark, lake, stored_days(spark, lake.bronze))
    upsert_readings(
        latest_changes(read_input(spark, data_dir, "sensor_refetch")), lake.bronze
    )
    is_rebuilt = in_days("date", rebuild_stale_days(spark, lake).gold.partitions).alias(
        "rebuilt"
    )
    return read_gold(spark, lake.gold, per_class).select(
        *_GOLD_KEY, "row_count", "mean_value", is_rebuilt
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily bronze and silver row counts, breaking down excluded rows by reason."""
    legacy = read_input(spark, data_dir, "sensor_legacy")
    return values.reconcile_row_counts(read_bronze_table(spark, data_dir), legacy)


def value_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report electrical values that are not finite numbers and quarantine the blank or unparseable ones."""
    return values.audit_values(
        read_bronze_table(spark, data_dir), new_lake(spark).quarantine
    )


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bronze run's lookback window and count the readings within it."""
    requests = read_input(spark, data_dir, "run_requests")
    return run_requests.summarize_lookback_windows(
        requests, read_bronze_table(spark, data_dir)
    )


def run_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each silver run's date range and count the rows it would write."""
    requests = read_input(spark, data_dir, "run_requests")
    return run_requests.summarize_date_ranges(
        requests, read_bronze_table(spark, data_dir)
    )


def bronze_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicated bronze readings per day, and how many of them have conflicting values."""
    return repeats(read_bronze_table(spark, data_dir))


def silver_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job, overwrite the refetched bronze partitions, and report silver partition freshness."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    run_electricity_silver(spark, lake.bronze, lake.silver, *SILVER_BOUNDS)
    replace_partitions(read_refetched_batch(spark, data_dir), lake.bronze, "date")
    bronze = read_table(spark, lake.bronze, READINGS_SCHEMA)
    return silver_freshness(
        bronze, read_table(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA)
    )


def site_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers from legacy and current files, erase one site, and report row counts by layer and date."""
    lake = create_seeded_lake(spark, data_dir, "sensor_legacy", "sensor_bronze")
    if refresh_silver(spark, lake.bronze, lake.silver, ALL_DAYS).silver.partitions:
        run_daily_aggregation(spark, lake.silver, lake.gold)
    return erase_sites(spark, lake.bronze, lake.silver, lake.gold, SITES_TO_ERASE)
