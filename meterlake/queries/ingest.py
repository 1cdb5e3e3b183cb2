"""Sensor ingestion jobs and data quality checks for their source responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.plans.sensor_bronze import (
    merge_sensor_bronze,
    run_sensor_bronze,
    with_other_cells,
)
from meterlake.plans.sensor_updates import ingest_requested_windows, with_last_run
from meterlake.quality import series_responses as audits
from meterlake.queries.scratch import create_seeded_lake, new_lake
from meterlake.schemas import READING_KEY, READINGS_SCHEMA
from meterlake.sources.day_folders import scan_days
from meterlake.sources.series_responses import (
    POINT_KEY,
    long_cells,
    parse_series_responses,
)
from meterlake.sources.tables import input_path, read_input, read_table


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_series_responses(read_input(spark, data_dir, "series_responses"))


def sensor_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into the wide bronze table and return it with dynamic columns packed into one."""
    lake = new_lake(spark)
    source_path = input_path(data_dir, "series_responses")
    run_sensor_bronze(spark, source_path, lake.bronze, quarantine_path=lake.quarantine)
    bronze_df = scan_days(
        spark, lake.bronze, READINGS_SCHEMA, keep_other_columns=True
    ).rows
    return with_other_cells(
        bronze_df, ["timestamp", "date", "measurement", "entity_id", "value"]
    )


def sensor_bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert overlapping fetches into the existing bronze table and return the merged table."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    source_path = input_path(data_dir, "series_responses")
    merge_sensor_bronze(
        spark, source_path, lake.bronze, quarantine_path=lake.quarantine
    )
    bronze_df = read_table(spark, lake.bronze, READINGS_SCHEMA)
    return bronze_df.select(*READING_KEY, "device_class_str", "value")


def sensor_lookback_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every bronze run's lookback window and return each reading with the latest run covering it."""
    lake = new_lake(spark)
    requests_df = read_input(spark, data_dir, "run_requests")
    source_path = input_path(data_dir, "series_responses")
    ingest_requested_windows(
        requests_df, source_path, lake.bronze, quarantine_path=lake.quarantine
    )
    bronze_df = read_table(spark, lake.bronze, READINGS_SCHEMA)
    return with_last_run(
        bronze_df.select("timestamp", "entity_id", "measurement", "value", "date"),
        requests_df,
    )


def series_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and size of every response, and quarantine those that would fail a run."""
    return audits.audit_responses(
        _read_parsed_responses(spark, data_dir), new_lake(spark).quarantine
    )


def series_flatten_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten non-null cells to strings in long format, so new fields never change the schema."""
    cells_df = long_cells(_read_parsed_responses(spark, data_dir)).where(
        F.col("cell").isNotNull()
    )
    return cells_df.select(*POINT_KEY, "column_name", F.col("cell").alias("cell_text"))


def series_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all distinct column names with their sort position, usage and value type counts."""
    return audits.column_catalog(read_input(spark, data_dir, "series_responses"))


def series_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the points without a valid timestamp."""
    return audits.check_point_times(
        _read_parsed_responses(spark, data_dir), new_lake(spark).quarantine
    )


def series_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns added to or removed from a site's series between consecutive fetches."""
    return audits.schema_drift(_read_parsed_responses(spark, data_dir))


def fetch_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals not covered by any successful five-hour fetch, so they can be backfilled."""
    return audits.coverage_gaps(_read_parsed_responses(spark, data_dir))


def series_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings whose latest fetched value differs from the first."""
    return audits.corrections(_read_parsed_responses(spark, data_dir))
