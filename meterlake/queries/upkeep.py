"""Bronze table maintenance: partition overwrites, upserts, compaction and audits."""

from __future__ import annotations

from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.distinct import distinct_by_range_partition
from meterlake.periods import Days, in_days
from meterlake.plans import bronze_upkeep
from meterlake.quality.files import inventory, schema_audit
from meterlake.queries.scratch import (
    read_bronze_table,
    create_seeded_lake,
    new_lake,
    read_refetched_batch,
)
from meterlake.schemas import (
    READING_KEY,
    READING_ORDER,
    READINGS_SCHEMA,
    TEXT,
    build_schema,
)
from meterlake.sinks.partitions import (
    as_read,
    gathered,
    gathered_if_scattered,
    replace_partitions,
    salted,
)
from meterlake.sinks.versioned import publish_days
from meterlake.sources.day_folders import scan_days
from meterlake.sources.tables import read_input, read_table, read_text_partitioned
from meterlake.sources.versions import read_published
from meterlake.workspace import materialize

DAY_TO_REPAIR = date(2024, 2, 29)


def partition_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the date partitions present in the batch and return the bronze table."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    replace_partitions(read_refetched_batch(spark, data_dir), lake.bronze, "date")
    return read_table(spark, lake.bronze, READINGS_SCHEMA).select(*READING_KEY, "value")


def partition_replace_single_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite one date partition from the batch and summarize bronze by date."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    repair_batch = read_refetched_batch(spark, data_dir).where(
        F.col("date") == DAY_TO_REPAIR
    )
    replace_partitions(repair_batch, lake.bronze, "date")
    return _summarize(read_table(spark, lake.bronze, READINGS_SCHEMA), "date")


def partition_replace_text_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite partitions keyed by units such as ``km/h`` and ``%``, and summarize each."""
    path = new_lake(spark).bronze
    for batch in (
        read_bronze_table(spark, data_dir),
        read_refetched_batch(spark, data_dir),
    ):
        replace_partitions(batch, path, "measurement", arrange=salted)
    bronze = read_text_partitioned(spark, path, READINGS_SCHEMA, "measurement")
    return _summarize(bronze, "measurement").drop("first_at")


def partition_replace_concurrent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite overlapping date partitions from two concurrent runs and check read consistency.

    A cluster run deduplicates and rewrites all of bronze. A later scheduled run writes the refetched
    batch and takes precedence on overlapping dates, even if it finishes first. Returns ``run``,
    ``row_count`` and ``whole_for_reader`` for each date. The flag is true if a read made as soon as
    the faster run finished saw every row of the version it was served. It is false for a date that
    was already published but missing from that read.
    """
    path = new_lake(spark).bronze
    bronze = read_bronze_table(spark, data_dir)
    runs = [
        ("2-cluster", distinct_by_range_partition(bronze, READING_ORDER), as_read),
        ("3-scheduled", read_refetched_batch(spark, data_dir), gathered),
    ]
    schema = build_schema(READINGS_SCHEMA, run=TEXT)

    def count_by_date_and_run(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("date", "run").agg(F.count("*").alias(alias))

    initial_report = publish_days(
        bronze, path, "1-initial", arrange=gathered_if_scattered
    )
    with ThreadPoolExecutor(len(runs)) as pool:
        futures = [
            pool.submit(publish_days, df, path, run_id, arrange=arrange)
            for run_id, df, arrange in runs
        ]
        faster_report = wait(futures, return_when=FIRST_COMPLETED).done.pop().result()
        read_counts = materialize(
            count_by_date_and_run(read_published(spark, path, schema), "seen")
        )
        for future in futures:
            future.result()

    final_counts = count_by_date_and_run(
        read_published(spark, path, schema), "row_count"
    )
    version_counts = read_counts.join(
        count_by_date_and_run(read_table(spark, path, schema), "written"),
        ["date", "run"],
    ).drop("run")
    return with_read_consistency_check(
        final_counts,
        version_counts,
        {*initial_report.partitions, *faster_report.partitions},
    )


def with_read_consistency_check(
    daily_counts: DataFrame, version_counts: DataFrame, published_days: Days
) -> DataFrame:
    """Add ``whole_for_reader`` by comparing the ``seen`` and ``written`` row counts of each version read."""
    is_consistent = F.coalesce(
        F.col("seen") == F.col("written"), ~in_days("date", published_days)
    )
    return daily_counts.join(version_counts, "date", "left").select(
        *daily_counts.columns, is_consistent.alias("whole_for_reader")
    )


def partition_replace_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the overwrite, reporting each affected date and how many readings it would lose."""
    batch = read_refetched_batch(spark, data_dir)
    return bronze_upkeep.preview_replace(read_bronze_table(spark, data_dir), batch)


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch on the reading key and return bronze with each row's change type."""
    lake = create_seeded_lake(spark, data_dir, "sensor_bronze")
    changes = materialize(
        bronze_upkeep.latest_changes(read_input(spark, data_dir, "sensor_refetch"))
    )
    report = bronze_upkeep.upsert_readings(changes, lake.bronze)
    upserted = read_table(spark, lake.bronze, READINGS_SCHEMA).select(
        *READING_KEY, "value"
    )
    return bronze_upkeep.with_origin(
        upserted, read_bronze_table(spark, data_dir), changes, report.partitions
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate legacy and current bronze files under one schema, and report by date."""
    lake = create_seeded_lake(spark, data_dir, "sensor_legacy", "sensor_bronze")
    return bronze_upkeep.compact_bronze(spark, lake.bronze)


def bronze_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored types, type conflicts and non-null counts per date and column of mixed-schema bronze."""
    return schema_audit(
        spark,
        create_seeded_lake(spark, data_dir, "sensor_legacy", "sensor_bronze").bronze,
    )


def bronze_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mixed-schema bronze partitions in date order, with file and row counts and compaction status."""
    return inventory(
        spark,
        create_seeded_lake(spark, data_dir, "sensor_legacy", "sensor_bronze").bronze,
    )


def scan_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all of bronze as strings, even though legacy files store some columns as doubles and omit others."""
    lake = create_seeded_lake(spark, data_dir, "sensor_legacy", "sensor_bronze")
    return scan_days(spark, lake.bronze, READINGS_SCHEMA).rows


def _summarize(readings: DataFrame, group_key: str) -> DataFrame:
    return readings.groupBy(group_key).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
