"""File-level audits for date-partitioned tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.names import column_named
from meterlake.periods import ALL_DAYS, Days
from meterlake.schemas import DATE, INT, LONG, TEXT, build_schema
from meterlake.sources.column_names import original_name
from meterlake.sources.day_folders import (
    Scan,
    partition_date_from_path,
    find_day_folders,
    scan_days,
)
from meterlake.sources.footers import inspect_files
from meterlake.sources.tables import create_small_df

# Partitions with an average file size below this threshold are candidates for compaction.
SMALL_FILE_BYTES = 8 * 2**20


def inventory(spark: SparkSession, path: str, days: Days = ALL_DAYS) -> DataFrame:
    """Report file, byte and row counts and a compaction flag per partition, reading only Parquet footers.

    Compaction is due when a partition has mixed file schemas or multiple small files. Partitions
    with an unreadable file cannot be compacted and are not flagged.
    """
    files = inspect_files(spark, list(find_day_folders(spark, path, days).values()))
    file_count = F.col("file_count")
    has_small_files = (file_count > 1) & (
        F.col("byte_count") < file_count * SMALL_FILE_BYTES
    )
    needs_compaction = (has_small_files | (F.col("layout_count") > 1)) & (
        F.col("unreadable_files") == 0
    )
    return (
        files.groupBy(partition_date_from_path("path").alias("date"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("byte_count").alias("byte_count"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            F.count_distinct("layout").alias("layout_count"),
            F.count("problem").alias("unreadable_files"),
        )
        .withColumn("compaction_due", needs_compaction)
        .orderBy("date")
    )


def schema_audit(spark: SparkSession, path: str, days: Days = ALL_DAYS) -> DataFrame:
    """Report the stored data types and non-null counts per date and column.

    ``conflict`` flags a type mismatch between files that would make a plain Parquet read of the column fail.
    """
    scan = scan_days(
        spark, path, build_schema(date=DATE), days=days, keep_other_columns=True
    )
    columns = scan.rows.columns[1:]

    observed_types = defaultdict(set)
    for group in scan.groups:
        stored_types = {
            original_name(field.name): field.dataType.simpleString()
            for field in group.layout
        }
        for index, name in enumerate(map(original_name, columns)):
            observed_types[group.day, index, name].add(stored_types.get(name, "absent"))
    types_df = create_small_df(
        spark,
        [
            (*key, ",".join(sorted(dtypes)), len(dtypes - {"absent"}))
            for key, dtypes in observed_types.items()
        ],
        build_schema(
            date=DATE, index=INT, column_name=TEXT, stored_types=TEXT, type_count=INT
        ),
    )

    non_null_counts = F.array(*(F.count(column_named(name)) for name in columns)).cast(
        "array<bigint>"
    )
    counts_df = (
        scan.rows.groupBy("date")
        .agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select(
            "date", "row_count", F.posexplode("filled").alias("index", "filled_count")
        )
    )
    has_conflict = (F.col("type_count") > 1).alias("conflict")
    return counts_df.join(types_df, ["date", "index"]).select(
        "date", "column_name", "stored_types", has_conflict, "row_count", "filled_count"
    )


def build_scan_report(scan: Scan) -> DataFrame:
    """Count the rows, non-null values and skipped files per date for a scan that skips unreadable files."""
    skipped_df = create_small_df(
        scan.rows.sparkSession,
        [
            (group.day, group.file_count)
            for group in scan.groups
            if group.layout is None
        ],
        build_schema(date=DATE, skipped_files=LONG),
    )
    return count_values(scan.rows).join(skipped_df, "date", "full").fillna(0)


def count_values(readings: DataFrame) -> DataFrame:
    """Count the rows and non-null values per date."""
    return readings.groupBy("date").agg(
        F.count("*").alias("row_count"), F.count("value").alias("value_count")
    )
