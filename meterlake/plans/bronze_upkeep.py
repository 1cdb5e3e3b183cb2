"""Bronze table maintenance: upserts, validated partition overwrites, dry runs and compaction."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.distinct import distinct_by_range_partition
from meterlake.operators.joins import join_null_safe
from meterlake.operators.latest import latest_per_key
from meterlake.periods import ALL_DAYS, Days, in_days
from meterlake.schemas import (
    DATE,
    LONG,
    READING_KEY,
    READING_ORDER,
    READINGS_SCHEMA,
    SENSOR_BRONZE_SCHEMA,
    build_schema,
)
from meterlake.sinks.audited import AuditedWriter
from meterlake.sinks.merge import upsert_into
from meterlake.sinks.partitions import (
    WriteReport,
    as_read,
    get_partition_values,
    replace_partitions,
)
from meterlake.sinks.quarantine import raise_if_rejected
from meterlake.sources.day_folders import (
    FileGroup,
    conform_to_schema,
    find_day_folders,
    group_files,
    scan_days,
)
from meterlake.sources.tables import create_small_df

COMPACTION_REPORT_SCHEMA = build_schema(
    date=DATE, rows_before=LONG, legacy_rows=LONG, rows_after=LONG, files_after=LONG
)


def latest_changes(batch: DataFrame, order_column: str = "row_id") -> DataFrame:
    """Return the latest row for each reading key, dropping rows with a null timestamp or date."""
    valid_df = batch.dropna(subset=["timestamp", "date"])
    return latest_per_key(valid_df, READING_KEY, [order_column]).drop(order_column)


def upsert_readings(changes: DataFrame, bronze_path: str) -> WriteReport:
    """Upsert ``changes``, which must have one row per reading key, replacing all matching bronze rows.

    Existing columns are preserved and new ones are added. Fails if an affected partition contains
    an unreadable file, because rewriting the partition would destroy that file.
    """

    def read_existing(days: list[date]) -> DataFrame:
        spark = changes.sparkSession
        schema = changes.schema
        return scan_days(
            spark, bronze_path, schema, days=days, keep_other_columns=True
        ).rows

    return upsert_into(changes, bronze_path, "date", READING_ORDER, read_existing)


def _count_readings(existing_df: DataFrame, batch: DataFrame, days: Days) -> DataFrame:
    """Count the ``stored`` and ``incoming`` rows per reading key for the batch's ``days``."""
    existing_keys = existing_df.where(in_days("date", days)).select(
        *READING_KEY, F.lit(False).alias("is_new")
    )
    incoming_keys = batch.select(*READING_KEY, F.lit(True).alias("is_new"))
    return (
        existing_keys.unionByName(incoming_keys)
        .groupBy(*READING_KEY)
        .agg(
            F.count_if(~F.col("is_new")).alias("stored"),
            F.count_if("is_new").alias("incoming"),
        )
    )


def with_origin(
    after_df: DataFrame, before_df: DataFrame, changes: DataFrame, days: Days
) -> DataFrame:
    """Add an ``origin`` column (updated, inserted or kept) to the result of an upsert into ``days``."""
    in_affected_days = in_days("date", days)
    change_keys = changes.select(*READING_KEY)
    updated_keys = join_null_safe(
        before_df.where(in_affected_days).select(*READING_KEY),
        change_keys,
        READING_KEY,
        "left_semi",
    )
    origin = F.when(F.count("*") > 1, "updated").otherwise("inserted").alias("origin")
    origins = change_keys.union(updated_keys).groupBy(*READING_KEY).agg(origin)
    labelled_df = join_null_safe(
        after_df.where(in_affected_days), origins, READING_KEY, "left"
    )
    result_df = labelled_df.unionByName(
        after_df.where(~in_affected_days), allowMissingColumns=True
    )
    return result_df.fillna({"origin": "kept"})


def preview_replace(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry-run a partition overwrite, reporting how many rows each date in the batch would lose and gain."""
    stored_count = F.col("stored")
    incoming_count = F.col("incoming")
    is_null_date = F.col("date").isNull()
    action = (
        F.when(is_null_date, "drop")
        .when(F.sum(stored_count) > 0, "replace")
        .otherwise("create")
    )
    return (
        _count_readings(existing_df, batch, get_partition_values(batch, "date"))
        .groupBy("date")
        .agg(
            action.alias("action"),
            F.sum(incoming_count).alias("incoming_rows"),
            F.sum(stored_count).alias("stored_rows"),
            F.sum(F.when(incoming_count == 0, stored_count).otherwise(0)).alias(
                "lost_rows"
            ),
            F.sum(
                F.when((stored_count == 0) & ~is_null_date, incoming_count).otherwise(0)
            ).alias("new_rows"),
        )
    )


def preview_replace_at(batch: DataFrame, bronze_path: str) -> DataFrame:
    """Run :func:`preview_replace` against the bronze table, reading only the batch's partitions."""
    scan = scan_days(
        batch.sparkSession,
        bronze_path,
        READINGS_SCHEMA,
        days=get_partition_values(batch, "date"),
    )
    return preview_replace(scan.rows, conform_to_schema(batch, READINGS_SCHEMA))


def replace_days(
    batch: DataFrame,
    bronze_path: str,
    *,
    max_loss: float | None = None,
    check_empty: bool = True,
) -> WriteReport:
    """Overwrite the batch's date partitions, unless any would lose a fraction of its rows above ``max_loss``.

    Overwriting a partition with a partial-day fetch deletes the rest of that day. If the loss exceeds
    ``max_loss``, this raises :class:`~meterlake.errors.RejectedInputError` and leaves the table unchanged.
    """
    if max_loss is None:
        return replace_partitions(batch, bronze_path, "date", check_empty=check_empty)

    def check_row_loss(staged_df: DataFrame) -> None:
        exceeds_max_loss = F.col("lost_rows") > max_loss * F.col("stored_rows")
        violations = preview_replace_at(staged_df, bronze_path).where(exceeds_max_loss)
        raise_if_rejected(
            violations, f"days that would lose over {max_loss:.0%} of their rows"
        )

    with AuditedWriter(bronze_path, "date") as writer:
        return writer.replace(batch, check_row_loss)


def compact_bronze(
    spark: SparkSession,
    path: str,
    *,
    days: Days = ALL_DAYS,
    schema: StructType = SENSOR_BRONZE_SCHEMA,
) -> DataFrame:
    """Compact date partitions in place, unifying their schema and dropping exact duplicates.

    Existing columns outside ``schema`` are preserved. Returns a per-date report based on Parquet footers;
    ``legacy_rows`` counts rows from files where a schema column was missing or had a different type.
    """
    scan = scan_days(spark, path, schema, days=days, keep_other_columns=True)
    if not scan.groups:
        return create_small_df(spark, [], COMPACTION_REPORT_SCHEMA)
    sort_columns = [name for name in READING_ORDER if name in scan.rows.columns]
    deduplicated_df = distinct_by_range_partition(
        scan.rows, sort_columns, sum(group.row_count for group in scan.groups)
    )
    write_report = replace_partitions(
        deduplicated_df, path, "date", arrange=as_read, check_empty=False
    )
    compacted_groups = group_files(
        spark, find_day_folders(spark, path, write_report.partitions)
    )

    expected_fields = set(build_schema(schema)) - set(build_schema(date=DATE))
    legacy_groups = [
        group for group in scan.groups if not expected_fields <= set(group.layout)
    ]
    counts = (
        _total_by_day(scan.groups, "row_count"),
        _total_by_day(legacy_groups, "row_count"),
        _total_by_day(compacted_groups, "row_count"),
        _total_by_day(compacted_groups, "file_count"),
    )
    report_rows = [
        (day, *(count[day] for count in counts)) for day in write_report.partitions
    ]
    return create_small_df(spark, report_rows, COMPACTION_REPORT_SCHEMA)


def _total_by_day(groups: Iterable[FileGroup], metric: str) -> Counter[date]:
    totals: Counter[date] = Counter()
    for group in groups:
        totals[group.day] += getattr(group, metric)
    return totals
