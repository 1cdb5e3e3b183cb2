"""Silver job: filter bronze partitions to electrical readings and cast their values to numbers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.names import is_electrical
from meterlake.periods import Days, resolve_range
from meterlake.quality.values import find_invalid_values, quarantine_invalid_values
from meterlake.schemas import ELECTRICITY_SILVER_SCHEMA, READINGS_SCHEMA
from meterlake.sinks.partitions import (
    WriteReport,
    choose_write_distribution,
    replace_partitions,
)
from meterlake.sinks.versioned import new_run_id, publish_days
from meterlake.sources.day_folders import (
    conform_to_schema,
    retry_with_page_verification,
)
from meterlake.sources.inputs import scan_source


@dataclass(frozen=True)
class SilverReport:
    """Result of a silver run: the dates covered, the write report and any unreadable bronze files."""

    days: Days
    silver: WriteReport
    skipped_files: tuple[str, ...]


def build_electricity_silver(bronze: DataFrame) -> DataFrame:
    """Build silver rows from a batch or streaming bronze DataFrame. Non-numeric values become null."""
    return conform_to_schema(bronze, ELECTRICITY_SILVER_SCHEMA).where(is_electrical())


def refresh_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    days: Days,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
    skip_unreadable: bool = True,
    verify_pages: bool = False,
    versioned: bool = False,
) -> SilverReport:
    """Overwrite the silver partitions for the ``days`` that have electrical readings in bronze.

    Rows with blank or non-numeric values are kept, and also copied to ``quarantine_path`` if given.
    In strict mode, these rows and unreadable files fail the run before silver is modified. Date partitions
    are read once and written without a shuffle. Parquet pages are checked for corruption after a failed
    read, or up front with ``verify_pages``. A corrupt file yields no rows, even from its intact pages.

    A ``versioned`` silver table supports concurrent runs, and readers only see complete partitions.
    """
    # Generate the run ID before listing bronze, so the run with the newer snapshot takes precedence.
    run_id = new_run_id()
    validate_values = strict or quarantine_path is not None
    schema = READINGS_SCHEMA if validate_values else ELECTRICITY_SILVER_SCHEMA
    allow_unreadable = skip_unreadable and not strict

    def run_refresh(verify: bool) -> SilverReport:
        scan = scan_source(
            spark,
            bronze_path,
            schema,
            days=days,
            skip_unreadable=allow_unreadable,
            verify_pages=verify,
        )
        if validate_values:
            quarantine_invalid_values(
                find_invalid_values(scan.rows), quarantine_path, strict=strict
            )
        silver = build_electricity_silver(scan.rows)
        distribution = choose_write_distribution(scan)
        if versioned:
            write_report = publish_days(
                silver, silver_path, run_id + "-verified" * verify, arrange=distribution
            )
        else:
            write_report = replace_partitions(
                silver, silver_path, "date", arrange=distribution
            )
        return SilverReport(days, write_report, scan.skipped_paths)

    return (
        run_refresh(True) if verify_pages else retry_with_page_verification(run_refresh)
    )


def run_electricity_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    start_date: str | None = None,
    end_date: str | None = None,
    *,
    today: date | None = None,
    strict: bool = False,
    **options,
) -> SilverReport:
    """Refresh silver for a YYYY-MM-DD date range, defaulting to the last full week.

    Additional ``options`` are passed to :func:`refresh_silver`.
    """
    days = resolve_range(start_date, end_date, today, strict=strict)
    return refresh_silver(
        spark, bronze_path, silver_path, days, strict=strict, **options
    )
