"""Resumable full-history backfill of the silver layer, one week at a time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.times import week_start
from meterlake.periods import in_days, week_of
from meterlake.plans.electricity_silver import build_electricity_silver
from meterlake.schemas import DATE, ELECTRICITY_SILVER_SCHEMA, INT, LONG, build_schema
from meterlake.sinks.partitions import (
    WriteReport,
    choose_write_distribution,
    get_partition_values,
    replace_partitions,
)
from meterlake.sources.inputs import scan_source
from meterlake.sources.tables import read_table, create_small_df

LEDGER_SCHEMA = build_schema(week_start=DATE, attempt=INT, rows_written=LONG)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the backfill ledger: one row per completed week, with the attempt that completed it."""
    return read_table(spark, ledger_path, LEDGER_SCHEMA)


def backfill_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    ledger_path: str,
    *,
    write: Callable[..., WriteReport] = replace_partitions,
) -> list[date]:
    """Backfill the weeks missing from the ledger, oldest first, and return their Monday start dates.

    A week is recorded in the ledger only after its date partitions are overwritten. If a run is
    interrupted, the next one skips completed weeks and rewrites the incomplete week in full.
    """
    ledger = read_ledger(spark, ledger_path).collect()
    completed_weeks = {entry.week_start for entry in ledger}
    attempt = 1 + max((entry.attempt for entry in ledger), default=0)

    scan = scan_source(spark, bronze_path, ELECTRICITY_SILVER_SCHEMA)
    silver_df = build_electricity_silver(scan.rows)
    weeks_df = silver_df.select(week_start("date").alias("week_start"))
    pending_weeks = get_partition_values(
        weeks_df.where(~in_days("week_start", completed_weeks)), "week_start"
    )
    for start_date in pending_weeks:
        batch_df = silver_df.where(in_days("date", week_of(start_date)))
        write_report = write(
            batch_df,
            silver_path,
            "date",
            arrange=choose_write_distribution(scan),
            check_empty=False,
        )
        entry = create_small_df(
            spark, [(start_date, attempt, write_report.row_count)], LEDGER_SCHEMA
        )
        entry.write.mode("append").parquet(ledger_path)
    return pending_weeks
