"""Scheduled incremental loads of the sensor tables, from a lookback window or from unprocessed responses."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.times import DAY, time_bucket
from meterlake.operators.joins import join_null_safe
from meterlake.operators.lookup import attach
from meterlake.periods import in_any_range, lookback_window
from meterlake.plans.bronze_upkeep import upsert_readings
from meterlake.plans.sensor_bronze import IngestReport, merge_responses, screened
from meterlake.plans.sensor_lake import LakeReport, rebuild_silver
from meterlake.quality.run_requests import resolve_windows
from meterlake.schemas import (
    TIMESTAMP,
    INT,
    LONG,
    READING_KEY,
    READINGS_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
    build_schema,
)
from meterlake.sinks.ledger import Ledger
from meterlake.sinks.partitions import WriteReport, collect_partitions_expr
from meterlake.sources.day_folders import scan_days
from meterlake.sources.series_responses import POINT_LINEAGE_COLUMNS
from meterlake.sources.tables import read_responses
from meterlake.workspace import materialize_with_metrics

logger = logging.getLogger(__name__)

# Bronze schema used by :func:`ingest_new_responses`: each reading plus the lineage of its source point.
READINGS_WITH_LINEAGE_SCHEMA = build_schema(
    READINGS_SCHEMA,
    fetched_at=TIMESTAMP,
    response_id=LONG,
    series_index=INT,
    row_index=INT,
)


@dataclass(frozen=True)
class RunsReport:
    """IDs of runs rejected for an invalid lookback, and the ingestion report for the remaining runs."""

    refused_runs: tuple[int, ...]
    ingest: IngestReport


def ingest_lookback(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    now: datetime,
    lookback: str | None = None,
    *,
    quarantine_path: str | None = None,
) -> IngestReport:
    """Upsert points in the ``lookback`` window ending at ``now``, across all responses and measurements.

    The lookback defaults to five hours. An invalid value raises ValueError before anything is written.
    """
    predicate = lookback_window(lookback, now).holds("timestamp")
    responses = read_responses(spark, source_path, SERIES_RESPONSES_SCHEMA)
    return merge_responses(
        responses, bronze_path, predicate, quarantine_path=quarantine_path, strict=False
    )


def ingest_requested_windows(
    requests: DataFrame,
    source_path: str,
    bronze_path: str,
    *,
    quarantine_path: str | None = None,
) -> RunsReport:
    """Process a scheduler's bronze requests in one pass, equivalent to calling :func:`ingest_lookback` for each."""
    bounds = (
        F.unix_micros("window_start").alias("start"),
        F.unix_micros("requested_at").alias("end"),
    )
    windows = resolve_windows(requests).select("run_id", *bounds).collect()
    rejected_run_ids = tuple(
        sorted(window.run_id for window in windows if window.start is None)
    )
    if rejected_run_ids:
        logger.warning(
            "Refusing the runs %s, whose look-back is invalid", rejected_run_ids
        )
    predicate = in_any_range(
        "timestamp",
        ((start + 1, end) for _, start, end in windows if start is not None),
    )
    responses = read_responses(
        requests.sparkSession, source_path, SERIES_RESPONSES_SCHEMA
    )
    ingest_report = merge_responses(
        responses, bronze_path, predicate, quarantine_path=quarantine_path, strict=False
    )
    return RunsReport(rejected_run_ids, ingest_report)


def with_last_run(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the ``run_id`` of the latest bronze request whose window contains each reading."""
    timestamp = F.col("timestamp")
    day_buckets = F.sequence(
        time_bucket("window_start", DAY), time_bucket("requested_at", DAY)
    )
    runs_by_day = (
        resolve_windows(requests)
        .withColumn("day_number", F.explode(day_buckets))
        .groupBy("day_number")
        .agg(
            F.collect_list(F.struct("requested_at", "run_id", "window_start")).alias(
                "runs"
            )
        )
    )
    matching_runs = F.filter(
        "runs",
        lambda run: (run.window_start < timestamp) & (timestamp <= run.requested_at),
    )
    joined_df = attach(
        readings.withColumn("day_number", time_bucket(timestamp, DAY)),
        runs_by_day,
        ["day_number"],
        "left",
    )
    return joined_df.select(
        *readings.columns, F.array_max(matching_runs)["run_id"].alias("run_id")
    )


def ingest_new_responses(
    spark: SparkSession,
    landing_path: str,
    bronze_path: str,
    silver_path: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> LakeReport:
    """Incrementally load unprocessed responses into bronze and silver.

    A late-arriving response backfills missing readings but never overwrites those from
    a newer fetch. Nothing is written if there are no new responses.
    """
    ledger = Ledger.inside(spark, bronze_path)
    pending_df = ledger.unprocessed(
        read_responses(spark, landing_path, SERIES_RESPONSES_SCHEMA)
    )
    with screened(pending_df, quarantine_path, strict) as validation:
        bronze_report = _upsert_unless_stale(
            validation.latest_points(F.lit(True)), bronze_path
        )
        silver_report, truncated_days = rebuild_silver(
            spark, bronze_path, silver_path, bronze_report.partitions
        )
        ledger.record(validation.parsed)
    return LakeReport(
        bronze_report,
        silver_report,
        emptied_days=truncated_days,
        rejected=validation.rejected,
    )


def _upsert_unless_stale(points: DataFrame, bronze_path: str) -> WriteReport:
    """Upsert each point unless bronze has a newer row. Existing rows without lineage are treated as older."""
    points, metrics = materialize_with_metrics(
        points, days=collect_partitions_expr(points, "date")
    )
    if not metrics["days"]:
        return WriteReport()
    lineage = F.struct(*POINT_LINEAGE_COLUMNS)
    existing_df = scan_days(
        points.sparkSession,
        bronze_path,
        READINGS_WITH_LINEAGE_SCHEMA,
        days=metrics["days"],
    ).rows
    lineage_df = existing_df.where(F.col("fetched_at").isNotNull()).select(
        *READING_KEY, lineage.alias("_stored_origin")
    )
    changes = join_null_safe(
        points, lineage_df, READING_KEY, "left_anti", F.col("_stored_origin") > lineage
    )
    return upsert_readings(changes, bronze_path)
