"""Sensor ingestion: load landed time-series responses into a wide, string-typed bronze table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.names import column_named
from meterlake.operators.latest import latest_per_key
from meterlake.periods import TimeWindow
from meterlake.plans.bronze_upkeep import replace_days, upsert_readings
from meterlake.quality.series_responses import check_point_times
from meterlake.schemas import READING_ORDER, SERIES_RESPONSES_SCHEMA
from meterlake.sinks.partitions import WriteReport
from meterlake.sinks.quarantine import body_if_rejected, handle_rejected_responses
from meterlake.sources.column_names import original_name
from meterlake.sources.series_responses import (
    POINT_LINEAGE_COLUMNS,
    REJECTED_STATUSES,
    bronze_column_names,
    parse_series_responses,
    to_wide_points,
)
from meterlake.sources.tables import read_responses
from meterlake.workspace import cached


@dataclass(frozen=True)
class ValidationResult:
    """Parsed responses, the bronze columns discovered in them, and rejected response counts by status."""

    parsed: DataFrame
    columns: frozenset[str]
    rejected: dict[str, int]
    has_points: bool

    def latest_points(self, predicate: Column) -> DataFrame:
        """Return the latest timestamped point matching ``predicate`` per reading key, with lineage columns."""
        points = to_wide_points(
            self.parsed, self.columns | {"entity_id", "measurement"}
        )
        # Partition by range: hash partitioning would scatter an entity's similar rows and hurt compression.
        partitioned_df = points.where(
            F.col("date").isNotNull() & predicate
        ).repartitionByRange(*READING_ORDER)
        return latest_per_key(partitioned_df, READING_ORDER, POINT_LINEAGE_COLUMNS)


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingestion run: rejected response counts by status and the bronze write report."""

    rejected: dict[str, int]
    bronze: WriteReport = WriteReport()


@contextmanager
def screened(
    responses: DataFrame,
    quarantine_path: str | None,
    strict: bool,
    *,
    find_columns: bool = True,
) -> Iterator[ValidationResult]:
    """Parse and cache responses for the ``with`` block, quarantine invalid ones and discover the columns.

    In strict mode, invalid responses and unparseable timestamps fail the run.
    """
    column_names = (
        bronze_column_names() if find_columns else F.array().cast("array<string>")
    )
    derived_columns = {
        "body": body_if_rejected(REJECTED_STATUSES),
        "column_names": column_names,
    }
    with cached(
        parse_series_responses(responses).withColumns(derived_columns)
    ) as parsed_df:
        # Append a null column name to each response so the same pass also counts responses by status.
        name = F.explode(
            F.array_append(F.coalesce("column_names", F.array()), F.lit(None))
        ).alias("name")
        name_counts = (
            parsed_df.select("status", name).groupBy("status", "name").count().collect()
        )
        status_counts = {
            status: count for status, name, count in name_counts if name is None
        }
        status_df = parsed_df.select(
            "response_id", "fetched_at", "site", "status", "body"
        )
        rejected_counts = handle_rejected_responses(
            status_df, REJECTED_STATUSES, quarantine_path, strict, status_counts
        )
        if strict:
            check_point_times(parsed_df, strict=True)
        yield ValidationResult(
            parsed_df,
            frozenset(row.name for row in name_counts) - {None},
            rejected_counts,
            "ok" in status_counts,
        )


def run_sensor_bronze(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    *,
    max_loss: float | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> IngestReport:
    """Overwrite every date partition that the landed responses have points for, without deduplicating.

    The responses must cover whole days. For partial-day fetches, use
    :func:`merge_sensor_bronze`, since an overwrite would delete the rest of the day. ``max_loss`` is the
    maximum fraction of an existing partition's rows that the run may delete.
    """
    with screened(
        read_responses(spark, source_path, SERIES_RESPONSES_SCHEMA),
        quarantine_path,
        strict,
    ) as validation:
        if not validation.has_points:
            return IngestReport(validation.rejected)
        points = to_wide_points(validation.parsed, validation.columns).drop(
            *POINT_LINEAGE_COLUMNS
        )
        write_report = replace_days(
            points, bronze_path, max_loss=max_loss, check_empty=False
        )
    return IngestReport(validation.rejected, write_report)


def merge_sensor_bronze(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    *,
    window: TimeWindow | None = None,
    measurements: str | None = None,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> IngestReport:
    """Upsert the latest point for each reading key, preserving unmatched rows in bronze.

    If ``window`` is given, only points inside it are included, and responses fetched before it are not
    parsed. ``measurements`` is an optional regular expression that filters measurements by partial match.
    """
    responses = read_responses(
        spark, source_path, SERIES_RESPONSES_SCHEMA, window and window.start
    )
    predicate = F.lit(True)
    if window is not None:
        predicate &= window.holds("timestamp")
    if measurements is not None:
        predicate &= F.col("measurement").rlike(measurements)
    return merge_responses(
        responses,
        bronze_path,
        predicate,
        quarantine_path=quarantine_path,
        strict=strict,
    )


def merge_responses(
    responses: DataFrame,
    bronze_path: str,
    predicate: Column,
    *,
    quarantine_path: str | None,
    strict: bool,
) -> IngestReport:
    """Upsert the latest point matching ``predicate`` per reading key. Bronze is unchanged if none match."""
    with screened(responses, quarantine_path, strict) as validation:
        if not validation.has_points:
            return IngestReport(validation.rejected)
        changes = validation.latest_points(predicate).drop(*POINT_LINEAGE_COLUMNS)
        return IngestReport(validation.rejected, upsert_readings(changes, bronze_path))


def with_other_cells(bronze: DataFrame, selected_columns: list[str]) -> DataFrame:
    """Project wide bronze to a fixed schema: ``selected_columns``, plus the rest serialized as ``a=1|b=2``."""
    other_columns = sorted(
        (original_name(name), name)
        for name in bronze.columns
        if name not in selected_columns
    )
    key_value_pairs = [
        F.concat(F.lit(f"{name}="), column_named(stored_name))
        for name, stored_name in other_columns
    ]
    return bronze.select(
        *selected_columns, F.concat_ws("|", *key_value_pairs).alias("other_cells")
    )
