"""End-to-end sensor pipeline for bronze, silver and gold. Only dates that changed in bronze are rebuilt."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import storage
from meterlake.periods import ALL_DAYS, Days, TimeWindow, in_days
from meterlake.plans.bronze_upkeep import replace_days
from meterlake.plans.daily_gold import per_class, read_gold, write_gold
from meterlake.plans.electricity_silver import refresh_silver
from meterlake.plans.sensor_bronze import merge_sensor_bronze
from meterlake.quality.layers import check_gold_freshness, silver_freshness
from meterlake.schemas import ELECTRICITY_SILVER_SCHEMA
from meterlake.sinks.partitions import (
    WriteReport,
    get_partition_values,
    truncate_partitions,
)
from meterlake.sources.day_folders import scan_days
from meterlake.sources.inputs import scan_source
from meterlake.sources.tables import read_partitions


@dataclass(frozen=True)
class Lake:
    """Storage paths of the lake's layers."""

    bronze: str
    silver: str
    gold: str
    quarantine: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Create a ``Lake`` with each layer in a subdirectory of ``root``."""
        layers = ("bronze", "silver", "gold", "quarantine")
        return cls(*(storage.join(root, layer) for layer in layers))


@dataclass(frozen=True)
class LakeReport:
    """Result of a pipeline run: a write report per layer, truncated dates and rejected response counts."""

    bronze: WriteReport = WriteReport()
    silver: WriteReport = WriteReport()
    gold: WriteReport = WriteReport()
    emptied_days: tuple[date, ...] = ()
    rejected: dict[str, int] = field(default_factory=dict)


def rebuild_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, days: Collection[date]
) -> tuple[WriteReport, tuple[date, ...]]:
    """Rebuild silver for ``days`` from bronze, returning the write report and the truncated dates.

    Partitions with no electrical readings are truncated so that silver matches a full rebuild.
    An unreadable bronze file therefore fails the run, so it cannot be mistaken for an empty partition.
    """
    if not days:
        return WriteReport(), ()
    silver_report = refresh_silver(
        spark, bronze_path, silver_path, days, skip_unreadable=False
    ).silver
    empty_days = set(days).difference(silver_report.partitions)
    return silver_report, truncate_partitions(
        spark, silver_path, ELECTRICITY_SILVER_SCHEMA, empty_days
    )


def refresh_layers(
    spark: SparkSession, lake: Lake, days: Collection[date]
) -> LakeReport:
    """Rebuild ``days`` in silver with :func:`rebuild_silver`, then in gold from the written silver table."""
    if not days:
        return LakeReport()
    silver_report, truncated_days = rebuild_silver(
        spark, lake.bronze, lake.silver, days
    )
    silver = read_partitions(
        spark, lake.silver, ELECTRICITY_SILVER_SCHEMA, "date", silver_report.partitions
    )
    gold_report = write_gold(silver, lake.gold, per_class)
    truncate_partitions(
        spark,
        lake.gold,
        per_class(silver).schema,
        set(days).difference(silver_report.partitions),
    )
    return LakeReport(
        silver=silver_report, gold=gold_report, emptied_days=truncated_days
    )


def replace_and_refresh(
    batch: DataFrame, lake: Lake, *, max_loss: float | None = None
) -> LakeReport:
    """Overwrite the batch's date partitions in bronze, then refresh them in silver and gold."""
    bronze_report = replace_days(batch, lake.bronze, max_loss=max_loss)
    return replace(
        refresh_layers(batch.sparkSession, lake, bronze_report.partitions),
        bronze=bronze_report,
    )


def rebuild_stale_days(
    spark: SparkSession, lake: Lake, days: Days = ALL_DAYS
) -> LakeReport:
    """Rebuild the partitions in ``days`` where silver or gold is out of sync with its upstream layer.

    Staleness is detected from the stored rows alone, so this recovers from runs that failed between
    layers and from out-of-band changes to bronze.
    """
    bronze = scan_source(spark, lake.bronze, ELECTRICITY_SILVER_SCHEMA, days=days).rows
    silver = scan_days(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA, days=days).rows
    gold = read_gold(spark, lake.gold, per_class).where(in_days("date", days))
    freshness_df = silver_freshness(bronze, silver).unionByName(
        check_gold_freshness(per_class(silver), gold)
    )
    stale_df = freshness_df.where(F.col("status") != "current")
    return refresh_layers(spark, lake, get_partition_values(stale_df, "date"))


def run_sensor_lake(
    spark: SparkSession,
    source_path: str,
    lake: Lake,
    *,
    window: TimeWindow | None = None,
    strict: bool = False,
) -> LakeReport:
    """Process landed responses through all layers, deduplicating readings from overlapping fetches."""
    ingest_report = merge_sensor_bronze(
        spark,
        source_path,
        lake.bronze,
        window=window,
        quarantine_path=lake.quarantine,
        strict=strict,
    )
    refresh_report = refresh_layers(spark, lake, ingest_report.bronze.partitions)
    return replace(
        refresh_report, bronze=ingest_report.bronze, rejected=ingest_report.rejected
    )
