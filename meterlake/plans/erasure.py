"""Data erasure: delete the readings of selected households from all layers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.names import site_of
from meterlake.schemas import DATE, LONG, TEXT, build_schema
from meterlake.sinks.partitions import (
    as_read,
    replace_partitions,
    truncate_partitions,
    require_plain_table,
)
from meterlake.sources.day_folders import find_day_folders, group_files, scan_days
from meterlake.sources.tables import create_small_df

ERASURE_REPORT_SCHEMA = build_schema(
    layer=TEXT, date=DATE, rows_before=LONG, rows_erased=LONG, rows_after=LONG
)

_ENTITY_DATE_SCHEMA = build_schema(entity_id=TEXT, date=DATE)


def erase_sites(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    sites: Collection[str],
) -> DataFrame:
    """Delete rows for ``sites`` by rewriting the affected partitions, and report counts for every stored date.

    All columns are preserved; those with conflicting types across files become strings. The run fails
    on an unreadable file or a versioned table, since either may retain matching rows. Landed responses,
    the quarantine and staging directories left by crashed runs are not scanned. A gold table without entity
    IDs has no rows to match; use :func:`meterlake.plans.sensor_lake.rebuild_stale_days` to correct its totals.
    """
    layer_paths = {"bronze": bronze_path, "silver": silver_path, "gold": gold_path}
    for path in layer_paths.values():
        require_plain_table(spark, path)
    report_rows = [
        (layer, *row)
        for layer, path in layer_paths.items()
        for row in _erase_from_layer(spark, path, sites)
    ]
    return create_small_df(spark, report_rows, ERASURE_REPORT_SCHEMA)


def _erase_from_layer(
    spark: SparkSession, path: str, sites: Collection[str]
) -> list[tuple]:
    """Delete rows for ``sites`` and return ``(date, rows_before, rows_erased, rows_after)`` tuples.

    ``rows_after`` is counted from the stored files after the rewrite.
    """
    should_erase = site_of("entity_id").isin(list(sites)).eqNullSafe(True)
    counts = (
        scan_days(spark, path, _ENTITY_DATE_SCHEMA)
        .rows.groupBy("date")
        .agg(F.count("*"), F.count_if(should_erase))
        .collect()
    )
    affected_days = {day for day, _, erased_count in counts if erased_count}
    remaining_df = scan_days(
        spark, path, _ENTITY_DATE_SCHEMA, days=affected_days, keep_other_columns=True
    ).rows.where(~should_erase)
    write_report = replace_partitions(remaining_df, path, "date", arrange=as_read)
    truncate_partitions(
        spark,
        path,
        remaining_df.schema,
        affected_days.difference(write_report.partitions),
    )
    file_groups = group_files(spark, find_day_folders(spark, path))
    return [
        (*row, sum(group.row_count for group in file_groups if group.day == row.date))
        for row in counts
    ]
