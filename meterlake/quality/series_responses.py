"""Data quality checks for time-series responses: structure, schema, timestamps and coverage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.payloads import is_number_type, variant_type
from meterlake.functions.times import DAY, HOUR, MICROS_PER_SECOND, time_bucket
from meterlake.operators.joins import join_points_in_range
from meterlake.operators.ranks import with_ordinal
from meterlake.operators.timeline import find_gaps, with_previous
from meterlake.schemas import READING_KEY
from meterlake.sinks.quarantine import (
    body_if_rejected,
    raise_if_rejected,
    quarantine,
    handle_rejected_responses,
)
from meterlake.sources.series_responses import (
    POINT_KEY,
    POINT_LINEAGE_COLUMNS,
    REJECTED_STATUSES,
    has_points,
    long_cells,
    parse_series_responses,
    extract_point_times,
    to_wide_points,
)
from meterlake.workspace import materialize


def audit_responses(
    parsed_df: DataFrame, quarantine_path: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Return each response's status, time column and counts of series, points and ragged rows.

    Responses that would fail a run are quarantined with their bodies. If ``strict``, raise instead.
    """
    series = F.coalesce(F.when(F.col("status") != "error", F.col("series")), F.array())

    def size_or_zero(array_col: Column) -> Column:
        return F.coalesce(F.array_size(array_col), F.lit(0)).cast("bigint")

    def count_rows(predicate: Callable[[Column, Column], Column]) -> Column:
        def add_row_count(acc: Column, entry: Column) -> Column:
            rows = F.filter(
                entry["values"],
                lambda row: predicate(
                    size_or_zero(row), size_or_zero(entry["columns"])
                ),
            )
            return acc + size_or_zero(rows)

        return F.aggregate(series, F.lit(0).cast("bigint"), add_row_count)

    audit_columns = {
        "time_column": F.when(F.col("status") == "ok", F.col("time_column")),
        "series_count": size_or_zero(series),
        "point_count": count_rows(lambda cell_count, column_count: F.lit(True)),
        "short_rows": count_rows(
            lambda cell_count, column_count: cell_count < column_count
        ),
        "long_rows": count_rows(
            lambda cell_count, column_count: cell_count > column_count
        ),
    }
    columns = audit_columns | {"body": body_if_rejected(REJECTED_STATUSES)}
    audit_df = materialize(parsed_df.withColumns(columns).drop("series"))
    handle_rejected_responses(
        audit_df.drop(*audit_columns), REJECTED_STATUSES, quarantine_path, strict
    )
    return audit_df.select("response_id", "status", *audit_columns)


def check_point_times(
    parsed_df: DataFrame, quarantine_path: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Quarantine and return the points without a valid timestamp, with the rejection reason.

    If ``strict``, raise before writing anything when a timestamp is present but cannot be parsed.
    """
    reason = (
        F.when(F.col("time_column").isNull(), "no_time_column")
        .when(F.col("time_text").isNull(), "missing")
        .otherwise("unparsable")
    )
    null_timestamp_df = extract_point_times(parsed_df).where(
        F.col("timestamp").isNull()
    )
    rejected_df = materialize(
        null_timestamp_df.select(*POINT_KEY, reason.alias("reason"), "time_text")
    )
    if strict:
        raise_if_rejected(
            rejected_df.where(F.col("reason") == "unparsable"),
            "times that cannot be parsed",
        )
    if quarantine_path:
        quarantine(rejected_df, quarantine_path, POINT_KEY)
    return rejected_df


def column_catalog(responses: DataFrame) -> DataFrame:
    """List every column found in any point, with its ordinal, usage counts and numeric value count."""
    cells_df = long_cells(parse_series_responses(responses, cell_type="variant"))
    usage_df = (
        cells_df.withColumn("type", variant_type(F.col("cell")))
        .groupBy("column_name")
        .agg(
            F.count("*").alias("point_count"),
            F.count_distinct("response_id").alias("response_count"),
            F.min("fetched_at").alias("first_seen"),
            F.count("type").alias("filled_count"),
            F.count_if(is_number_type(F.col("type"))).alias("number_count"),
        )
    )
    ordinal = F.col("ordinal").cast("int")
    return with_ordinal(usage_df, "column_name").select(
        "column_name", ordinal, *usage_df.columns[1:]
    )


def schema_drift(parsed_df: DataFrame) -> DataFrame:
    """Find the columns added or removed between consecutive fetches of each site and measurement."""
    series = F.col("series")
    fetch_order = ["fetched_at", "response_id"]
    schemas_df = (
        parsed_df.select(
            "site", *fetch_order, F.explode_outer("series").alias("series")
        )
        .where(series["name"].isNotNull() & has_points(series))
        .groupBy("site", series["name"].alias("measurement"), *fetch_order)
        .agg(
            F.array_compact(F.flatten(F.collect_set(series["columns"]))).alias(
                "columns"
            )
        )
    )
    lagged_df = with_previous(
        schemas_df, ["site", "measurement"], fetch_order, ["response_id", "columns"]
    )
    current_cols = F.col("columns")
    prev_cols = F.col("previous.columns")
    changed_cols = F.concat(
        F.array_except(current_cols, prev_cols), F.array_except(prev_cols, current_cols)
    )
    change_type = F.when(
        F.array_contains(current_cols, F.col("column_name")), "added"
    ).otherwise("removed")
    return lagged_df.withColumn("column_name", F.explode(changed_cols)).select(
        "response_id",
        "measurement",
        "column_name",
        "site",
        F.col("previous.response_id").alias("previous_response_id"),
        change_type.alias("change"),
    )


def coverage_gaps(parsed_df: DataFrame, lookback_seconds: int = 5 * HOUR) -> DataFrame:
    """Find each site's intervals not covered by a successful fetch's lookback, with failure counts."""
    is_failed = F.col("status").isin("unreadable", "error").alias("failed")
    fetches_df = materialize(parsed_df.groupBy("site", "fetched_at", is_failed).count())
    gaps_df = find_gaps(
        fetches_df.where(~F.col("failed")), ["site"], "fetched_at", lookback_seconds
    )
    prev_success_at = F.col("paused_at")
    next_success_at = F.col("resumed_at")
    fetched_at = F.col("fetched_at")
    joined_df = join_points_in_range(
        gaps_df.where(next_success_at.isNotNull()),
        fetches_df.where("failed"),
        keys=["site"],
        range_bins=(
            time_bucket(prev_success_at, DAY),
            time_bucket(next_success_at, DAY),
        ),
        point_bin=time_bucket(fetched_at, DAY),
        inside=(fetched_at > prev_success_at) & (fetched_at < next_success_at),
    )
    gap_end = F.timestamp_micros(
        F.unix_micros(next_success_at) - lookback_seconds * MICROS_PER_SECOND
    )
    return joined_df.groupBy(
        "site", prev_success_at.alias("gap_start"), gap_end.alias("gap_end")
    ).agg(F.coalesce(F.sum("count"), F.lit(0)).alias("failed_responses"))


def corrections(parsed_df: DataFrame) -> DataFrame:
    """Find readings whose latest fetched value differs from the first, which a merge would overwrite."""
    version = F.struct(*POINT_LINEAGE_COLUMNS, "value")
    return (
        to_wide_points(parsed_df, ["entity_id", "measurement", "value"])
        .where(F.col("date").isNotNull())
        .groupBy(*READING_KEY)
        .agg(
            F.count("*").alias("point_count"),
            F.min(version)["value"].alias("first_value"),
            F.max(version)["value"].alias("last_value"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(~F.col("first_value").eqNullSafe(F.col("last_value")))
    )
