"""Dry runs of scheduler requests: resolve their arguments and count the rows they would select."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.names import is_electrical
from meterlake.functions.times import (
    DAY,
    HOUR,
    lookback_start,
    parse_date,
    time_bucket,
    utc_day,
    week_start,
)
from meterlake.operators.joins import join_points_in_range
from meterlake.operators.lookup import attach
from meterlake.periods import in_any_range


def resolve_windows(requests_df: DataFrame) -> DataFrame:
    """Return each bronze request's ``window_start``, which is null if its lookback is invalid."""
    start = lookback_start(F.col("requested_at"), F.col("lookback")).alias(
        "window_start"
    )
    return requests_df.where(F.col("job") == "bronze").select(
        "run_id", "requested_at", start
    )


def summarize_lookback_windows(requests_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Validate each bronze request's lookback and count the rows, measurements and days in its window.

    Windows overlap, so joining them directly to the readings would duplicate each reading many
    times. Instead, the timeline is split into segments at every window boundary. Each segment is
    entirely inside or outside any window, so readings are pre-aggregated per segment before the join.
    """
    start = F.col("window_start")
    end = F.col("requested_at")
    windows_df = resolve_windows(requests_df)
    min_start, max_end = (
        windows_df.dropna()
        .agg(F.min(F.unix_micros(start)), F.max(F.unix_micros(end)))
        .first()
    )
    boundaries_df = (
        windows_df.where(start.isNotNull())
        .select(F.explode(F.array(start, end)).alias("cut"))
        .groupBy(time_bucket("cut", HOUR).alias("hour"))
        .agg(F.collect_set("cut").alias("cuts"))
    )
    time_filter = in_any_range(
        "timestamp", [] if min_start is None else [(min_start, max_end)]
    )
    readings_df = bronze.where(time_filter).select("timestamp", "measurement", "date")
    segment_index = F.array_size(
        F.filter("cuts", lambda boundary: boundary < F.col("timestamp"))
    )
    segment_counts_df = (
        attach(
            readings_df.withColumn("hour", time_bucket("timestamp", HOUR)),
            boundaries_df,
            ["hour"],
            "left",
        )
        .groupBy("hour", segment_index.alias("stretch"), "measurement", "date")
        .agg(F.count("*").alias("rows"), F.min("timestamp").alias("at"))
    )
    joined_df = join_points_in_range(
        windows_df,
        segment_counts_df,
        range_bins=(time_bucket(start, DAY), time_bucket(end, DAY)),
        point_bin=time_bucket("at", DAY),
        inside=(F.col("at") > start) & (F.col("at") <= end),
    )
    counts = {
        "row_count": F.coalesce(F.sum("rows"), F.lit(0)),
        "measurement_count": F.count_distinct("measurement"),
        "day_count": F.count_distinct("date"),
    }
    return joined_df.groupBy("run_id", start.isNotNull().alias("valid"), start).agg(
        *(
            F.when(start.isNotNull(), count).alias(name)
            for name, count in counts.items()
        )
    )


def resolve_ranges(requests_df: DataFrame) -> DataFrame:
    """Return each silver request's ``range_kind`` (default, given or invalid) and start and end dates."""
    date_strings = [
        F.coalesce(F.trim(name), F.lit("")) for name in ("start_date", "end_date")
    ]
    start_date, end_date = map(parse_date, date_strings)
    is_default = (date_strings[0] == "") | (date_strings[1] == "")
    is_given = start_date.isNotNull() & end_date.isNotNull()
    monday = week_start(utc_day("requested_at"))
    range_kind = (
        F.when(is_default, "default").when(is_given, "given").otherwise("invalid")
    )
    return requests_df.where(F.col("job") == "silver").select(
        "run_id",
        range_kind.alias("range_kind"),
        F.when(is_default, F.date_sub(monday, 7))
        .when(is_given, start_date)
        .alias("range_start"),
        F.when(is_default, F.date_sub(monday, 1))
        .when(is_given, end_date)
        .alias("range_end"),
    )


def summarize_date_ranges(requests_df: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each silver request's date range and the number of rows and days it would write."""
    ranges_df = resolve_ranges(requests_df)
    bounds = ranges_df.agg(
        F.min(F.unix_date("range_start")), F.max(F.unix_date("range_end"))
    ).first()
    date_filter = F.col("date").between(
        *(F.date_from_unix_date(F.lit(bound)) for bound in bounds)
    )
    joined_df = join_points_in_range(
        ranges_df,
        bronze.where(is_electrical() & date_filter).groupBy("date").count(),
        range_bins=(
            F.year("range_start"),
            F.year(F.greatest("range_start", "range_end")),
        ),
        point_bin=F.year("date"),
        inside=F.col("date").between(F.col("range_start"), F.col("range_end")),
    )
    is_valid = F.col("range_kind") != "invalid"
    return (
        joined_df.groupBy(*ranges_df.columns)
        .agg(
            F.when(is_valid, F.coalesce(F.sum("count"), F.lit(0))).alias("row_count"),
            F.when(is_valid, F.count("date")).alias("day_count"),
        )
        .withColumn("writes", F.col("row_count") > 0)
    )
