"""Sensor health checks: reporting gaps, stuck values and plausible ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.readings import (
    CURRENT,
    POWER,
    VOLTAGE,
    extract_numeric_samples,
    one_per_instant,
)
from meterlake.functions.names import is_electrical
from meterlake.functions.times import HOUR, MICROS_PER_SECOND, micros_between
from meterlake.operators.clipping import clip_across_tasks, clip_in_task
from meterlake.operators.runs import collapse_runs
from meterlake.operators.skew import Transform, transform_by_group_size
from meterlake.operators.timeline import find_gaps

GAUGE_UNITS = (*POWER.units, *VOLTAGE.units, *CURRENT.units)
_SERIES_KEY = ["entity_id", "measurement"]


def reporting_gaps(bronze: DataFrame, min_seconds: int = 6 * HOUR) -> DataFrame:
    """Find gaps longer than ``min_seconds`` in each electrical entity's readings.

    An ongoing gap has a null ``gap_end`` and is measured up to the table's latest timestamp.
    """
    readings_df = bronze.where(F.col("entity_id").isNotNull() & is_electrical())
    max_timestamp = bronze.select(F.max("timestamp")).scalar()
    gap_micros = micros_between("paused_at", F.coalesce("resumed_at", max_timestamp))
    return (
        find_gaps(readings_df, ["entity_id"], "timestamp", min_seconds)
        .select(
            "entity_id",
            F.col("paused_at").alias("gap_start"),
            F.col("resumed_at").alias("gap_end"),
            (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        )
        .where(F.col("gap_seconds") > min_seconds)
    )


def stuck_sensors(bronze: DataFrame, min_readings: int = 8) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive gauge readings with the same non-zero value."""
    gauges_df = bronze.where(F.col("measurement").isin(*GAUGE_UNITS))
    readings_df = one_per_instant(extract_numeric_samples(gauges_df))
    labelled_df = readings_df.withColumn(
        "stuck_value", F.when(F.col("value") != 0, F.col("value"))
    )
    runs_df = collapse_runs(
        labelled_df, _SERIES_KEY, "timestamp", "stuck_value", min_rows=min_readings
    )
    reading_count = F.col("row_count").alias("reading_count")
    return runs_df.select(
        *_SERIES_KEY, "started_at", "ended_at", "stuck_value", reading_count
    )


def plausible_ranges(
    bronze: DataFrame, num_stddevs: float = 4.0, slack: float = 1e-6
) -> DataFrame:
    """Return each sensor's range and mean after removing outliers by sigma clipping."""

    def make_clip_transform(clip_fn: Callable[..., DataFrame]) -> Transform:
        return lambda df: clip_fn(
            one_per_instant(df), _SERIES_KEY, "value", num_stddevs, slack
        )

    return transform_by_group_size(
        extract_numeric_samples(bronze),
        _SERIES_KEY,
        light=make_clip_transform(clip_in_task),
        heavy=make_clip_transform(clip_across_tasks),
        split_by="timestamp",
    )
