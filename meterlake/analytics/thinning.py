"""Downsample power readings for long-term storage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.analytics.readings import POWER, one_per_instant, extract_samples
from meterlake.functions.times import HOUR, utc_day
from meterlake.operators.deadband import Deadband, thin, thin_in_pieces
from meterlake.operators.skew import Transform, transform_by_group_size

POWER_DEADBAND = Deadband(width=10.0, max_hold_seconds=4 * HOUR)


def thin_power(bronze: DataFrame, band: Deadband = POWER_DEADBAND) -> DataFrame:
    """Downsample power readings with a deadband filter, counting the readings each output row represents.

    The filter resets every UTC day, so days can be downsampled and overwritten independently.
    """
    group_keys = ["entity_id", "day"]

    def make_transform(downsample_fn: Callable[..., DataFrame]) -> Transform:
        return lambda samples: downsample_fn(
            one_per_instant(samples), group_keys, "timestamp", "watts", band
        )

    samples = extract_samples(bronze, POWER).select(
        utc_day("timestamp").alias("day"), "*"
    )
    downsampled = transform_by_group_size(
        samples,
        group_keys,
        light=make_transform(thin),
        heavy=make_transform(thin_in_pieces),
    )
    return downsampled.drop("day")
