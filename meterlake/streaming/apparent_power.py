"""Streaming join of each device's voltage and current readings to compute apparent power."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.analytics.readings import CURRENT, VOLTAGE, is_valid_sample
from meterlake.functions.names import device_of
from meterlake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_day,
)
from meterlake.periods import in_hours
from meterlake.schemas import DATE, DOUBLE, TIMESTAMP, LONG, TEXT, build_schema
from meterlake.sinks.partitions import BATCH_ID, in_time_order, replace_batch
from meterlake.sources.tables import read_partitions

APPARENT_POWER_SCHEMA = build_schema(
    device=TEXT, voltage_at=TIMESTAMP, current_at=TIMESTAMP, volt_amps=DOUBLE
)

# One voltage or current sample, stored so that it can be joined with samples that arrive later.
JOIN_INPUT_SCHEMA = build_schema(
    device=TEXT,
    timestamp=TIMESTAMP,
    volts=DOUBLE,
    amps=DOUBLE,
    date=DATE,
    batch_id=LONG,
)

MAX_SECONDS_APART = 1


def _get_match_window_bounds(timestamp_col: str) -> list[Column]:
    """Return the earliest and latest timestamps that a matching sample can have."""
    offsets = (
        -MAX_SECONDS_APART * MICROS_PER_SECOND,
        MAX_SECONDS_APART * MICROS_PER_SECOND,
    )
    return [
        F.timestamp_micros(F.unix_micros(timestamp_col) + offset) for offset in offsets
    ]


def join_voltage_and_current(
    voltage_samples: DataFrame, current_samples: DataFrame
) -> DataFrame:
    """Join each device's voltage and current samples that are within ``MAX_SECONDS_APART``.

    A voltage's match window overlaps exactly two time buckets of the same width. This allows an
    equi-join on device and bucket, which also avoids skew from high-volume devices.
    """
    bucket_seconds = 2 * MAX_SECONDS_APART
    buckets = F.array(
        *(
            time_bucket(bound, bucket_seconds)
            for bound in _get_match_window_bounds("timestamp")
        )
    )
    voltages = voltage_samples.where(F.col("volts").isNotNull()).select(
        "device",
        F.col("timestamp").alias("voltage_at"),
        "volts",
        F.explode(buckets).alias("slot"),
    )
    currents = current_samples.where(F.col("amps").isNotNull()).select(
        "device",
        F.col("timestamp").alias("current_at"),
        "amps",
        time_bucket("timestamp", bucket_seconds).alias("slot"),
    )
    volt_amps = (F.col("volts") * F.col("amps")).alias("volt_amps")
    return (
        voltages.join(currents, ["device", "slot"])
        .where(
            F.abs(micros_between("voltage_at", "current_at"))
            <= MAX_SECONDS_APART * MICROS_PER_SECOND
        )
        .select("device", "voltage_at", "current_at", volt_amps)
    )


def apparent_power(
    bronze: DataFrame, target_path: str, join_state_path: str
) -> DataStreamWriter:
    """Write each matched pair once, in the micro-batch where its second sample arrives.

    Each micro-batch reads stored samples only for the hours that overlap its match windows.
    """

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        read_join_state = partial(
            read_partitions,
            batch_df.sparkSession,
            join_state_path,
            JOIN_INPUT_SCHEMA,
            "date",
        )
        batch_dates = replace_batch(
            batch_df, join_state_path, "date", batch_id, arrange=in_time_order
        ).partitions
        if not batch_dates:
            return
        new_samples = read_join_state(batch_dates).where(F.col(BATCH_ID) == batch_id)
        bounds_df = new_samples.select(
            F.explode(F.array(*_get_match_window_bounds("timestamp"))).alias("at")
        )
        window_dates, window_hours = bounds_df.agg(
            *map(F.collect_set, (utc_day("at"), time_bucket("at", HOUR)))
        ).first()
        candidates = read_join_state(window_dates).where(
            in_hours("timestamp", window_hours)
        )
        prior_samples = candidates.where(F.col(BATCH_ID) < batch_id)
        pairs = join_voltage_and_current(new_samples, candidates).unionByName(
            join_voltage_and_current(prior_samples, new_samples)
        )
        replace_batch(
            pairs.withColumn("date", utc_day("voltage_at")),
            target_path,
            "date",
            batch_id,
        )

    samples = bronze.where(
        (VOLTAGE.matches() | CURRENT.matches()) & is_valid_sample()
    ).select(
        device_of(F.col("entity_id")).alias("device"),
        "timestamp",
        VOLTAGE.in_base_unit().alias("volts"),
        CURRENT.in_base_unit().alias("amps"),
        utc_day("timestamp").alias("date"),
    )
    return samples.writeStream.foreachBatch(join_batch)
