"""Energy usage and cost by meter, site and location, derived from cumulative counters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics.power import daily_energy
from meterlake.analytics.prices import fill_calendar
from meterlake.analytics.readings import ENERGY, extract_readings
from meterlake.functions.names import device_of, site_of
from meterlake.functions.numbers import to_number
from meterlake.functions.times import (
    DAY,
    HOUR,
    is_weekend,
    utc_day,
    utc_hour,
    week_start,
)
from meterlake.operators.lookup import attach
from meterlake.operators.timeline import summarize_steps


@dataclass(frozen=True)
class TimeOfUseTariff:
    """Price per kWh for each tariff band, and the weekday UTC hours each band covers.

    Weekends are off-peak all day.
    """

    peak_price: float = 0.30
    standard_price: float = 0.15
    off_peak_price: float = 0.08
    peak_hours: range = range(17, 21)
    off_peak_hours: range = range(0, 7)


def _counter_delta(counter: Column, previous: Column) -> Column:
    """Return the counter increase, the counter value after a reset, or 0 for the first reading."""
    return F.when(counter < previous, counter).otherwise(
        F.coalesce(counter - previous, F.lit(0.0))
    )


def _usage_by_time_slice(bronze: DataFrame, bucket_seconds: int) -> DataFrame:
    """Aggregate ``kwh`` and ``resets`` per entity and time slice, within buckets of ``bucket_seconds``."""
    counter = F.col(ENERGY.column)
    first = F.col("first_value")
    previous = F.col("previous_value")
    slices = summarize_steps(
        extract_readings(bronze, ENERGY),
        ["entity_id"],
        ["timestamp"],
        ENERGY.column,
        bucket_seconds,
        kwh=F.sum(_counter_delta(counter, previous)),
        resets=F.count_if(counter < previous),
    )
    boundary_reset = F.when(first < previous, 1).otherwise(0)
    return slices.withColumns(
        {
            "kwh": F.col("kwh") + _counter_delta(first, previous),
            "resets": F.col("resets") + boundary_reset,
        }
    )


def daily_use(bronze: DataFrame) -> DataFrame:
    """Aggregate kWh per entity and UTC day, attributing each delta to the day of the later reading."""
    return (
        _usage_by_time_slice(bronze, DAY)
        .groupBy("entity_id", utc_day("first_at").alias("day"))
        .agg(
            F.sum("kwh").alias("kwh"),
            F.sum("row_count").alias("reading_count"),
            F.sum("resets").alias("reset_count"),
            F.max_by("last_value", "last_at").alias("closing_kwh"),
        )
    )


def top_consumers(bronze: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` meters by usage per site and week, with their share of the site total."""
    site_week_keys = ["site", "week_start"]
    weekly_usage = (
        daily_use(bronze)
        .groupBy("entity_id", week_start("day").alias("week_start"))
        .agg(F.round(F.sum("kwh"), 6).alias("kwh"))
        .withColumn("site", site_of("entity_id"))
    )
    site_totals = weekly_usage.groupBy(*site_week_keys).agg(
        F.round(F.sum("kwh"), 6).alias("site_kwh")
    )
    rank_window = Window.partitionBy(*site_week_keys).orderBy(
        F.desc("kwh"), "entity_id"
    )
    share = F.try_divide("kwh", "site_kwh").alias("share")
    return (
        weekly_usage.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(site_totals, site_week_keys)
        .select(*site_week_keys, "place", "entity_id", "kwh", share)
    )


def latest_positions(bronze: DataFrame) -> DataFrame:
    """Return the latest valid coordinates for each entity.

    Meters repeat their position on every row, so the strings are deduplicated before parsing.
    """
    distinct_positions = (
        bronze.dropna(subset=["entity_id", "latitude", "longitude"])
        .groupBy("entity_id", "latitude", "longitude")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    latitude = to_number(F.col("latitude"))
    longitude = to_number(F.col("longitude"))
    is_valid_position = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    position = F.struct(
        "timestamp", latitude.alias("latitude"), longitude.alias("longitude")
    )
    return (
        distinct_positions.groupBy("entity_id")
        .agg(F.max(F.when(is_valid_position, position)).alias("latest"))
        .select("entity_id", "latest.latitude", "latest.longitude")
    )


def use_by_map_cell(bronze: DataFrame) -> DataFrame:
    """Aggregate daily kWh per one-degree grid cell. Meters without a position go in the null cell."""
    lat_cell = F.floor("latitude").cast("int").alias("lat_cell")
    lon_cell = F.floor("longitude").cast("int").alias("lon_cell")
    return (
        daily_use(bronze)
        .join(latest_positions(bronze), "entity_id", "left")
        .groupBy(lat_cell, lon_cell, "day")
        .agg(F.sum("kwh").alias("kwh"), F.count("*").alias("entity_count"))
    )


def cost_in_coin(
    bronze: DataFrame, closes: DataFrame, tariff: float = 0.15
) -> DataFrame:
    """Compute each site's daily kWh and ``cost`` in coins, using the latest ``close`` as of that day.

    ``closes`` must hold a single trading pair. ``tariff`` is the price per kWh in that pair's currency.
    """
    last_day = bronze.select(utc_day(F.max("timestamp"))).scalar()
    rates = fill_calendar(closes, until=last_day).select(
        F.col("fecha").alias("day"), "close"
    )
    site = site_of("entity_id").alias("site")
    site_usage = daily_use(bronze).groupBy(site, "day").agg(F.sum("kwh").alias("kwh"))
    cost = (F.col("kwh") * tariff / F.col("close")).alias("cost")
    return attach(site_usage, rates, ["day"], "left").select(
        "site", "day", "kwh", "close", cost
    )


def time_of_use_cost(
    bronze: DataFrame, tariff: TimeOfUseTariff = TimeOfUseTariff()
) -> DataFrame:
    """Compute weekly kWh and cost per site and tariff band, pricing each delta at the later reading's hour."""
    day = utc_day("first_at")
    hour = utc_hour("first_at")
    band = F.col("band")
    slice_band = (
        F.when(is_weekend(day) | hour.isin(*tariff.off_peak_hours), "off_peak")
        .when(hour.isin(*tariff.peak_hours), "peak")
        .otherwise("standard")
    )
    price = (
        F.when(band == "off_peak", tariff.off_peak_price)
        .when(band == "peak", tariff.peak_price)
        .otherwise(tariff.standard_price)
    )
    return (
        _usage_by_time_slice(bronze, HOUR)
        .groupBy(
            site_of("entity_id").alias("site"),
            week_start(day).alias("week_start"),
            slice_band.alias("band"),
        )
        .agg(F.sum("kwh").alias("kwh"))
        .withColumn("cost", F.col("kwh") * price)
    )


def cross_check_meters(bronze: DataFrame) -> DataFrame:
    """Reconcile each device's daily counter usage with its integrated power readings.

    A ``ratio`` far from 1 on a day with high coverage indicates a wrong unit or a faulty sensor.
    Integrated power is taken as an absolute value because generators report negative power while
    their counters still increase. If either sensor has no data for a day, its columns are null.
    """
    device = device_of(F.col("entity_id")).alias("device")
    counter_usage = (
        daily_use(bronze).groupBy(device, "day").agg(F.sum("kwh").alias("counter_kwh"))
    )
    integrated_usage = (
        daily_energy(bronze)
        .groupBy(device, "day")
        .agg(
            F.sum(F.abs("kwh")).alias("power_kwh"),
            (F.avg("covered_seconds") / DAY).alias("covered_share"),
        )
    )
    sensor_day_counts = (
        F.count(name).over(Window.partitionBy("device"))
        for name in ("counter_kwh", "power_kwh")
    )
    return (
        counter_usage.join(integrated_usage, ["device", "day"], "full")
        .withColumn("has_both", F.least(*sensor_day_counts) > 0)
        .where("has_both")
        .drop("has_both")
        .withColumn("ratio", F.try_divide("counter_kwh", "power_kwh"))
    )
