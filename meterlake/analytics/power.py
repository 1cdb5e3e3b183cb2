"""Energy, demand, load profiles and appliance run times from irregularly sampled power readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics.readings import (
    POWER,
    one_per_instant,
    extract_readings,
    extract_samples,
)
from meterlake.functions.names import site_of
from meterlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    floor_time,
    iso_weekday,
    micros_between,
    time_bucket_start,
    time_bucket,
    utc_day,
    utc_hour,
)
from meterlake.operators.ranks import (
    Ranker,
    lower_middle,
    upper_middle,
    apply_with_ranker,
)
from meterlake.operators.runs import collapse_runs
from meterlake.operators.timeline import summarize_steps, with_previous

JOULES_PER_KWH = 1000 * HOUR

# 15-minute intervals within this tolerance of the daily peak are treated as tied for the peak.
_PEAK_TOLERANCE_WATTS = 1e-6


def daily_energy(bronze: DataFrame, max_hold_seconds: int = 2 * HOUR) -> DataFrame:
    """Integrate power into kWh and a time-weighted mean per entity and UTC day.

    Each reading is held until the next one, for up to ``max_hold_seconds`` (at most one day).
    """
    if not 0 < max_hold_seconds <= DAY:
        raise ValueError("A reading must hold for some time and at most for a day")
    start = F.col("previous_at")
    watts = F.col("previous_value")

    def get_hold_micros(end_col: str) -> Column:
        hold_micros = F.least(
            micros_between(start, end_col), F.lit(max_hold_seconds * MICROS_PER_SECOND)
        )
        return F.when(start.isNotNull(), hold_micros)

    def build_segment(day: Column, micros: Column, microjoules: Column) -> Column:
        return F.struct(
            day.alias("day"), micros.alias("micros"), microjoules.alias("microjoules")
        )

    slices = summarize_steps(
        extract_readings(bronze, POWER),
        ["entity_id"],
        ["timestamp"],
        "watts",
        micros=F.sum(get_hold_micros("timestamp")),
        microjoules=F.sum(watts * get_hold_micros("timestamp")),
    )
    # Only the interval before a slice's first reading can cross midnight.
    boundary_micros = get_hold_micros("first_at")
    micros_to_midnight = DAY * MICROS_PER_SECOND - F.pmod(
        F.unix_micros(start), F.lit(DAY * MICROS_PER_SECOND)
    )
    same_day_micros = F.least(boundary_micros, micros_to_midnight)
    segments = F.array(
        build_segment(utc_day(start), same_day_micros, watts * same_day_micros),
        build_segment(
            F.date_add(utc_day(start), 1),
            boundary_micros - same_day_micros,
            watts * (boundary_micros - same_day_micros),
        ),
        build_segment(utc_day("first_at"), F.col("micros"), F.col("microjoules")),
    )
    return (
        slices.select("entity_id", F.inline(segments))
        .where(F.col("micros") > 0)
        .groupBy("entity_id", "day")
        .agg(
            (F.sum("micros") / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum("microjoules") / (MICROS_PER_SECOND * JOULES_PER_KWH)).alias("kwh"),
            (F.sum("microjoules") / F.sum("micros")).alias("mean_watts"),
        )
    )


def hourly_power(bronze: DataFrame) -> DataFrame:
    """Compute the reading count, mean and last value per entity and ``hour`` (hours since the epoch)."""
    return (
        extract_readings(bronze, POWER)
        .groupBy("entity_id", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("reading_count"),
            F.avg("watts").alias("mean_watts"),
            F.max_by("watts", "timestamp").alias("last_watts"),
        )
    )


def hourly_grid(bronze: DataFrame, max_fill_hours: int = 6) -> DataFrame:
    """Resample each entity's history hourly, forward-filling the last reading for up to ``max_fill_hours``."""
    next_hour = F.lead("hour").over(Window.partitionBy("entity_id").orderBy("hour"))
    age = F.col("age")
    return (
        hourly_power(bronze)
        .withColumn("empty_hours", F.coalesce(next_hour - F.col("hour") - 1, F.lit(0)))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "empty_hours")))
        .select(
            "entity_id",
            time_bucket_start(F.col("hour") + age, HOUR).alias("hour_start"),
            F.when(age == 0, F.col("reading_count"))
            .otherwise(0)
            .alias("reading_count"),
            F.when(age == 0, F.col("mean_watts")).alias("mean_watts"),
            F.when(age <= max_fill_hours, F.col("last_watts")).alias("last_watts"),
        )
    )


def peak_demand(bronze: DataFrame) -> DataFrame:
    """Compute the maximum, minimum and mean 15-minute demand per site and UTC day."""
    demand = F.col("demand")
    quarter_hour = F.col("quarter")
    daily_peak = F.max(demand).over(Window.partitionBy("site", "day"))
    return (
        extract_readings(bronze, POWER)
        .groupBy("entity_id", floor_time("timestamp", 15 * MINUTE).alias("quarter"))
        .agg(F.avg("watts").alias("watts"))
        .groupBy(site_of("entity_id").alias("site"), quarter_hour)
        .agg(F.sum("watts").alias("demand"))
        .withColumn("day", utc_day(quarter_hour))
        .withColumn("at_peak", daily_peak - demand <= _PEAK_TOLERANCE_WATTS)
        .groupBy("site", "day")
        .agg(
            F.count("*").alias("quarter_count"),
            F.max(demand).alias("peak_watts"),
            F.min(F.when(F.col("at_peak"), quarter_hour)).alias("peak_start"),
            F.min(demand).alias("base_watts"),
            F.avg(demand).alias("mean_watts"),
        )
    )


def hourly_energy(bronze: DataFrame, max_hold_seconds: int = 2 * HOUR) -> DataFrame:
    """Compute ``kwh`` as in :func:`daily_energy`, per entity and ``hour`` (hours since the epoch)."""
    intervals = with_previous(
        extract_readings(bronze, POWER),
        ["entity_id"],
        ["timestamp"],
        ["timestamp", "watts"],
    )
    start = F.unix_micros("previous.timestamp")
    hour_micros = HOUR * MICROS_PER_SECOND
    end = F.least(
        F.unix_micros("timestamp"), start + max_hold_seconds * MICROS_PER_SECOND
    )
    hour_start = F.col("hour") * hour_micros
    overlap_micros = F.least(end, hour_start + hour_micros) - F.greatest(
        start, hour_start
    )
    return (
        intervals.withColumn(
            "hour",
            F.explode(
                F.sequence(*(floor_div(ts, hour_micros) for ts in (start, end - 1)))
            ),
        )
        .groupBy("entity_id", "hour")
        .agg(
            (
                F.sum(F.col("previous.watts") * overlap_micros)
                / (MICROS_PER_SECOND * JOULES_PER_KWH)
            ).alias("kwh")
        )
    )


def solar_self_use(bronze: DataFrame) -> DataFrame:
    """Compute each site's daily self-consumption of generated energy, netted hourly.

    An entity's negative hourly energy counts as generation. Days on which a site generated
    nothing are omitted.
    """
    kwh = F.col("kwh")
    generated = F.col("generated_kwh")
    consumed = F.col("consumed_kwh")
    return (
        hourly_energy(bronze)
        .groupBy(site_of("entity_id").alias("site"), "hour")
        .agg(
            F.sum(F.greatest(-kwh, F.lit(0.0))).alias("generated_kwh"),
            F.sum(F.greatest(kwh, F.lit(0.0))).alias("consumed_kwh"),
        )
        .groupBy("site", utc_day(time_bucket_start(F.col("hour"), HOUR)).alias("day"))
        .agg(
            F.sum(generated).alias("generated_kwh"),
            F.sum(consumed).alias("consumed_kwh"),
            F.sum(F.least(generated, consumed)).alias("self_used_kwh"),
        )
        .where(generated > 0)
        .withColumn("self_use_share", F.col("self_used_kwh") / generated)
    )


def weekly_profile(bronze: DataFrame) -> DataFrame:
    """Compute mean and exact median power per entity, weekday and hour, plus standby power.

    Standby power is the 10th percentile of all of the entity's readings.
    """
    group_keys = ["entity_id", "weekday", "hour_of_day"]
    time_columns = {
        "weekday": iso_weekday(utc_day("timestamp")),
        "hour_of_day": utc_hour("timestamp"),
    }

    def build_profile(readings: DataFrame, ranker: Ranker) -> DataFrame:
        readings = readings.withColumns(time_columns).drop("timestamp")
        readings = ranker(
            readings, ["entity_id"], "watts", standby=lambda count: F.ceil(count / 10)
        )
        readings = ranker(
            readings, group_keys, "watts", lower=lower_middle, upper=upper_middle
        )
        return readings.groupBy(*group_keys).agg(
            F.count("*").alias("reading_count"),
            F.avg("watts").alias("mean_watts"),
            F.max((F.col("lower") + F.col("upper")) / 2).alias("median_watts"),
            F.max("standby").alias("standby_watts"),
        )

    return apply_with_ranker(
        extract_samples(bronze, POWER), ["entity_id"], one_per_instant, build_profile
    )


def appliance_runs(
    bronze: DataFrame,
    on_threshold_watts: float = 50.0,
    max_pause_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Find the periods in which an entity continuously drew at least ``on_threshold_watts``."""
    readings = extract_readings(bronze, POWER).withColumn(
        "on", F.when(F.col("watts") >= on_threshold_watts, True)
    )
    runs = collapse_runs(
        readings,
        ["entity_id"],
        "timestamp",
        "on",
        value="watts",
        max_pause_seconds=max_pause_seconds,
    )
    return runs.select(
        "entity_id",
        "started_at",
        "ended_at",
        F.col("row_count").alias("reading_count"),
        F.col("max_value").alias("peak_watts"),
        (F.col("sum_value") / F.col("row_count")).alias("mean_watts"),
    )
