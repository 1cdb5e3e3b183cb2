"""Forecast hourly power from each entity's historical load profile.

The forecast is the median of the same hour on earlier days of the same type (weekday or weekend).
The median minimizes absolute error and is robust to spikes. With too few observations, the forecast
falls back to the same hour across all days, and then to the median of the entity's hourly medians.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.power import hourly_power
from meterlake.functions.times import (
    HOUR,
    is_weekend,
    time_bucket_start,
    time_bucket,
    utc_day,
    utc_hour,
)

_MIN_DAYS_PER_DAY_TYPE = 3


def _profile_keys() -> dict[str, Column]:
    start = time_bucket_start(F.col("hour"), HOUR)
    return {"hour_of_day": utc_hour(start), "weekend": is_weekend(utc_day(start))}


def _median(values: Column) -> Column:
    """Return the median of a non-empty array."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def fit_load_profiles(history: DataFrame, min_hours: int = 48) -> DataFrame:
    """Return one row per entity with enough history, containing its mean power and hour-of-day medians.

    The collected arrays hold one value per day, so their size is bounded by the number of days of history.
    """
    watts = F.col("mean_watts")
    weekend = F.col("weekend")

    def day_type_median(day_type: str) -> Column:
        has_enough_days = F.size(day_type) >= _MIN_DAYS_PER_DAY_TYPE
        return (
            F.when(has_enough_days, _median(F.col(day_type)))
            .otherwise(F.col("any_day"))
            .alias(day_type)
        )

    medians = F.struct(day_type_median("working_days"), day_type_median("weekends"))
    return (
        hourly_power(history)
        .withColumns(_profile_keys())
        .repartition("entity_id")
        .groupBy("entity_id", "hour_of_day")
        .agg(
            F.count("*").alias("hours"),
            F.sum(watts).alias("watt_hours"),
            F.collect_list(F.when(~weekend, watts)).alias("working_days"),
            F.collect_list(F.when(weekend, watts)).alias("weekends"),
        )
        .withColumn("any_day", _median(F.concat("working_days", "weekends")))
        .groupBy("entity_id")
        .agg(
            F.sum("hours").alias("hours"),
            (F.sum("watt_hours") / F.sum("hours")).alias("baseline_watts"),
            F.map_from_entries(F.collect_list(F.struct("hour_of_day", medians))).alias(
                "usual"
            ),
            _median(F.collect_list("any_day")).alias("any_hour"),
        )
        .where(F.col("hours") >= min_hours)
    )


def predict(profiles: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Forecast each entity's power for ``hours`` hours, beginning with the hour containing ``start``."""
    first_hour = time_bucket(F.lit(start), HOUR)
    medians = F.try_element_at("usual", "hour_of_day")
    day_type_median = F.when(F.col("weekend"), medians["weekends"]).otherwise(
        medians["working_days"]
    )
    prediction = F.coalesce(day_type_median, "any_hour").alias("predicted_watts")
    return (
        profiles.withColumn(
            "hour", F.explode(F.sequence(first_hour, first_hour + hours - 1))
        )
        .withColumns(_profile_keys())
        .select("entity_id", "hour", "baseline_watts", prediction)
    )


def backtest(bronze: DataFrame, start: datetime, hours: int = 168) -> DataFrame:
    """Train on rows before ``start`` and join the forecast to the actual hourly power."""
    timestamp = F.col("timestamp")
    test_df = bronze.where(
        (timestamp >= start) & (timestamp < start + timedelta(hours=hours))
    )
    return (
        predict(fit_load_profiles(bronze.where(timestamp < start)), start, hours)
        .join(hourly_power(test_df), ["entity_id", "hour"], "left")
        .select(
            "entity_id",
            time_bucket_start(F.col("hour"), HOUR).alias("hour_start"),
            F.col("mean_watts").alias("actual_watts"),
            "baseline_watts",
            "predicted_watts",
        )
    )
