"""Detect anomalous power readings against each entity's hour-of-day baseline."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.readings import POWER, one_per_instant, extract_samples
from meterlake.functions.times import utc_hour
from meterlake.operators.ranks import Ranker, lower_middle, apply_with_ranker

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826

# Added to the scaled MAD so that small fluctuations are not flagged when the history is constant.
_NOISE_FLOOR_WATTS = 1


def power_anomalies(
    bronze: DataFrame,
    history_end: datetime,
    threshold: float = 6.0,
    min_history: int = 10,
) -> DataFrame:
    """Return readings at or after ``history_end`` whose absolute robust z-score exceeds ``threshold``.

    The baseline is the exact median of the entity's historical readings for the same UTC hour of day.
    """
    keys = ["entity_id", "hour_of_day"]
    is_history = F.col("timestamp") < history_end
    deviation = F.abs(F.col("watts") - F.col("expected_watts"))

    def median_rank_if_enough_history(count: Column) -> Column:
        return F.when(count >= min_history, lower_middle(count))

    def score_readings(readings: DataFrame, ranker: Ranker) -> DataFrame:
        readings = readings.withColumn("past", F.when(is_history, F.col("watts")))
        readings = ranker(
            readings, keys, "past", expected_watts=median_rank_if_enough_history
        )
        readings = readings.withColumn("past", F.when(is_history, deviation))
        readings = ranker(readings, keys, "past", spread=lower_middle)
        score = deviation / (_MAD_TO_SIGMA * F.col("spread") + _NOISE_FLOOR_WATTS)
        output_cols = ("entity_id", "timestamp", "watts", "expected_watts")
        return readings.select(*output_cols, score.alias("score"))

    samples = extract_samples(bronze, POWER).select(
        utc_hour("timestamp").alias("hour_of_day"), "*"
    )
    readings = apply_with_ranker(samples, keys, one_per_instant, score_readings)
    return readings.where(~is_history & (F.round("score", 6) > threshold))
