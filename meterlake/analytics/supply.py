"""Power quality: voltage sags and swells, and power factor per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.readings import (
    CURRENT,
    POWER,
    VOLTAGE,
    is_valid_sample,
    one_per_instant,
    extract_samples,
)
from meterlake.functions.names import device_of
from meterlake.functions.times import MINUTE
from meterlake.operators.ranks import Ranker, lower_middle, apply_with_ranker
from meterlake.operators.runs import collapse_runs
from meterlake.operators.timeline import forward_fill


def voltage_excursions(
    bronze: DataFrame, sag: float = 0.9, swell: float = 1.1
) -> DataFrame:
    """Find periods when voltage is below ``sag`` or above ``swell`` times the sensor's median."""
    volts = F.col("volts")
    median_volts = F.col("usual_volts")
    excursion_kind = F.when(volts < sag * median_volts, "sag").when(
        volts > swell * median_volts, "swell"
    )

    def find_excursions(readings: DataFrame, ranker: Ranker) -> DataFrame:
        ranked = ranker(readings, ["entity_id"], "volts", usual_volts=lower_middle)
        labelled = ranked.withColumn("kind", excursion_kind)
        sensor_keys = ["entity_id", "usual_volts"]
        return collapse_runs(labelled, sensor_keys, "timestamp", "kind", value="volts")

    extreme_volts = F.when(F.col("kind") == "sag", F.col("min_value")).otherwise(
        F.col("max_value")
    )
    return apply_with_ranker(
        extract_samples(bronze, VOLTAGE),
        ["entity_id"],
        one_per_instant,
        find_excursions,
    ).select(
        "entity_id",
        "started_at",
        "ended_at",
        "kind",
        F.col("row_count").alias("reading_count"),
        extreme_volts.alias("extreme_volts"),
        median_volts,
    )


def power_factor(bronze: DataFrame, max_age_seconds: int = 10 * MINUTE) -> DataFrame:
    """Align each power reading with the device's latest voltage and current, and compute the power factor."""
    quantities = (POWER, VOLTAGE, CURRENT)
    pivoted = (
        bronze.where(
            (POWER.matches() | VOLTAGE.matches() | CURRENT.matches())
            & is_valid_sample()
        )
        .groupBy(device_of(F.col("entity_id")).alias("device"), "timestamp")
        .agg(
            *(
                F.max(F.when(q.matches(), q.in_base_unit())).alias(q.column)
                for q in quantities
            )
        )
    )
    aligned = forward_fill(
        pivoted, ["device"], "timestamp", ["volts", "amps"], max_age_seconds
    )
    volts, amps = F.col("volts"), F.col("amps")
    factor = F.when(
        (volts > 0) & (amps > 0), F.try_divide(F.abs("watts"), volts * amps)
    )
    return aligned.where(F.col("watts").isNotNull()).withColumn("power_factor", factor)
