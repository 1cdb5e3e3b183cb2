"""Cluster power entities by normalized daily load shape, independent of magnitude."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.analytics.readings import POWER, extract_readings
from meterlake.functions.times import HOUR, time_bucket
from meterlake.operators.kmeans import k_means

BLOCKS_PER_DAY = 8
NUM_CLUSTERS = 4


def daily_load_shapes(bronze: DataFrame) -> DataFrame:
    """Compute each entity's mean absolute power per three-hour UTC block, normalized to sum to 1."""
    block = F.pmod(
        time_bucket("timestamp", 24 // BLOCKS_PER_DAY * HOUR), F.lit(BLOCKS_PER_DAY)
    )
    block_means = [
        F.avg(F.when(F.col("block") == index, F.abs("watts")))
        for index in range(BLOCKS_PER_DAY)
    ]
    return (
        extract_readings(bronze, POWER)
        .withColumn("block", block)
        .groupBy("entity_id")
        .agg(F.array(*block_means).alias("levels"), sum(block_means).alias("total"))
        .where(F.col("total") > 0)
        .select(
            "entity_id",
            F.transform("levels", lambda mean: mean / F.col("total")).alias("shape"),
        )
    )


def cluster_shapes(bronze: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Group load shapes into four k-means clusters, initialized by night, morning, afternoon or evening peak."""

    def argmax(values: Column) -> Column:
        return (F.array_position(values, F.array_max(values)) - 1).cast("int")

    shape = F.col("shape")
    six_hour_shares = F.array(
        *(shape[2 * index] + shape[2 * index + 1] for index in range(NUM_CLUSTERS))
    )
    initial_assignments = [argmax(six_hour_shares), F.shiftright(argmax(shape), 1)]
    clustered = k_means(
        daily_load_shapes(bronze),
        "shape",
        BLOCKS_PER_DAY,
        initial_assignments,
        NUM_CLUSTERS,
        tolerance,
    )
    return clustered.select(
        "entity_id", F.array_max(shape).alias("peak_share"), "cluster", "distance"
    )
