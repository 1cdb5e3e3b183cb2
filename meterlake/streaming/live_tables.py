"""Summary tables that are updated incrementally as readings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlake.analytics.readings import extract_numeric_samples
from meterlake.functions.names import is_electrical, site_of
from meterlake.functions.times import HOUR, MINUTE, floor_time, time_bucket, utc_day
from meterlake.operators.latest import latest_per_key
from meterlake.operators.runs import merge_spans
from meterlake.schemas import DATE, DOUBLE, TIMESTAMP, LONG, TEXT, build_schema
from meterlake.sinks.merge import merge_partial_aggregates
from meterlake.sinks.partitions import replace_partitions
from meterlake.sources.tables import read_table

HOURLY_STATS_SCHEMA = build_schema(
    entity_id=TEXT,
    measurement=TEXT,
    hour_start=TIMESTAMP,
    row_count=LONG,
    min_value=DOUBLE,
    max_value=DOUBLE,
    mean_value=DOUBLE,
)
LATEST_STATE_SCHEMA = build_schema(
    entity_id=TEXT, last_at=TIMESTAMP, value=TEXT, measurement=TEXT, row_count=LONG
)
DAILY_SESSIONS_SCHEMA = build_schema(
    site=TEXT, started_at=TIMESTAMP, ended_at=TIMESTAMP, row_count=LONG, date=DATE
)

SESSION_GAP_SECONDS = 30 * MINUTE


def hourly_stats(bronze: DataFrame, target_path: str) -> DataStreamWriter:
    """Maintain count, min, max and mean per electrical entity, unit and UTC hour, partitioned by date."""

    def combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("date", "entity_id", "measurement", "hour_start").agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.sum("sum_value").alias("sum_value"),
            (F.sum("sum_value") / F.sum("row_count")).alias("mean_value"),
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_partial_aggregates(
            combine(batch_df), batch_id, target_path, "date", combine
        )

    per_row_partials = extract_numeric_samples(bronze.where(is_electrical())).select(
        utc_day("timestamp").alias("date"),
        "entity_id",
        "measurement",
        floor_time("timestamp", HOUR).alias("hour_start"),
        F.lit(1).alias("row_count"),
        *(
            F.col("value").alias(name)
            for name in ("min_value", "max_value", "sum_value")
        ),
    )
    return per_row_partials.writeStream.foreachBatch(merge_batch)


def latest_state(
    bronze: DataFrame, target_path: str, compact_every: int = 32
) -> DataStreamWriter:
    """Maintain the latest reading and the row count for each entity.

    Spark's state store holds one row per entity and emits the updated rows. Each micro-batch writes
    only those, round-robin, to one of ``compact_every`` slot partitions. Writing slot 0 compacts
    the whole table, so the other slots can be reused. Read it with :func:`read_latest_state`.
    """
    latest_reading = F.max(F.struct("timestamp", "value", "measurement"))
    state_df = (
        bronze.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(
            latest_reading["timestamp"].alias("last_at"),
            latest_reading["value"].alias("value"),
            latest_reading["measurement"].alias("measurement"),
            F.count("*").alias("row_count"),
        )
    )

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        slot = batch_id % compact_every
        if slot == 0:
            updates_df = _get_latest_states(
                read_table(
                    updates_df.sparkSession, target_path, LATEST_STATE_SCHEMA
                ).unionByName(updates_df)
            )
        replace_partitions(
            updates_df.withColumn("slot", F.lit(slot)),
            target_path,
            "slot",
            check_empty=False,
        )

    return state_df.writeStream.outputMode("update").foreachBatch(upsert)


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per entity from the table maintained by :func:`latest_state`."""
    return _get_latest_states(read_table(spark, path, LATEST_STATE_SCHEMA))


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return each entity's latest state, which is the one with the highest row count."""
    return latest_per_key(states, ["entity_id"], ["row_count"])


def online_sessions(
    bronze: DataFrame, target_path: str, max_pause_seconds: int = SESSION_GAP_SECONDS
) -> DataStreamWriter:
    """Sessionize each site's readings, merging sessions when late rows close the gap between them.

    Stored sessions are split at midnight, so a late row rewrites only its own date partition. Rows
    in the same ``max_pause_seconds`` time bucket always share a session, so each micro-batch is
    pre-aggregated to one span per bucket.
    """

    def combine(spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["site", "date"], max_pause_seconds)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket = time_bucket("timestamp", max_pause_seconds).alias("slot")
        spans = batch_df.groupBy(
            "site", utc_day("timestamp").alias("date"), bucket
        ).agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("row_count"),
        )
        merge_partial_aggregates(
            spans.drop("slot"), batch_id, target_path, "date", combine
        )

    readings = bronze.where(F.col("entity_id").isNotNull())
    site_events = readings.select(site_of("entity_id").alias("site"), "timestamp")
    return site_events.writeStream.foreachBatch(merge_batch)


def read_sessions(
    spark: SparkSession, path: str, max_pause_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Read the stored sessions, merging those that were split at midnight."""
    return merge_spans(
        read_table(spark, path, DAILY_SESSIONS_SCHEMA), ["site"], max_pause_seconds
    )
