"""Entity dimension: catalog, display name history and entity resolution across ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.names import site_of
from meterlake.functions.times import utc_day
from meterlake.operators.components import connected_components
from meterlake.operators.lookup import attach
from meterlake.operators.runs import collapse_runs
from meterlake.operators.timeline import with_position
from meterlake.workspace import materialize

ATTRIBUTES = ("device_class_str", "domain", "measurement", "friendly_name_str")


def catalog(bronze: DataFrame) -> DataFrame:
    """Return each entity's reporting period and the latest non-null value of each attribute.

    Attributes rarely change, so a hash aggregation on them reduces the table to about one row
    per entity and day before any strings are compared.
    """

    def latest_non_null(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("last_at", name)))[
            name
        ].alias(name)

    return (
        bronze.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id", "date", *ATTRIBUTES)
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.count("*").alias("row_count"),
        )
        .groupBy("entity_id")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.size(F.collect_set("date")).cast("bigint").alias("day_count"),
            *map(latest_non_null, ATTRIBUTES),
        )
    )


def _filter_change_candidates(bronze: DataFrame, attribute: str) -> DataFrame:
    """Return the rows where an entity's attribute may have changed.

    On a day with one distinct value, only the first row can be a change. Nearly all days fit this
    case and are pre-aggregated before the shuffle; only the remaining days are re-read in full.
    """
    entity_day_keys = ["entity_id", "day"]
    non_null_rows = bronze.where(
        F.col("entity_id").isNotNull() & F.col(attribute).isNotNull()
    )
    rows = non_null_rows.select(
        "entity_id", utc_day("timestamp").alias("day"), attribute, "timestamp"
    )
    first_seen = materialize(
        rows.groupBy(*entity_day_keys, attribute).agg(
            F.min("timestamp").alias("timestamp")
        )
    )
    multi_value_days = (
        first_seen.groupBy(*entity_day_keys).count().where(F.col("count") > 1)
    )
    return first_seen.unionByName(
        attach(
            rows,
            multi_value_days.select(*entity_day_keys),
            entity_day_keys,
            "left_semi",
        )
    )


def name_history(bronze: DataFrame) -> DataFrame:
    """Build a versioned SCD Type 2 history of each entity's display name, with no gaps or overlaps."""
    name_col = "friendly_name_str"
    names = (
        _filter_change_candidates(bronze, name_col)
        .groupBy("entity_id", "timestamp")
        .agg(F.max(name_col).alias(name_col))
    )
    runs = collapse_runs(names, ["entity_id"], "timestamp", name_col)
    versions = materialize(runs.select("entity_id", name_col, "started_at"))
    return with_position(versions, ["entity_id"], "started_at").select(
        "entity_id",
        F.col("position").cast("int").alias("version"),
        name_col,
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
    )


def lineage(bronze: DataFrame) -> DataFrame:
    """Group each site's entity ids into families: connected components linked by shared display names.

    ``family_id`` is the lowest id in the family, and ``current_id`` is the id that reported most recently.
    """
    names = materialize(
        bronze.where(F.col("entity_id").isNotNull())
        .groupBy(
            F.col("entity_id").alias("node"),
            F.nullif("friendly_name_str", F.lit("")).alias("label"),
        )
        .agg(F.max("timestamp").alias("last_at"))
    )
    members = materialize(
        connected_components(
            names.select(site_of("node").alias("scope"), "node", "label")
        )
    )
    recency_sort_key = F.struct(-F.unix_micros("last_at"), "node")
    families = (
        names.groupBy("node")
        .agg(F.max("last_at").alias("last_at"))
        .join(members, "node")
        .groupBy("component")
        .agg(
            F.count("*").alias("family_size"),
            F.min(recency_sort_key)["node"].alias("current_id"),
        )
    )
    return attach(members, families, ["component"]).select(
        F.col("node").alias("entity_id"),
        F.col("component").alias("family_id"),
        "family_size",
        "current_id",
    )
