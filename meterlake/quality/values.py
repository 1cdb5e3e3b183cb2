"""Value validation and row count reconciliation between bronze and silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.names import is_electrical, tidy_class
from meterlake.functions.numbers import finite_or_null, is_finite_number, number_problem
from meterlake.sinks.partitions import replace_partitions
from meterlake.sinks.quarantine import raise_if_rejected
from meterlake.workspace import materialize


def find_invalid_values(bronze: DataFrame) -> DataFrame:
    """Return the electrical rows whose value is not a finite number, with a ``reason`` column."""
    value = F.col("value")
    invalid_df = bronze.where(is_electrical() & ~is_finite_number(value))
    return invalid_df.withColumn("reason", number_problem(value))


def quarantine_invalid_values(
    invalid_df: DataFrame, quarantine_path: str | None, *, strict: bool = False
) -> None:
    """Quarantine rows with blank or non-numeric values by date, since silver would lose their raw text.

    If ``strict``, raise instead.
    """
    rejected_df = invalid_df.where(F.col("reason").isin("blank", "not_a_number"))
    if strict:
        raise_if_rejected(
            rejected_df.select("entity_id", "timestamp", "value"),
            "values that are no numbers",
        )
    elif quarantine_path:
        replace_partitions(rejected_df, quarantine_path, "date")


def audit_values(
    bronze: DataFrame, quarantine_path: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Summarize electrical values that are not finite numbers, by device class, raw value and reason.

    Rows with blank or non-numeric values are quarantined. If ``strict``, raise instead.
    """
    invalid_df = materialize(find_invalid_values(bronze))
    quarantine_invalid_values(invalid_df, quarantine_path, strict=strict)
    return invalid_df.groupBy("device_class_str", "value", "reason").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def reconcile_row_counts(current_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    """Break down daily bronze row counts into rows included in silver and rows excluded, by reason."""
    columns = ("date", "device_class_str")
    class_counts_df = (
        current_df.select(*columns, F.lit(False).alias("is_legacy"))
        .unionByName(legacy_df.select(*columns, F.lit(True).alias("is_legacy")))
        .groupBy(*columns, "is_legacy")
        .count()
    )
    normalized_class = F.coalesce(tidy_class("device_class_str"), F.lit(""))
    in_silver = is_electrical()
    conditions = {
        "bronze_rows": F.lit(True),
        "silver_rows": in_silver,
        "silver_legacy_rows": in_silver & F.col("is_legacy"),
        "near_miss_rows": ~in_silver & is_electrical(normalized_class),
        "no_class_rows": normalized_class == "",
        "other_class_rows": (normalized_class != "") & ~is_electrical(normalized_class),
    }
    totals = {
        name: F.sum(F.when(cond, F.col("count")).otherwise(0))
        for name, cond in conditions.items()
    }
    return class_counts_df.groupBy("date").agg(
        *(total.alias(name) for name, total in totals.items())
    )


def count_numeric_values(silver: DataFrame, *keys: str) -> DataFrame:
    """Count the silver rows and the finite numeric values in each group."""
    return silver.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count(finite_or_null(F.col("value"))).alias("numeric_count"),
    )
