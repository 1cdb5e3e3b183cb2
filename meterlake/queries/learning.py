"""Queries that train and apply models on the sensor readings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import (
    anomalies,
    device_classes,
    disaggregation,
    forecast,
    lines,
    load_shapes,
)
from meterlake.queries.scratch import read_bronze_table

HISTORY_END = datetime(2024, 3, 6, tzinfo=UTC)


def hourly_power_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each entity's hourly power forecast against actuals for the week after the training period."""
    return forecast.backtest(read_bronze_table(spark, data_dir), HISTORY_END)


def power_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect power anomalies after the training period using each entity's hour-of-day baseline."""
    return anomalies.power_anomalies(read_bronze_table(spark, data_dir), HISTORY_END)


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group power entities into four clusters by daily load shape."""
    return load_shapes.cluster_shapes(read_bronze_table(spark, data_dir))


def device_class_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entity's device class from the other labelled entities."""
    return device_classes.infer_classes(read_bronze_table(spark, data_dir))


def temperature_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each entity's daily mean power on its site's temperature."""
    return lines.temperature_load(read_bronze_table(spark, data_dir))


def appliance_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each main feed's hourly power by appliance type."""
    return disaggregation.disaggregate(read_bronze_table(spark, data_dir))
