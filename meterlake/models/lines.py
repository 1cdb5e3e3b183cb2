"""Least-squares linear regression per entity or trading pair, using Spark's regression aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics.prices import previous_day_value, with_log_return
from meterlake.analytics.readings import POWER, TEMPERATURE, extract_readings
from meterlake.functions.names import site_of
from meterlake.functions.times import utc_day
from meterlake.operators.lookup import attach
from meterlake.sources.price_responses import PAIR_KEY, filter_by_pair
from meterlake.workspace import materialize


def _value_range(values: Column) -> Column:
    return F.max(values) - F.min(values)


def temperature_load(
    bronze: DataFrame, min_days: int = 7, min_span: float = 0.001
) -> DataFrame:
    """Regress each entity's daily mean power on its site's daily mean temperature.

    RMSE is computed from the residuals, because deriving it from sums causes catastrophic
    cancellation when the fit is good.
    """
    site = site_of("entity_id").alias("site")
    day = utc_day("timestamp").alias("day")
    x, y = F.col("celsius"), F.col("watts")
    daily_temperature = (
        extract_readings(bronze, TEMPERATURE)
        .groupBy(site, day)
        .agg(F.avg(x).alias("celsius"))
    )
    daily_power = (
        extract_readings(bronze, POWER)
        .groupBy("entity_id", day)
        .agg(F.avg(y).alias("watts"))
    )
    entity_window = Window.partitionBy("entity_id")
    residual = y - F.col("intercept") - F.col("slope") * x
    return (
        daily_power.withColumn("site", site)
        .join(daily_temperature, ["site", "day"])
        .withColumn("slope", F.regr_slope(y, x).over(entity_window))
        .withColumn("intercept", F.regr_intercept(y, x).over(entity_window))
        .groupBy("entity_id")
        .agg(
            F.count("*").alias("day_count"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            _value_range(x).alias("span"),
        )
        .where((F.col("day_count") >= min_days) & (F.col("span") > min_span))
        .drop("span")
    )


def next_day_close(
    days: DataFrame, min_samples: int = 20, min_span: float = 1e-6
) -> DataFrame:
    """Predict each pair's next close by regressing its daily log return on the previous day's."""
    y = F.col("log_return")
    x = F.when(y.isNotNull(), F.col("previous_return"))
    next_return = F.regr_intercept(y, x) + F.regr_slope(y, x) * F.max_by(y, "fecha")
    return (
        with_log_return(days)
        .withColumn("previous_return", previous_day_value("log_return"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.regr_count(y, x).alias("sample_count"),
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            (F.max_by("close", "fecha") * F.exp(next_return)).alias("next_close"),
            _value_range(x).alias("span"),
        )
        .where((F.col("sample_count") >= min_samples) & (F.col("span") > min_span))
        .drop("span")
    )


def market_beta(
    days: DataFrame, coin: str = "BTC", currency: str = "USD", min_samples: int = 20
) -> DataFrame:
    """Compute the beta and correlation of each pair's daily log returns against a benchmark pair."""
    y, x = F.col("log_return"), F.col("market_return")
    returns = materialize(
        with_log_return(days).where(y.isNotNull()).select(*PAIR_KEY, "fecha", y)
    )
    market_returns = filter_by_pair(returns, coin, currency).select(
        "fecha", y.alias("market_return")
    )
    correlation = F.try_divide(F.covar_pop(y, x), F.stddev_pop(y) * F.stddev_pop(x))
    return (
        attach(returns, market_returns, ["fecha"])
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("sample_count"),
            F.regr_slope(y, x).alias("beta"),
            correlation.alias("correlation"),
        )
        .where(F.col("sample_count") >= min_samples)
    )
