"""Queries for the price jobs, audits and reports."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.analytics import prices
from meterlake.models.lines import market_beta, next_day_close
from meterlake.plans.daily_prices import merge_all_pairs_silver, run_daily_prices
from meterlake.quality.price_responses import (
    audit_responses,
    bar_problems,
    close_revisions,
    refetch_plan,
)
from meterlake.queries.scratch import new_lake
from meterlake.schemas import (
    ALL_PAIRS_SILVER_SCHEMA,
    PRICE_BRONZE_SCHEMA,
    PRICE_SILVER_SCHEMA,
)
from meterlake.sources.price_responses import (
    AMOUNT_COLUMNS,
    get_latest_bars,
    get_dated_bars,
    decode_bars,
    parse_price_responses,
)
from meterlake.sources.tables import input_path, read_input, read_table

SECOND_BATCH_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_price_responses(read_input(spark, data_dir, "price_responses"))


def _read_priced_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.get_valid_daily_bars(
        get_latest_bars(_read_parsed_responses(spark, data_dir))
    )


def daily_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load BTC/USD prices into bronze and silver and return the silver table, with one row per day."""
    lake = new_lake(spark)
    source_path = input_path(data_dir, "price_responses")
    run_daily_prices(
        spark, source_path, lake.bronze, lake.silver, quarantine_path=lake.quarantine
    )
    return read_table(spark, lake.silver, PRICE_SILVER_SCHEMA)


def daily_price_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load BTC/USD prices into bronze only and return the most recently fetched bars for each day."""
    lake = new_lake(spark)
    run_daily_prices(spark, input_path(data_dir, "price_responses"), lake.bronze, None)
    return read_table(spark, lake.bronze, PRICE_BRONZE_SCHEMA)


def price_silver_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the responses for all pairs in two chronological batches and return the silver table."""
    lake = new_lake(spark)
    responses = read_input(spark, data_dir, "price_responses")
    is_second_batch = F.col("fetched_at") >= SECOND_BATCH_FROM
    for batch in (responses.where(~is_second_batch), responses.where(is_second_batch)):
        merge_all_pairs_silver(batch, lake.silver)
    return read_table(spark, lake.silver, ALL_PAIRS_SILVER_SCHEMA).drop("fetched_at")


def price_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each response and quarantine those that would fail a run."""
    return audit_responses(
        _read_parsed_responses(spark, data_dir), new_lake(spark).quarantine
    )


def price_bars_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the bars of every response into typed columns and list the fields that failed to cast."""
    bars = decode_bars(_read_parsed_responses(spark, data_dir))
    return bars.select(
        "response_id", "bar_index", "time", "fecha", *AMOUNT_COLUMNS, "rejected_fields"
    )


def price_bar_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest bars for missing or inconsistent values and jumps from the previous day's close."""
    return bar_problems(get_latest_bars(_read_parsed_responses(spark, data_dir)))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to each day's close across overlapping fetches."""
    return close_revisions(get_dated_bars(_read_parsed_responses(spark, data_dir)))


def price_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill gaps in each pair's daily series and flag the filled rows."""
    return prices.fill_calendar(_read_priced_days(spark, data_dir))


def price_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pair's daily bars into weekly and monthly bars."""
    return prices.period_bars(_read_priced_days(spark, data_dir))


def price_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, moving average, volatility and drawdown for each pair."""
    return prices.rolling_stats(_read_priced_days(spark, data_dir))


def price_trend_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day exponential moving averages of each pair's close."""
    return prices.moving_averages(_read_priced_days(spark, data_dir))


def price_next_day_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each pair's daily log returns and predict the next close."""
    return next_day_close(_read_priced_days(spark, data_dir))


def price_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the beta and correlation of each pair's daily log returns against BTC/USD."""
    return market_beta(_read_priced_days(spark, data_dir))


def price_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's date ranges that have no final close and need to be refetched."""
    return refetch_plan(_read_parsed_responses(spark, data_dir))
