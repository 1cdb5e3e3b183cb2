"""Energy, power and power quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import energy, power, supply
from meterlake.analytics.prices import get_valid_daily_bars
from meterlake.analytics.thinning import thin_power
from meterlake.queries.scratch import read_bronze_table
from meterlake.sources.price_responses import (
    get_latest_bars,
    filter_by_pair,
    parse_price_responses,
)
from meterlake.sources.tables import read_input


def daily_energy_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kWh per entity and day from cumulative counters, handling counter resets."""
    return energy.daily_use(read_bronze_table(spark, data_dir))


def weekly_top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three meters by consumption per site and week."""
    return energy.top_consumers(read_bronze_table(spark, data_dir))


def energy_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily energy consumption by one-degree latitude/longitude grid cell."""
    return energy.use_by_map_cell(read_bronze_table(spark, data_dir))


def energy_cost_in_coin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily electricity cost in BTC, using the BTC/USD close as of that day."""
    responses_df = filter_by_pair(
        read_input(spark, data_dir, "price_responses"), "BTC", "USD"
    )
    prices_df = get_valid_daily_bars(
        get_latest_bars(parse_price_responses(responses_df))
    )
    costs_df = energy.cost_in_coin(read_bronze_table(spark, data_dir), prices_df)
    return costs_df.withColumnsRenamed({"close": "close_usd", "cost": "cost_btc"})


def power_to_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily kWh and time-weighted mean power from irregularly sampled power readings."""
    return power.daily_energy(read_bronze_table(spark, data_dir))


def hourly_power_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample power to an hourly series, forward-filling short gaps."""
    return power.hourly_grid(read_bronze_table(spark, data_dir))


def site_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's daily 15-minute peak demand, peak time and base load."""
    return power.peak_demand(read_bronze_table(spark, data_dir))


def weekly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's load profile by weekday and hour, and its standby power."""
    return power.weekly_profile(read_bronze_table(spark, data_dir))


def appliance_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each appliance was running."""
    return power.appliance_runs(read_bronze_table(spark, data_dir))


def deadband_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample power readings, dropping those within the deadband of the last retained reading."""
    return thin_power(read_bronze_table(spark, data_dir))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sags and swells of more than 10% from each sensor's median voltage."""
    return supply.voltage_excursions(read_bronze_table(spark, data_dir))


def device_power_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each power reading to its device's voltage and current, and compute the power factor."""
    return supply.power_factor(read_bronze_table(spark, data_dir))


def time_of_use_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's weekly kWh and cost in the peak, standard and off-peak tariff bands."""
    return energy.time_of_use_cost(read_bronze_table(spark, data_dir))


def meter_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each device's daily kWh from its counter against its integrated power readings."""
    return energy.cross_check_meters(read_bronze_table(spark, data_dir))


def solar_self_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily solar generation and self-consumption."""
    return power.solar_self_use(read_bronze_table(spark, data_dir))
