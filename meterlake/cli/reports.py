"""Command for generating reports from stored tables."""

from __future__ import annotations

from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import (
    energy,
    entities,
    power,
    prices,
    sketches,
    supply,
    thinning,
)
from meterlake.cli import options
from meterlake.models import (
    anomalies,
    device_classes,
    disaggregation,
    forecast,
    lines,
    load_shapes,
)
from meterlake.quality import layers, price_responses, sensors, series_responses, values
from meterlake.quality.files import inventory, schema_audit
from meterlake.schemas import (
    ELECTRICITY_SILVER_SCHEMA,
    PRICE_RESPONSES_SCHEMA,
    READINGS_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
)
from meterlake.sources.inputs import scan_source
from meterlake.sources.price_responses import (
    get_latest_bars,
    get_dated_bars,
    parse_price_responses,
)
from meterlake.sources.series_responses import long_cells, parse_series_responses
from meterlake.sources.tables import read_responses

# Builds a report function's positional arguments from the parsed CLI arguments.
InputLoader = Callable[[SparkSession, Namespace], tuple]


def _require_option(args: Namespace, option: str):
    if getattr(args, option) is None:
        raise ValueError(f"The {args.name} report needs --{option}")
    return getattr(args, option)


def _load_bronze(spark: SparkSession, args: Namespace) -> tuple:
    return (
        scan_source(
            spark, args.source, READINGS_SCHEMA, days=options.get_date_range(args)
        ).rows,
    )


def _load_bronze_and_history_end(spark: SparkSession, args: Namespace) -> tuple:
    return *_load_bronze(spark, args), _require_option(args, "history_end")


def _load_bronze_and_silver(spark: SparkSession, args: Namespace) -> tuple:
    silver_path = _require_option(args, "silver")
    date_range = options.get_date_range(args)
    return (
        *_load_bronze(spark, args),
        scan_source(
            spark, silver_path, ELECTRICITY_SILVER_SCHEMA, days=date_range
        ).rows,
    )


def _get_bronze_scan_args(spark: SparkSession, args: Namespace) -> tuple:
    return spark, args.source, options.get_date_range(args)


def _load_series_responses(spark: SparkSession, args: Namespace) -> tuple:
    return (read_responses(spark, args.source, SERIES_RESPONSES_SCHEMA),)


def _load_series(spark: SparkSession, args: Namespace) -> tuple:
    return (parse_series_responses(*_load_series_responses(spark, args)),)


def _load_prices(spark: SparkSession, args: Namespace) -> tuple:
    return (
        parse_price_responses(
            read_responses(spark, args.source, PRICE_RESPONSES_SCHEMA)
        ),
    )


def _load_all_bars(spark: SparkSession, args: Namespace) -> tuple:
    return (get_dated_bars(*_load_prices(spark, args)),)


def _load_current_bars(spark: SparkSession, args: Namespace) -> tuple:
    return (get_latest_bars(*_load_prices(spark, args)),)


def _load_valid_daily_bars(spark: SparkSession, args: Namespace) -> tuple:
    return (prices.get_valid_daily_bars(*_load_current_bars(spark, args)),)


REPORTS: dict[str, tuple[InputLoader, Callable[..., DataFrame]]] = {
    "energy-use": (_load_bronze, energy.daily_use),
    "energy-top-consumers": (_load_bronze, energy.top_consumers),
    "energy-by-map-cell": (_load_bronze, energy.use_by_map_cell),
    "energy-time-of-use": (_load_bronze, energy.time_of_use_cost),
    "energy-cross-check": (_load_bronze, energy.cross_check_meters),
    "power-integrated": (_load_bronze, power.daily_energy),
    "power-hourly": (_load_bronze, power.hourly_grid),
    "power-peaks": (_load_bronze, power.peak_demand),
    "power-solar": (_load_bronze, power.solar_self_use),
    "power-profile": (_load_bronze, power.weekly_profile),
    "power-runs": (_load_bronze, power.appliance_runs),
    "power-thinned": (_load_bronze, thinning.thin_power),
    "power-factor": (_load_bronze, supply.power_factor),
    "power-shapes": (_load_bronze, load_shapes.cluster_shapes),
    "power-by-appliance": (_load_bronze, disaggregation.disaggregate),
    "power-by-temperature": (_load_bronze, lines.temperature_load),
    "power-forecast": (_load_bronze_and_history_end, forecast.backtest),
    "power-anomalies": (_load_bronze_and_history_end, anomalies.power_anomalies),
    "voltage-excursions": (_load_bronze, supply.voltage_excursions),
    "entity-catalog": (_load_bronze, entities.catalog),
    "entity-names": (_load_bronze, entities.name_history),
    "entity-lineage": (_load_bronze, entities.lineage),
    "entity-classes": (_load_bronze, device_classes.infer_classes),
    "entity-floods": (_load_bronze, sketches.chatty_entities),
    "sensor-gaps": (_load_bronze, sensors.reporting_gaps),
    "sensor-stuck": (_load_bronze, sensors.stuck_sensors),
    "sensor-ranges": (_load_bronze, sensors.plausible_ranges),
    "value-quantiles": (_load_bronze, sketches.value_quantiles),
    "value-problems": (_load_bronze, values.audit_values),
    "bronze-repeats": (_load_bronze, layers.repeats),
    "bronze-files": (_get_bronze_scan_args, inventory),
    "bronze-schemas": (_get_bronze_scan_args, schema_audit),
    "silver-freshness": (_load_bronze_and_silver, layers.silver_freshness),
    "series-audit": (_load_series, series_responses.audit_responses),
    "series-cells": (_load_series, long_cells),
    "series-columns": (_load_series_responses, series_responses.column_catalog),
    "series-untimed": (_load_series, series_responses.check_point_times),
    "series-drift": (_load_series, series_responses.schema_drift),
    "series-coverage": (_load_series, series_responses.coverage_gaps),
    "series-corrections": (_load_series, series_responses.corrections),
    "price-audit": (_load_prices, price_responses.audit_responses),
    "price-revisions": (_load_all_bars, price_responses.close_revisions),
    "price-problems": (_load_current_bars, price_responses.bar_problems),
    "price-refetch-plan": (_load_prices, price_responses.refetch_plan),
    "price-calendar": (_load_valid_daily_bars, prices.fill_calendar),
    "price-periods": (_load_valid_daily_bars, prices.period_bars),
    "price-rolling": (_load_valid_daily_bars, prices.rolling_stats),
    "price-trend": (_load_valid_daily_bars, prices.moving_averages),
    "price-next-day": (_load_valid_daily_bars, lines.next_day_close),
    "price-beta": (_load_valid_daily_bars, lines.market_beta),
}


def report(spark: SparkSession, args: Namespace) -> None:
    """Write a report on bronze or on landed responses to a new Parquet directory."""
    load_inputs, build_report = REPORTS[args.name]
    build_report(*load_inputs(spark, args)).write.mode("errorifexists").parquet(
        args.output
    )


def add_commands(subparsers) -> None:
    """Register the report subcommand."""
    source_help = "landed responses for the series- and price- reports, else bronze"
    parser = options.add_command(
        subparsers, "report", report, source=source_help, output="a new folder"
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    options.add_date_range_options(parser, default="no limit")
    parser.add_argument(
        "--silver", metavar="PATH", help="the silver table to compare with bronze"
    )
    parser.add_argument(
        "--history_end",
        type=options.instant,
        metavar="TIME",
        help="where a model stops learning",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "reports:\n" + "\n".join(
        f"  {name:22}{build_report.__doc__.splitlines()[0].replace('%', '%%')}"
        for name, (_, build_report) in REPORTS.items()
    )
