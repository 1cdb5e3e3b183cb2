"""Commands for the batch jobs."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from meterlake.cli import options
from meterlake.cli.options import add_command
from meterlake.periods import parse_day
from meterlake.plans import bronze_upkeep
from meterlake.plans.backfill import backfill_silver
from meterlake.plans.daily_gold import run_daily_aggregation
from meterlake.plans.daily_prices import (
    PriceReport,
    run_all_pairs_prices,
    run_daily_prices,
)
from meterlake.plans.electricity_silver import SilverReport, run_electricity_silver
from meterlake.plans.erasure import erase_sites
from meterlake.plans.sensor_bronze import (
    IngestReport,
    merge_sensor_bronze,
    run_sensor_bronze,
)
from meterlake.plans.sensor_lake import (
    Lake,
    LakeReport,
    rebuild_stale_days,
    replace_and_refresh,
    run_sensor_lake,
)
from meterlake.plans.sensor_updates import ingest_new_responses
from meterlake.sinks.partitions import WriteReport

_PRICES_HELP = "table of landed price responses"
_SERIES_HELP = "table of landed sensor responses"
_BRONZE_HELP = "bronze table"
_SILVER_HELP = "silver table"
_LAKE_HELP = "folder that holds bronze, silver, gold and quarantine"
_BATCH_HELP = "Parquet rows with bronze's columns"


def daily_prices(spark: SparkSession, args: Namespace) -> PriceReport:
    """Load one pair's price responses into a typed bronze table and a daily silver table."""
    job_kwargs = {"coin": args.coin, "currency": args.currency, "resume": args.resume}
    paths = (args.source, args.bronze, args.silver)
    return run_daily_prices(
        spark, *paths, **job_kwargs, **options.get_reject_kwargs(args)
    )


def all_pairs_prices(spark: SparkSession, args: Namespace) -> PriceReport:
    """Upsert price responses into the daily table shared by all pairs."""
    return run_all_pairs_prices(
        spark,
        args.source,
        args.silver,
        resume=args.resume,
        **options.get_reject_kwargs(args),
    )


def sensor_bronze(spark: SparkSession, args: Namespace) -> IngestReport:
    """Overwrite the bronze date partitions that the sensor responses fully cover."""
    paths = (args.source, args.bronze)
    return run_sensor_bronze(
        spark, *paths, max_loss=args.max_loss, **options.get_reject_kwargs(args)
    )


def sensor_merge(spark: SparkSession, args: Namespace) -> IngestReport:
    """Merge partial-day sensor responses into bronze, preserving the other rows in each partition."""
    filters = {"window": options.window(args), "measurements": args.measurements}
    return merge_sensor_bronze(
        spark, args.source, args.bronze, **filters, **options.get_reject_kwargs(args)
    )


def sensor_resume(spark: SparkSession, args: Namespace) -> LakeReport:
    """Incrementally load unprocessed sensor responses into bronze and silver."""
    return ingest_new_responses(
        spark, args.source, args.bronze, args.silver, **options.get_reject_kwargs(args)
    )


def electricity_silver(spark: SparkSession, args: Namespace) -> SilverReport:
    """Refresh the electrical readings in silver for a date range, by default the last full week."""
    date_bounds = (args.start_date, args.end_date)
    job_kwargs = {
        "verify_pages": args.verify_pages,
        "versioned": args.versioned,
        **options.get_reject_kwargs(args),
    }
    return run_electricity_silver(
        spark, args.bronze, args.silver, *date_bounds, **job_kwargs
    )


def daily_aggregation(spark: SparkSession, args: Namespace) -> WriteReport:
    """Write daily statistics for each electrical entity, for one date or all dates."""
    return run_daily_aggregation(spark, args.source, args.gold, args.date)


def sensor_lake(spark: SparkSession, args: Namespace) -> LakeReport:
    """Process sensor responses through the bronze, silver and gold layers."""
    lake = Lake.under(args.lake)
    window = options.window(args)
    return run_sensor_lake(spark, args.source, lake, window=window, strict=args.strict)


def replace_days(spark: SparkSession, args: Namespace) -> LakeReport | dict:
    """Overwrite a batch's date partitions in bronze and refresh them in silver and gold."""
    lake = Lake.under(args.lake)
    batch_df = spark.read.parquet(args.batch).drop("row_id")
    if not args.dry_run:
        return replace_and_refresh(batch_df, lake, max_loss=args.max_loss)
    preview_df = bronze_upkeep.preview_replace_at(batch_df, lake.bronze).orderBy("date")
    return {"days": [row.asDict() for row in preview_df.collect()]}


def catch_up_layers(spark: SparkSession, args: Namespace) -> LakeReport:
    """Rebuild only the silver and gold date partitions that are out of sync with bronze."""
    return rebuild_stale_days(
        spark, Lake.under(args.lake), options.get_date_range(args)
    )


def upsert_readings(spark: SparkSession, args: Namespace) -> WriteReport:
    """Upsert late and corrected readings into bronze, keeping the highest row_id per reading."""
    changes_df = bronze_upkeep.latest_changes(spark.read.parquet(args.batch))
    return bronze_upkeep.upsert_readings(changes_df, args.bronze)


def backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill the full silver history, skipping completed weeks."""
    return {"weeks": backfill_silver(spark, args.bronze, args.silver, args.ledger)}


def compact(spark: SparkSession, args: Namespace) -> dict:
    """Compact bronze date partitions, unifying their schema and removing exact duplicates."""
    report_df = bronze_upkeep.compact_bronze(
        spark, args.bronze, days=options.get_date_range(args)
    )
    return {"days": [row.asDict() for row in report_df.collect()]}


def erase(spark: SparkSession, args: Namespace) -> dict:
    """Erase the given households' readings from bronze, silver and gold."""
    report_df = erase_sites(spark, args.bronze, args.silver, args.gold, args.sites)
    return {"days": [row.asDict() for row in report_df.collect()]}


def add_commands(subparsers) -> None:
    """Register the batch job subcommands."""
    parser = add_command(
        subparsers,
        "daily-prices",
        daily_prices,
        source=_PRICES_HELP,
        bronze=_BRONZE_HELP,
        silver=_SILVER_HELP,
    )
    parser.add_argument("--coin", default="BTC", help="default: BTC")
    parser.add_argument("--currency", default="USD", help="default: USD")
    options.add_resume_option(parser)
    options.add_reject_options(parser)

    parser = add_command(
        subparsers,
        "all-pairs-prices",
        all_pairs_prices,
        source=_PRICES_HELP,
        silver=_SILVER_HELP,
    )
    options.add_resume_option(parser)
    options.add_reject_options(parser)

    parser = add_command(
        subparsers,
        "sensor-bronze",
        sensor_bronze,
        source=_SERIES_HELP,
        bronze=_BRONZE_HELP,
    )
    options.add_max_loss_option(parser)
    options.add_reject_options(parser)

    parser = add_command(
        subparsers,
        "sensor-merge",
        sensor_merge,
        source=_SERIES_HELP,
        bronze=_BRONZE_HELP,
    )
    parser.add_argument(
        "--measurements", metavar="REGEX", help="default: all measurements"
    )
    options.add_lookback_options(parser)
    options.add_reject_options(parser)

    parser = add_command(
        subparsers,
        "sensor-resume",
        sensor_resume,
        source=_SERIES_HELP,
        bronze=_BRONZE_HELP,
        silver=_SILVER_HELP,
    )
    options.add_reject_options(parser)

    parser = add_command(
        subparsers,
        "electricity-silver",
        electricity_silver,
        bronze=_BRONZE_HELP,
        silver=_SILVER_HELP,
    )
    options.add_date_range_options(
        parser, default="the last full week, unless both are given"
    )
    parser.add_argument(
        "--verify_pages",
        action="store_true",
        help="also skip files that are damaged inside",
    )
    parser.add_argument(
        "--versioned",
        action="store_true",
        help="let runs and readers of silver overlap",
    )
    options.add_reject_options(parser)

    parser = add_command(
        subparsers,
        "daily-aggregation",
        daily_aggregation,
        source="silver or bronze",
        gold="gold table",
    )
    parser.add_argument(
        "--date", type=options.make_validated_type(parse_day), help="default: all days"
    )

    parser = add_command(
        subparsers, "sensor-lake", sensor_lake, source=_SERIES_HELP, lake=_LAKE_HELP
    )
    options.add_lookback_options(parser)
    options.add_strict_option(parser)

    parser = add_command(
        subparsers, "replace-days", replace_days, batch=_BATCH_HELP, lake=_LAKE_HELP
    )
    parser.add_argument(
        "--dry_run", action="store_true", help="only tell what each day would lose"
    )
    options.add_max_loss_option(parser)

    parser = add_command(subparsers, "catch-up", catch_up_layers, lake=_LAKE_HELP)
    options.add_date_range_options(parser, default="no limit")

    add_command(
        subparsers,
        "upsert-readings",
        upsert_readings,
        batch=_BATCH_HELP,
        bronze=_BRONZE_HELP,
    )

    ledger_help = "table of the finished weeks"
    add_command(
        subparsers,
        "backfill",
        backfill,
        bronze=_BRONZE_HELP,
        silver=_SILVER_HELP,
        ledger=ledger_help,
    )

    parser = add_command(subparsers, "compact", compact, bronze=_BRONZE_HELP)
    options.add_date_range_options(parser, default="no limit")

    parser = add_command(
        subparsers,
        "erase-sites",
        erase,
        bronze=_BRONZE_HELP,
        silver=_SILVER_HELP,
        gold="gold table per entity",
    )
    parser.add_argument(
        "sites",
        nargs="+",
        metavar="SITE",
        help="the start of its entities' ids, such as h00012",
    )
