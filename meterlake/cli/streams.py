"""Commands for the streaming jobs."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from meterlake.cli.options import add_command
from meterlake.schemas import (
    PRICE_RESPONSES_SCHEMA,
    READINGS_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
)
from meterlake.streaming import layers, live_tables, runner
from meterlake.streaming.apparent_power import apparent_power
from meterlake.streaming.landing import land_responses, read_response_files

# Maps each stream to its input schema, job function and the option for its secondary table, if any.
# Jobs without a schema receive the paths of new files instead of their rows.
STREAMS = {
    "sensor-bronze": (SERIES_RESPONSES_SCHEMA, layers.sensor_bronze, "quarantine"),
    "price-silver": (PRICE_RESPONSES_SCHEMA, layers.price_silver, "quarantine"),
    "electricity-silver": (None, layers.electricity_silver, None),
    "distinct-readings": (READINGS_SCHEMA, layers.distinct_readings, None),
    "hourly-stats": (READINGS_SCHEMA, live_tables.hourly_stats, None),
    "latest-state": (READINGS_SCHEMA, live_tables.latest_state, None),
    "online-sessions": (READINGS_SCHEMA, live_tables.online_sessions, None),
    "apparent-power": (READINGS_SCHEMA, apparent_power, "sides"),
}
_RESPONSE_KINDS = {"sensors": SERIES_RESPONSES_SCHEMA, "prices": PRICE_RESPONSES_SCHEMA}
_CHECKPOINT_HELP = "where the stream keeps its progress"


def land(spark: SparkSession, args: Namespace) -> None:
    """Ingest new JSON responses, one per file, into a landing table."""
    responses_df = read_response_files(spark, args.source, _RESPONSE_KINDS[args.kind])
    runner.run(land_responses(responses_df, args.target), args.checkpoint, args.every)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the Parquet files arriving in a directory."""
    schema, job, secondary_table_option = STREAMS[args.name]
    paths = [args.target]
    if secondary_table_option is not None:
        paths.append(getattr(args, secondary_table_option))
        if paths[-1] is None:
            raise ValueError(f"The {args.name} stream needs --{secondary_table_option}")
    if schema is None:
        source_df = runner.read_arrivals(spark, args.source, args.files_per_batch)
    else:
        source_df = runner.read_landing(
            spark, args.source, schema, args.files_per_batch
        )
    runner.run(job(source_df, *paths), args.checkpoint, args.every)


def _add_interval_option(parser: ArgumentParser) -> None:
    help_text = (
        "keep running and look for new files this often; default: stop once caught up"
    )
    parser.add_argument("--every", type=int, metavar="SECONDS", help=help_text)


def add_commands(subparsers) -> None:
    """Register the streaming job subcommands."""
    source_help = "folder of site=.../*.json or fsym=.../tsym=.../*.json"
    parser = add_command(
        subparsers,
        "land",
        land,
        source=source_help,
        target="table",
        checkpoint=_CHECKPOINT_HELP,
    )
    parser.add_argument("kind", choices=_RESPONSE_KINDS)
    _add_interval_option(parser)

    source_help = "folder that files are added to and never changed in"
    parser = add_command(
        subparsers,
        "stream",
        stream,
        source=source_help,
        target="table",
        checkpoint=_CHECKPOINT_HELP,
    )
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--quarantine", metavar="PATH", help="where to keep unusable responses"
    )
    parser.add_argument(
        "--sides", metavar="PATH", help="where readings wait for their partners"
    )
    parser.add_argument(
        "--files_per_batch", type=int, default=1000, help="default: 1000"
    )
    _add_interval_option(parser)
