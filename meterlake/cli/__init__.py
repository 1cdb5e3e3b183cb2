"""Command-line interface with one subcommand per job, stream and report.

Arguments are validated before Spark starts. A command's result, if any, is printed as a single
line of JSON. Rejected input produces an error message and exit status 1.
"""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from meterlake.cli import jobs, options, reports, streams
from meterlake.errors import RejectedInputError, UnreadableFilesError
from meterlake.session import start_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to a handler taking ``(spark, args)``."""
    parser = argparse.ArgumentParser(
        prog="meterlake",
        description="Jobs for a lake of sensor readings and coin prices.",
    )
    options.add_session_options(parser)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (jobs, streams, reports):
        module.add_commands(subparsers)
    return parser


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given Spark session and return its exit status."""
    try:
        result = args.run(spark, args)
    except (
        FileNotFoundError,
        RejectedInputError,
        UnreadableFilesError,
        ValueError,
    ) as error:
        print(f"meterlake {args.command}: {error}", file=sys.stderr)
        return 1
    if result is not None:
        payload = (
            dataclasses.asdict(result) if dataclasses.is_dataclass(result) else result
        )
        print(json.dumps(payload, default=str))
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    with start_session(
        f"meterlake {args.command}", options.get_session_settings(args)
    ) as spark:
        return execute(spark, args)
