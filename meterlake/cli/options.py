"""Command-line options shared by multiple commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from meterlake.periods import (
    DateRange,
    TimeWindow,
    lookback_window,
    parse_day,
    parse_lookback,
)
from meterlake.session import object_store_settings


def add_command(
    subparsers, name: str, handler: Callable, **path_options: str
) -> ArgumentParser:
    """Register a subcommand with required path options, using the handler's docstring summary as help."""
    summary = handler.__doc__.splitlines()[0]
    parser = subparsers.add_parser(
        name, help=summary.replace("%", "%%"), description=summary
    )
    parser.set_defaults(run=handler)
    for option, help_text in path_options.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    return parser


def make_validated_type(parse: Callable[[str], object]) -> Callable[[str], str]:
    """Build an argparse type that validates with ``parse``. Allow blanks, which schedulers pass for unset values."""

    def validate(text: str) -> str:
        try:
            if text.strip():
                parse(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error
        return text if text.strip() else ""

    return validate


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def share(text: str) -> float:
    """Parse a fraction between 0 and 1, inclusive."""
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"Expected a share from 0 to 1, got {text!r}")
    return float(text)


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark setting in KEY=VALUE format."""
    key, value = text.split("=", 1)
    return key, value


def add_session_options(parser: ArgumentParser) -> None:
    """Add Spark config and object store options for runs launched without ``spark-submit``."""
    help_text = (
        "a Spark setting, such as spark.master or spark.jars.packages; may be repeated"
    )
    parser.add_argument(
        "--conf", type=setting, action="append", metavar="KEY=VALUE", help=help_text
    )
    help_text = "the S3-compatible store behind s3a:// paths"
    parser.add_argument(
        "--store",
        type=make_validated_type(object_store_settings),
        metavar="URL",
        help=help_text,
    )


def get_session_settings(args: Namespace) -> dict[str, str]:
    """Return the Spark settings from :func:`add_session_options`. ``--conf`` overrides ``--store``."""
    store_settings = object_store_settings(args.store) if args.store else {}
    return store_settings | dict(args.conf or ())


def add_max_loss_option(parser: ArgumentParser) -> None:
    """Add the row loss threshold option for jobs that overwrite date partitions."""
    help_text = "change nothing if a day would lose more than this share of its rows; default: no limit"
    parser.add_argument("--max_loss", type=share, metavar="SHARE", help=help_text)


def add_reject_options(parser: ArgumentParser) -> None:
    """Add the options that control how invalid input is handled."""
    parser.add_argument(
        "--quarantine", metavar="PATH", help="where to keep unusable input"
    )
    add_strict_option(parser)


def add_strict_option(parser: ArgumentParser) -> None:
    """Add the flag that fails the job on invalid input."""
    parser.add_argument(
        "--strict", action="store_true", help="fail on unusable input instead"
    )


def get_reject_kwargs(args: Namespace) -> dict:
    """Return the options from :func:`add_reject_options` as job keyword arguments."""
    return {"quarantine_path": args.quarantine, "strict": args.strict}


def add_date_range_options(parser: ArgumentParser, default: str) -> None:
    """Add the inclusive start and end date options."""
    for option, bound_label in (("--start_date", "first"), ("--end_date", "last")):
        help_text = f"{bound_label} day, included; default: {default}"
        parser.add_argument(
            option,
            type=make_validated_type(parse_day),
            metavar="YYYY-MM-DD",
            help=help_text,
        )


def get_date_range(args: Namespace) -> DateRange:
    """Return the range from :func:`add_date_range_options`, open-ended where a bound is missing."""
    start, end = args.start_date, args.end_date
    return DateRange(
        parse_day(start) if start else date.min, parse_day(end) if end else date.max
    )


def add_resume_option(parser: ArgumentParser) -> None:
    """Add the flag that enables incremental processing."""
    help_text = "take only the responses that no run with this switch has processed, however late they land"
    parser.add_argument("--resume", action="store_true", help=help_text)


def add_lookback_options(parser: ArgumentParser) -> None:
    """Add the lookback window options for incremental ingestion."""
    parser.add_argument(
        "--lookback",
        type=make_validated_type(parse_lookback),
        nargs="?",
        const="",
        metavar="SPAN",
        help="take only the points of a span like 90m or 7d, 5h if none is named",
    )
    parser.add_argument(
        "--now", type=instant, metavar="TIME", help="when the look-back ends"
    )


def window(args: Namespace) -> TimeWindow | None:
    """Return the window from :func:`add_lookback_options`, or None if neither option is set."""
    if args.lookback is None and args.now is None:
        return None
    return lookback_window(args.lookback or None, args.now)
