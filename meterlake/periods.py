"""Processing periods for a job run: date ranges and lookback windows."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.times import (
    DATE_PATTERN,
    DEFAULT_LOOKBACK,
    HOUR,
    LOOKBACK_PATTERN,
    LOOKBACK_UNITS,
    MICROS_PER_SECOND,
)

logger = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class DateRange:
    """The dates from ``start`` to ``end``, inclusive. An inverted range is empty."""

    start: date
    end: date

    def __contains__(self, day: date) -> bool:
        return self.start <= day <= self.end


Days = DateRange | Collection[date]

ALL_DAYS = DateRange(date.min, date.max)


def in_days(column: str, days: Days) -> Column:
    """Build a predicate on a date column that supports partition and row group pruning."""
    if isinstance(days, DateRange):
        start, end = (F.lit(str(day)).cast("date") for day in (days.start, days.end))
        return F.col(column).between(start, end)
    return F.col(column).isin(list(days))


def week_of(day: date) -> DateRange:
    """Return the Monday-to-Sunday week containing ``day``."""
    year, week, _ = day.isocalendar()
    return DateRange(
        date.fromisocalendar(year, week, 1), date.fromisocalendar(year, week, 7)
    )


def last_full_week(today: date | None = None) -> DateRange:
    """Return the week before the one containing ``today``, which defaults to the current UTC date."""
    return week_of((today or datetime.now(UTC).date()) - timedelta(weeks=1))


def parse_day(text: str) -> date:
    """Parse a YYYY-MM-DD date, allowing surrounding spaces. Raise ValueError if it is invalid."""
    if not re.fullmatch(f" *{DATE_PATTERN} *", text):
        raise ValueError(f"Expected a date like 2024-02-17, got {text!r}")
    return date.fromisoformat(text.strip())


def resolve_range(
    start_date: str | None,
    end_date: str | None,
    today: date | None = None,
    *,
    strict: bool = False,
) -> DateRange:
    """Resolve scheduler-supplied bounds to a date range, defaulting to the last full week.

    A single bound is ignored and an inverted range is empty. Both are likely mistakes, so they
    log a warning, or raise ValueError if ``strict``.
    """
    bounds = [text for text in (start_date, end_date) if text and text.strip(" ")]
    date_range = (
        DateRange(*map(parse_day, bounds))
        if len(bounds) == 2
        else last_full_week(today)
    )
    if len(bounds) == 1 or date_range.start > date_range.end:
        message = (
            f"The range from {start_date!r} to {end_date!r} is one-sided or inverted"
        )
        if strict:
            raise ValueError(message)
        logger.warning("%s; using %s to %s", message, date_range.start, date_range.end)
    return date_range


def parse_lookback(text: str | None) -> timedelta:
    """Parse a duration like ``90m`` or ``2w`` (five hours for None). Raise ValueError if malformed."""
    match = re.fullmatch(
        f" *{LOOKBACK_PATTERN} *", DEFAULT_LOOKBACK if text is None else text
    )
    if not match:
        units = ", ".join(LOOKBACK_UNITS)
        raise ValueError(f"Expected digits followed by one of {units}, got {text!r}")
    try:
        return timedelta(milliseconds=int(match[1]) * LOOKBACK_UNITS[match[2]])
    except OverflowError as error:
        raise ValueError(
            f"The look-back {text!r} is longer than any calendar"
        ) from error


@dataclass(frozen=True)
class TimeWindow:
    """The time interval from ``start`` (exclusive) to ``end`` (inclusive)."""

    start: datetime
    end: datetime

    def holds(self, column: str) -> Column:
        """Build a predicate that checks whether a timestamp column falls within the window."""
        return (F.col(column) > self.start) & (F.col(column) <= self.end)


def in_any_range(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate matching timestamps in any of the inclusive epoch-microsecond ranges.

    Overlapping or adjacent ranges are merged, and Spark can push the predicate down to the scan.
    """
    merged_ranges: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged_ranges and start <= merged_ranges[-1][1] + 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    predicates = [
        F.col(column).between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds))
        for bounds in merged_ranges
    ]
    # OR the predicates pairwise in FIFO order to keep the expression tree shallow with many ranges.
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0] if predicates else F.lit(False)


def in_hours(column: str, hours: Iterable[int]) -> Column:
    """Build an :func:`in_any_range` predicate for whole hours, given as hours since the epoch."""
    return in_any_range(
        column,
        (
            (hour * HOUR * MICROS_PER_SECOND, (hour + 1) * HOUR * MICROS_PER_SECOND - 1)
            for hour in hours
        ),
    )


def lookback_window(
    lookback: str | None = None, now: datetime | None = None
) -> TimeWindow:
    """Return the window for a duration like ``5h``, ending at ``now`` (default: the current time)."""
    end = now or datetime.now(UTC)
    if end.tzinfo is None:
        raise ValueError("now must carry a time zone")
    if parse_lookback(lookback) > end - EPOCH:
        raise ValueError(f"The look-back {lookback!r} reaches before 1970")
    return TimeWindow(end - parse_lookback(lookback), end)
