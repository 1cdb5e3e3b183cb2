"""UTC date arithmetic and timestamp parsing.

Calculations use epoch microseconds, so the session time zone never shifts a reading
to a different hour or day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Milliseconds per supported unit of a lookback duration such as "5h".
LOOKBACK_UNITS = {
    "ms": 1,
    "s": 1000,
    "m": 1000 * MINUTE,
    "h": 1000 * HOUR,
    "d": 1000 * DAY,
    "w": 7000 * DAY,
}
LOOKBACK_PATTERN = f"([0-9]+)({'|'.join(LOOKBACK_UNITS)})"
DEFAULT_LOOKBACK = "5h"

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_MINUTE_PATTERN = DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}"
_DATETIME_SECOND_PATTERN = _DATETIME_MINUTE_PATTERN + r":[0-9]{2}(?:\.[0-9]{1,9})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"

_EPOCH = date(1970, 1, 1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("bigint")


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index, counting intervals of ``seconds`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def time_bucket_start(bucket: Column, seconds: int) -> Column:
    """Return the start timestamp for a :func:`time_bucket` index."""
    return F.timestamp_seconds(bucket * seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``seconds``."""
    return time_bucket_start(time_bucket(timestamp, seconds), seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC hour of day, from 0 to 23."""
    return F.pmod(time_bucket(timestamp, HOUR), F.lit(24)).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    """Check whether the date is a Saturday or a Sunday."""
    return iso_weekday(day) > 5


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def explode_periods(date_col: str, *periods: str) -> Column:
    """Generate one ``(period, period_start)`` row per requested period: ``day``, ``week`` or ``month``."""
    period_starts = {
        name: F.col(date_col) if name == "day" else F.trunc(date_col, name)
        for name in periods
    }
    entries = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return F.inline(F.array(*entries))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; return null outside the years 1 to 9999."""
    days = floor_div(seconds, DAY)
    in_range = days.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return F.date_from_unix_date(F.when(in_range, days).cast("int"))


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date; return null otherwise."""
    return F.when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 date or timestamp (UTC by default), truncated to microseconds; null if invalid."""

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    with_seconds_and_zone = (
        F.when(matches(_DATETIME_SECOND_PATTERN + _UTC_OFFSET_PATTERN), text)
        .when(matches(_DATETIME_SECOND_PATTERN), F.concat(text, F.lit("Z")))
        .when(
            matches(_DATETIME_MINUTE_PATTERN + _UTC_OFFSET_PATTERN),
            F.regexp_replace(text, _DATETIME_MINUTE_PATTERN, "$0:00"),
        )
        .when(matches(_DATETIME_MINUTE_PATTERN), F.concat(text, F.lit(":00Z")))
        .when(matches(DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_seconds_and_zone.try_cast("timestamp")


def lookback_start(now: Column, lookback: Column) -> Column:
    """Subtract a duration such as ``5h`` from ``now``, using ``DEFAULT_LOOKBACK`` for a null duration.

    Return null if the duration is malformed or the result is before 1970.
    """
    text = F.trim(F.coalesce(lookback, F.lit(DEFAULT_LOOKBACK)))
    amount, unit = (
        F.regexp_extract(text, rf"\A{LOOKBACK_PATTERN}\z", group) for group in (1, 2)
    )
    unit_micros = F.coalesce(
        *(
            F.when(unit == name, millis * 1000)
            for name, millis in LOOKBACK_UNITS.items()
        )
    )
    duration_micros = F.try_multiply(amount.try_cast("bigint"), unit_micros)
    start_micros = F.try_subtract(F.unix_micros(now), duration_micros)
    return F.timestamp_micros(F.when(start_micros >= 0, start_micros))
