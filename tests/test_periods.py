"""Tests for parsing scheduler-supplied date ranges and lookback windows."""

from datetime import date, datetime, timedelta

import pytest

from meterlake.periods import (
    DateRange,
    last_full_week,
    lookback_window,
    parse_lookback,
    resolve_range,
)
from tests.support import parse_utc, day


@pytest.mark.parametrize("today", [day(11), day(13), day(17)])
def test_last_full_week_is_the_same_from_monday_to_sunday(today):
    assert last_full_week(today) == DateRange(day(4), day(10))


def test_last_full_week_crosses_year_boundary():
    assert last_full_week(date(2021, 1, 6)) == DateRange(
        date(2020, 12, 28), date(2021, 1, 3)
    )


def test_date_range_bounds_are_inclusive():
    date_range = resolve_range(" 2024-03-01 ", "2024-03-03")
    assert [day(day_of_month) in date_range for day_of_month in (1, 3, 4)] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "bounds", [(None, None), ("", " "), ("2024-01-01", None), ("", "junk")]
)
def test_missing_bound_defaults_to_last_full_week(bounds):
    assert resolve_range(*bounds, today=day(13)) == DateRange(day(4), day(10))


@pytest.mark.parametrize(
    "text", ["2024-02-30", "20240301", "2024-3-1", "2024-W10-1", "last week"]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        resolve_range(text, "2024-03-10")


@pytest.mark.parametrize("bounds", [("2024-03-01", None), ("2024-03-02", "2024-03-01")])
def test_strict_mode_rejects_one_sided_or_inverted_range(bounds):
    with pytest.raises(ValueError, match="one-sided or inverted"):
        resolve_range(*bounds, strict=True)


@pytest.mark.parametrize(
    "text, seconds",
    [
        (None, 18000),
        ("1500ms", 1.5),
        ("45s", 45),
        (" 90m ", 5400),
        ("05h", 18000),
        ("2w", 1209600),
    ],
)
def test_parses_lookback_durations(text, seconds):
    assert parse_lookback(text) == timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "text", ["", "5", "5H", "5 h", "-2h", "1.5h", "1h30m", "3y", "٥h"]
)
def test_malformed_lookbacks_are_rejected(text):
    with pytest.raises(ValueError):
        parse_lookback(text)


def test_lookback_window_requires_time_zone():
    assert lookback_window("1d", parse_utc("2024-03-05T06:00")).start == parse_utc(
        "2024-03-04T06:00"
    )
    with pytest.raises(ValueError, match="time zone"):
        lookback_window("1d", datetime(2024, 3, 5))
