"""Numeric parsing for string columns.

A plain cast is too permissive: it accepts ``1d``, ``0x1p3`` and tabs. A regex therefore restricts the
input to decimal number characters and spaces, and the cast validates the syntax.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"[0-9.eE +-]++"
_NON_FINITE_PATTERN = r" *(?i:nan|[+-]?inf(?:inity)?) *"
_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def to_number(text: Column) -> Column:
    """Parse a decimal number, ``nan`` or ``±inf(inity)`` as a double; return null otherwise."""
    return F.when(
        _is_full_match(text, f"{_DECIMAL_PATTERN}|{_NON_FINITE_PATTERN}"),
        text.try_cast("double"),
    )


def to_integer(text: Column) -> Column:
    """Parse an integer as a bigint; return null on overflow or any other input, including ``12.5``."""
    return F.when(_is_full_match(text, _INTEGER_PATTERN), text.try_cast("bigint"))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def is_finite_number(text: Column) -> Column:
    """Check whether the string is a decimal number that parses to a finite double. Never returns null."""
    return _is_full_match(text, _DECIMAL_PATTERN) & is_finite(
        text.try_cast("double")
    ).eqNullSafe(True)


def to_finite_number(text: Column) -> Column:
    """Parse a finite decimal number as a double; return null otherwise."""
    return F.when(is_finite_number(text), text.try_cast("double"))


def number_problem(text: Column) -> Column:
    """Classify an invalid number as missing, blank, not_a_number or non_finite; return null if valid."""
    number = to_number(text)
    return (
        F.when(text.isNull(), "missing")
        .when(F.trim(text) == "", "blank")
        .when(number.isNull(), "not_a_number")
        .when(~is_finite(number), "non_finite")
    )
