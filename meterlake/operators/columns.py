"""Helpers to avoid re-evaluating expensive column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that downstream filters can use without recomputing it.

    Predicate pushdown through a projection inlines the projected expression at every reference.
    Wrapping it in ``explode`` prevents this, because the optimizer does not inline generator output.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, including in lambdas and conditional branches."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
