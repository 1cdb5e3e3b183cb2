"""Parse raw responses from the daily price API.

A body looks like ``{"Response": "Success", "Data": {"Data": [{"time": ..., "close": ...}]}}``.
Fields are read as strings and cast afterwards, so that an invalid value nulls only that field. The
time is read as a variant, because the number 12.5 is a valid time while the string "12.5" is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import to_integer, to_number
from meterlake.functions.payloads import is_number_type, variant_type, with_payload
from meterlake.functions.times import epoch_day
from meterlake.operators.columns import with_computed_once
from meterlake.operators.latest import latest_per_key
from meterlake.operators.skew import repartition_small_scan

# Numeric and label fields of a price bar, excluding its time.
AMOUNT_COLUMNS = ("close", "high", "low", "open", "volumefrom", "volumeto")
LABEL_COLUMNS = ("conversionType", "conversionSymbol")

PAIR_KEY = ("fsym", "tsym")
REJECTED_STATUSES = ("unreadable", "api_error", "bad_shape")

# Sort keys for selecting the latest bar: first across responses, then within a response.
RESPONSE_ORDER = ("fetched_at", "response_id")
BAR_ORDER = ("time", "bar_index")

_BAR_DDL = ", ".join(
    ["time variant", *(f"{name} string" for name in AMOUNT_COLUMNS + LABEL_COLUMNS)]
)
_RESPONSE_DDL = (
    f"Response string, Message string, Data struct<Data array<struct<{_BAR_DDL}>>>"
)


def filter_by_pair(responses_df: DataFrame, coin: str, currency: str) -> DataFrame:
    """Return the responses requested for exactly this coin and currency pair."""
    return responses_df.where((F.col("fsym") == coin) & (F.col("tsym") == currency))


def parse_price_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``status``, error ``message`` and array of raw ``bars``.

    The status is unreadable, api_error, bad_shape, empty or ok. Only ok responses have bars.
    """
    payload = F.col("payload")
    is_error = payload["Response"].eqNullSafe("Error")
    bars = payload["Data"]["Data"]
    data_keys = F.json_object_keys(F.get_json_object("body", "$.Data"))
    is_missing_bars = payload["Data"].isNotNull() & bars.isNull()
    status = (
        F.when(payload.isNull(), "unreadable")
        .when(is_error, "api_error")
        .when(is_missing_bars & F.array_contains(data_keys, "Data"), "bad_shape")
        .when(F.array_size(bars) > 0, "ok")
        .otherwise("empty")
    )
    parsed_columns = {
        "bars": F.when(~is_error, bars),
        "status": status,
        "message": F.when(is_error, payload["Message"]),
    }
    return (
        with_payload(repartition_small_scan(responses_df, "response_id"), _RESPONSE_DDL)
        .withColumns(parsed_columns)
        .drop("payload")
    )


def _parse_epoch_seconds(time: Column) -> Column:
    """Parse epoch seconds from an integer string or a JSON number, truncating any fractional part."""
    truncated = F.when(
        is_number_type(variant_type(time)), F.try_variant_get(time, "$", "bigint")
    )
    return F.coalesce(to_integer(F.try_variant_get(time, "$", "string")), truncated)


def _extract_typed_bars(parsed_df: DataFrame) -> DataFrame:
    bar = F.col("bar")
    exploded_df = parsed_df.select(
        *PAIR_KEY, *RESPONSE_ORDER, F.posexplode_outer("bars").alias("bar_index", "bar")
    )
    return with_computed_once(
        exploded_df.where(bar.isNotNull()), "time", _parse_epoch_seconds(bar["time"])
    ).select(
        "*",
        *(to_number(bar[name]).alias(name) for name in AMOUNT_COLUMNS),
        *(bar[name].alias(name) for name in LABEL_COLUMNS),
        epoch_day(F.col("time")).alias("fecha"),
    )


def decode_bars(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per bar, listing the fields that failed conversion in ``rejected_fields``."""
    bar = F.col("bar")
    raw_fields = {name: bar[name] for name in AMOUNT_COLUMNS} | {
        "time": variant_type(bar["time"])
    }
    rejected_fields = (
        F.when(F.isnull(name) & raw_fields[name].isNotNull(), name)
        for name in sorted(raw_fields)
    )
    return (
        _extract_typed_bars(parsed_df)
        .withColumn("rejected_fields", F.concat_ws(",", *rejected_fields))
        .drop("bar")
    )


def get_dated_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the typed bars that have a valid date."""
    return _extract_typed_bars(parsed_df).where(F.col("fecha").isNotNull()).drop("bar")


def get_latest_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the latest bar for each pair and date."""
    return latest_per_key(
        get_dated_bars(parsed_df), [*PAIR_KEY, "fecha"], RESPONSE_ORDER + BAR_ORDER
    )
