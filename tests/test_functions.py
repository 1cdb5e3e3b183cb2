"""Tests for column expressions on edge-case and malformed inputs."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from meterlake.functions import names, numbers, times
from meterlake.functions.payloads import with_payload
from meterlake.schemas import LONG, TEXT, build_schema
from meterlake.sources.column_names import original_name, resolve_name_collisions
from meterlake.sources.tables import create_small_df
from tests.support import assert_same_rows, parse_utc, rows_of


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Check a single-column function against ``{input: expected}`` cases, with ANSI mode on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_cases(column_fn, cases, input_type=TEXT):
        input_df = create_small_df(
            spark, [(case,) for case in cases], build_schema(given=input_type)
        )
        actual = rows_of(input_df.select("given", column_fn(F.col("given"))))
        assert_same_rows(actual, list(cases.items()))

    return assert_cases


def test_to_number(check):
    cases = {"1": 1, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5, "1E3": 1000, "1e999": inf}
    cases |= {"NaN": nan, "nan": nan, "-INF": -inf, "+Infinity": inf}
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "e3",
        "1d",
        "1f",
        "0x1p3",
        "12,5",
        "1_000",
        "\t1",
        "1\n",
        "١",
    ]
    invalid_inputs += [
        "1 2",
        "- 1",
        "--1",
        "1-",
        "1.2.3",
        "1e",
        "1e+",
        "1e2.5",
        "1e 2",
        "+",
        "-nan",
        "in f",
    ]
    check(numbers.to_number, cases | dict.fromkeys(invalid_inputs))


def test_to_finite_number(check):
    cases = {
        " 1e2": 100,
        "1e-999": 0,
        "1e999": None,
        "nan": None,
        "inf": None,
        "1d": None,
    }
    check(numbers.to_finite_number, cases)


def test_is_finite_number_never_returns_null(check):
    check(
        numbers.is_finite_number,
        {"7": True} | dict.fromkeys([None, "", " ", "1-", "x", "inf"], False),
    )


def test_to_integer(check):
    cases = {
        " 12 ": 12,
        "-3": -3,
        "+4": 4,
        "12.5": None,
        "1e3": None,
        "9" * 19: None,
        "": None,
    }
    check(numbers.to_integer, cases)


def test_number_problem_classifies_invalid_values(check):
    cases = {
        None: "missing",
        " ": "blank",
        "12,5": "not_a_number",
        "1e999": "non_finite",
        "7": None,
    }
    check(numbers.number_problem, cases)


def test_timestamp_parsing(check):
    cases = {
        "2024-01-01T00:00:00Z": parse_utc("2024-01-01"),
        "2024-01-01T00:00:00.123456789Z": parse_utc("2024-01-01T00:00:00.123456"),
        "2024-01-01T01:02:03+02:00": parse_utc("2023-12-31T23:02:03"),
        "2024-01-01T01:02:03-0330": parse_utc("2024-01-01T04:32:03"),
        "2024-03-10 02:30:00": parse_utc("2024-03-10T02:30"),
        "2024-01-01T05:06": parse_utc("2024-01-01T05:06"),
        "2024-01-01T05:06+01": parse_utc("2024-01-01T04:06"),
        "2024-02-29": parse_utc("2024-02-29"),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2024",
        "1704067200",
        "2024-02-30T00:00:00Z",
        "2024-01-01T25:00:00Z",
    ]
    check(times.parse_instant, cases | dict.fromkeys(invalid_inputs))


def test_epoch_seconds_to_date(check):
    cases = {
        1704067199: date(2023, 12, 31),
        1704067200: date(2024, 1, 1),
        -1: date(1969, 12, 31),
        253402300799: date.max,
        253402300800: None,
        -(2**63): None,
    }
    check(times.epoch_day, cases, LONG)


def test_extracts_site_and_device_from_entity_id(check):
    check(names.site_of, {"h1_hall_lamps_power": "h1", "plain": "plain", "_x": ""})
    check(
        names.device_of,
        {"h1_hall_lamps_power": "h1_hall_lamps", "plain": "plain", "é_": "é"},
    )


def test_device_class_exact_matching_and_normalization(check):
    check(
        names.is_electrical,
        {"power": True, "Power": False, "power ": False, None: None},
    )
    check(names.tidy_class, {" Power ": "power", "ÉNERGY": "Énergy"})


def test_payload_must_be_single_valid_json_object(spark):
    # Synthetic response bodies that are intentionally malformed.
    invalid_bodies = [
        None,
        "",
        "null",
        "[{}]",
        '{"a":[1]',
        '{"a":[1]} x',
        "{}{}",
        "{},{}",
        "{'a':[1]}",
    ]
    cases = {
        ' {"a":[1,2]} ': ["1", "2"],
        '{"a":[1],"a":[2]}': ["2"],
        '{"a":5}': ["none"],
    }
    bodies_df = create_small_df(
        spark, [(body,) for body in [*cases, *invalid_bodies]], build_schema(body=TEXT)
    )
    payload = F.col("payload")
    result_df = with_payload(bodies_df, "a array<string>").select(
        "body", F.when(payload.isNotNull(), F.coalesce(payload["a"], F.lit(["none"])))
    )
    assert dict(rows_of(result_df)) == cases | dict.fromkeys(invalid_bodies)


def test_resolves_case_insensitive_column_name_collisions():
    name_mapping = resolve_name_collisions(
        ["value", "Value", "VALUE", "", "Date"], taken=["date"]
    )
    assert name_mapping["value"] == "value"
    assert len({name.lower() for name in name_mapping.values()} - {"", "date"}) == 5
    assert all(
        original_name(stored_name) == source_name
        for source_name, stored_name in name_mapping.items()
    )
