"""Tests for price response parsing and ingestion jobs. Malformed response bodies are synthetic."""

import json
from math import inf, nan
from pathlib import Path

import pytest

from meterlake.errors import RejectedInputError
from meterlake.plans.daily_prices import merge_all_pairs_silver, run_daily_prices
from meterlake.quality.price_responses import audit_responses
from meterlake.schemas import (
    ALL_PAIRS_SILVER_SCHEMA,
    PRICE_BRONZE_SCHEMA,
    PRICE_RESPONSES_SCHEMA,
    PRICE_SILVER_SCHEMA,
)
from meterlake.sources.price_responses import decode_bars, parse_price_responses
from meterlake.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_price_bar,
    day,
    get_data_file_mtimes,
    list_folder_names,
    make_price_response,
    make_df,
    write_parquet_file,
)

API_ERROR = (
    '{"Response":"Error","Message":"rate limit","Data":{"Data":[{"time":1,"close":1}]}}'
)


def parsed(spark, *responses):
    return parse_price_responses(make_df(spark, PRICE_RESPONSES_SCHEMA, responses))


@pytest.fixture
def run_job(spark, lake, tmp_path_factory):
    def run(*responses, **options):
        source_path = tmp_path_factory.mktemp("responses")
        write_parquet_file(source_path, PRICE_RESPONSES_SCHEMA, responses)
        return run_daily_prices(
            spark, str(source_path), lake.bronze, lake.silver, **options
        )

    return run


def test_audit_classifies_response_status(spark):
    cases = [
        (None, "unreadable", None, 0),
        ('{"Data":{"Data":[{"time"', "unreadable", None, 0),
        ("[1]", "unreadable", None, 0),
        (API_ERROR, "api_error", "rate limit", 0),
        ('{"Response":"Error"}', "api_error", None, 0),
        ('{"Data":{"Data":null}}', "bad_shape", None, 0),
        ('{"Data":{"Data":{"time":1}}}', "bad_shape", None, 0),
        ('{"Data":{"Data":""}}', "bad_shape", None, 0),
        ('{"Data":"{\\"Data\\":1}"}', "empty", None, 0),
        ('{"Data":[{"Data":1}]}', "empty", None, 0),
        ('{"Data":{"data":[{}]}}', "empty", None, 0),
        ('{"Data":{"Data":[]}}', "empty", None, 0),
        (
            '{"Response":"error","Message":"m","Data":{"Data":[{},5,null]}}',
            "ok",
            None,
            3,
        ),
    ]
    responses = [
        make_price_response(response_id, body=case[0])
        for response_id, case in enumerate(cases)
    ]
    expected = [(response_id, *case[1:]) for response_id, case in enumerate(cases)]
    audit_df = audit_responses(parsed(spark, *responses))
    assert_rows(audit_df, "response_id status message bar_count", expected)


@pytest.mark.parametrize(
    "others", [[], [7, None]], ids=["objects only", "among other values"]
)
def test_invalid_field_becomes_null_without_affecting_other_fields(spark, others):
    bars = [
        {
            "time": 1709251200.9,
            "close": " 1.5 ",
            "high": 2,
            "low": "",
            "conversionType": "",
        },
        {
            "time": " 1709251200",
            "close": "NaN",
            "high": "-inf",
            "low": None,
            "conversionType": 3,
        },
        {
            "time": "12.5",
            "close": True,
            "high": [1],
            "low": "1d",
            "conversionType": {"a": [1]},
        },
        {"time": True},
        {"time": 1e15},
        {"time": None},
    ]
    expected = [
        (0, 1709251200, day(1), 1.5, 2, None, "", "low"),
        (1, 1709251200, day(1), nan, -inf, None, "3", ""),
        (2, None, None, None, None, None, '{"a":[1]}', "close,high,low,time"),
        (3, None, None, None, None, None, None, "time"),
        (4, 10**15, None, None, None, None, None, ""),
        (5, None, None, None, None, None, None, ""),
    ]
    decoded_df = decode_bars(parsed(spark, make_price_response(1, *bars, *others)))
    assert_rows(
        decoded_df,
        "bar_index time fecha close high low conversionType rejected_fields",
        expected,
    )


def test_latest_response_takes_precedence_per_partition(spark, lake, run_job):
    report = run_job(
        make_price_response(
            9, make_price_bar(1, 10), make_price_bar(2, 20), fetched_at="2024-03-02"
        ),
        make_price_response(
            2,
            make_price_bar(2, 22, 60),
            make_price_bar(2, 21),
            make_price_bar(3, 30),
            make_price_bar(3, "junk"),
        ),
        make_price_response(1, make_price_bar(3, 39), make_price_bar(4, 40)),
        make_price_response(3, make_price_bar(1, 99), coin="ETH"),
    )
    assert (
        report.bronze.partitions
        == report.silver.partitions
        == tuple(map(day, (1, 2, 3, 4)))
    )
    expected_bronze = [
        (day(1), 10),
        (day(2), 22),
        (day(2), 21),
        (day(3), 30),
        (day(3), None),
        (day(4), 40),
    ]
    assert_rows(
        read_table(spark, lake.bronze, PRICE_BRONZE_SCHEMA),
        "fecha close",
        expected_bronze,
    )
    expected_silver = [(day(1), 10), (day(2), 22), (day(3), None), (day(4), 40)]
    assert_rows(
        read_table(spark, lake.silver, PRICE_SILVER_SCHEMA),
        "fecha precio_cierre",
        expected_silver,
    )


def test_later_run_overwrites_only_affected_partitions(spark, lake, run_job):
    run_job(make_price_response(1, make_price_bar(1, 10), make_price_bar(2, 20)))
    first_day_mtimes = get_data_file_mtimes(Path(lake.silver, "fecha=2024-03-01"))
    run_job(make_price_response(2, make_price_bar(2, 21)))
    assert (
        get_data_file_mtimes(Path(lake.silver, "fecha=2024-03-01")) == first_day_mtimes
    )
    assert list_folder_names(lake.bronze) == ["fecha=2024-03-01", "fecha=2024-03-02"]
    silver_df = read_table(spark, lake.silver, PRICE_SILVER_SCHEMA)
    assert_rows(silver_df, "fecha precio_cierre", [(day(1), 10), (day(2), 21)])


def test_resumed_run_ingests_late_response_without_overwriting_newer_data(
    spark, lake, run_job
):
    newer_response = make_price_response(1, make_price_bar(2, 21))
    late_response = make_price_response(
        2, make_price_bar(1, 10), make_price_bar(2, 20), fetched_at="2024-03-02"
    )
    assert run_job(newer_response, resume=True).bronze.partitions == (day(2),)
    assert run_job(newer_response, late_response, resume=True).bronze.partitions == (
        day(1),
    )
    mtimes_before = get_data_file_mtimes(lake.bronze)
    assert (
        run_job(newer_response, late_response, resume=True).bronze.partitions == ()
        and get_data_file_mtimes(lake.bronze) == mtimes_before
    )
    assert_rows(
        read_table(spark, lake.silver, PRICE_SILVER_SCHEMA),
        "fecha precio_cierre",
        [(day(1), 10), (day(2), 21)],
    )


def test_rejected_responses_are_quarantined_once_and_not_ingested(spark, lake, run_job):
    responses = [
        make_price_response(1, body=API_ERROR),
        make_price_response(2, body="<html>"),
    ]
    for _ in range(2):
        report = run_job(*responses, quarantine_path=lake.quarantine)
    assert report.rejected == {"api_error": 1, "unreadable": 1}
    assert not Path(lake.bronze).exists() and not Path(lake.silver).exists()
    expected = [(1, "api_error", API_ERROR), (2, "unreadable", "<html>")]
    assert_rows(
        spark.read.parquet(lake.quarantine), "response_id status body", expected
    )


def test_strict_mode_fails_before_writing(lake, run_job):
    malformed_response = make_price_response(
        2, body=json.dumps({"Data": {"Data": "oops"}})
    )
    with pytest.raises(RejectedInputError, match="bad_shape"):
        run_job(
            make_price_response(1, make_price_bar(1, 10)),
            malformed_response,
            strict=True,
        )
    assert not Path(lake.bronze).exists()


def test_merge_preserves_other_pairs_and_newer_records(spark, lake):
    def merge_responses(*responses):
        return merge_all_pairs_silver(
            make_df(spark, PRICE_RESPONSES_SCHEMA, responses), lake.silver
        )

    merge_responses(
        make_price_response(1, make_price_bar(1, 10), make_price_bar(2, 20)),
        make_price_response(2, make_price_bar(2, 2), coin="ETH"),
    )
    first_day_mtimes = get_data_file_mtimes(Path(lake.silver, "fecha=2024-03-01"))
    late_merge_report = merge_responses(
        make_price_response(
            3, make_price_bar(2, 19), make_price_bar(3, 30), fetched_at="2024-03-03"
        )
    )
    assert late_merge_report.silver.partitions == (day(2), day(3))
    assert (
        get_data_file_mtimes(Path(lake.silver, "fecha=2024-03-01")) == first_day_mtimes
    )
    expected = [
        ("BTC", day(1), 10),
        ("BTC", day(2), 20),
        ("BTC", day(3), 30),
        ("ETH", day(2), 2),
    ]
    assert_rows(
        read_table(spark, lake.silver, ALL_PAIRS_SILVER_SCHEMA),
        "fsym fecha precio_cierre",
        expected,
    )
