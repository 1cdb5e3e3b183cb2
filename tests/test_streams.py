"""Tests for stream recovery from a crash between a batch's write and commit, followed by late data."""

import json
import os
from functools import partial
from pathlib import Path

import pytest

from meterlake.plans.electricity_silver import refresh_silver
from meterlake.schemas import (
    ALL_PAIRS_SILVER_SCHEMA,
    ELECTRICITY_SILVER_SCHEMA,
    PRICE_RESPONSES_SCHEMA,
    READINGS_SCHEMA,
    SENSOR_LEGACY_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
)
from meterlake.sources.day_folders import scan_days
from meterlake.sources.tables import read_table
from meterlake.streaming import layers, live_tables, runner
from meterlake.streaming.apparent_power import APPARENT_POWER_SCHEMA, apparent_power
from meterlake.streaming.landing import land_responses, read_response_files
from tests.support import (
    assert_rows,
    parse_utc,
    make_price_bar,
    day,
    make_power_series,
    make_price_response,
    reading,
    rows_of,
    make_series_response,
    write_day_partitions,
    write_parquet_file,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that runs a job on two batches, deleting the first commit to force a replay."""

    def run_with_replay(job, schema, first_batch, second_batch, read_stream=None):
        landing_dir = tmp_path / "landing"
        checkpoint_dir = tmp_path / "checkpoint"
        read_stream = read_stream or partial(runner.read_landing, schema=schema)

        def process_batch(records):
            write_parquet_file(landing_dir, schema, records)
            runner.run(job(read_stream(spark, str(landing_dir))), str(checkpoint_dir))

        process_batch(first_batch)
        for file_name in ("0", ".0.crc"):
            (checkpoint_dir / "commits" / file_name).unlink(missing_ok=True)
        process_batch(second_batch)

    return run_with_replay


def test_points_are_stored_exactly_once_under_schema_drift(spark, lake, feed):
    first_response = make_series_response(
        1, make_power_series(*[("2024-03-05T01:00:00Z", 1)] * 2)
    )
    tags = {"phase": "L1"} | {str(index): "x" for index in range(5001)}
    second_response = make_series_response(
        3, make_power_series(("2024-03-05T00:00:00Z", 2)) | {"tags": tags}
    )
    error_response = make_series_response(2, body='{"error":"timeout"}')
    feed(
        lambda responses_df: layers.sensor_bronze(
            responses_df, lake.bronze, lake.quarantine
        ),
        SERIES_RESPONSES_SCHEMA,
        [first_response, error_response],
        [second_response],
    )
    stored_df = scan_days(
        spark, lake.bronze, READINGS_SCHEMA, keep_other_columns=True
    ).rows
    points = sorted(rows_of(stored_df, "response_id", "value", "extra_cells"))
    actual = [(*row, json.loads(extra_cells)) for *row, extra_cells in points]
    assert actual == [
        (1, "1", {}),
        (1, "1", {}),
        (3, "2", {f"tag_{name}": value for name, value in tags.items()}),
    ]
    assert_rows(spark.read.parquet(lake.quarantine), "response_id", [(2,)])


def test_late_response_does_not_overwrite_newer_price(spark, lake, feed):
    feed(
        lambda responses_df: layers.price_silver(
            responses_df, lake.silver, lake.quarantine
        ),
        PRICE_RESPONSES_SCHEMA,
        [
            make_price_response(1, make_price_bar(2, 21)),
            make_price_response(2, body=None),
        ],
        [
            make_price_response(
                3, make_price_bar(1, 10), make_price_bar(2, 20), fetched_at="2024-03-02"
            )
        ],
    )
    stored_df = read_table(spark, lake.silver, ALL_PAIRS_SILVER_SCHEMA)
    assert_rows(stored_df, "fecha precio_cierre", [(day(1), 10), (day(2), 21)])
    assert_rows(
        spark.read.parquet(lake.quarantine), "response_id status", [(2, "unreadable")]
    )


def test_silver_preserves_existing_rows_in_partition(spark, lake, feed):
    rows = [
        reading("2024-03-05T10:00", "1"),
        reading("2024-03-05T10:00", "2", kind="door"),
    ]
    feed(
        partial(layers.electricity_silver, silver_path=lake.silver),
        READINGS_SCHEMA,
        rows,
        rows,
        runner.read_arrivals,
    )
    assert_rows(
        read_table(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA), "value", [(1,), (1,)]
    )


def test_streaming_silver_supports_legacy_files_and_batch_refresh(
    spark, lake, tmp_path
):
    write_day_partitions(
        lake.bronze, [reading("2024-03-04", 2.5)], SENSOR_LEGACY_SCHEMA
    )
    write_day_partitions(
        lake.bronze, [reading("2024-03-04", "3"), reading("2024-03-05", "4")]
    )
    runner.run(
        layers.electricity_silver(
            runner.read_arrivals(spark, lake.bronze), lake.silver
        ),
        str(tmp_path / "c"),
    )
    expected = [(day(4), 2.5), (day(4), 3), (day(5), 4)]
    assert_rows(spark.read.parquet(lake.silver), "date value", expected)

    write_day_partitions(
        lake.bronze, [reading("2024-03-05", "5"), reading("2024-03-06", "6")]
    )
    refresh_silver(spark, lake.bronze, lake.silver, [day(5), day(6)])
    assert_rows(
        spark.read.parquet(lake.silver),
        "date value",
        [*expected, (day(5), 5), (day(6), 6)],
    )


def test_deduplicates_readings_across_batches(spark, lake, feed):
    first_batch = [
        reading("2024-03-05", "5"),
        reading("2024-03-05", None, None),
        reading(None),
    ]
    second_batch = [*first_batch, reading("2024-03-05", "5.0")]
    feed(
        lambda bronze_df: layers.distinct_readings(bronze_df, lake.silver),
        READINGS_SCHEMA,
        first_batch,
        second_batch,
    )
    stored_df = read_table(spark, lake.silver, layers.READING_KEY_SCHEMA)
    assert_rows(stored_df, "value", [("5",), ("5.0",), (None,)])


def test_hourly_stats_count_late_rows_exactly_once(spark, lake, feed):
    first_batch = [reading("2024-03-05T10:00", "1"), reading("2024-03-09T00:00", "9")]
    second_batch = [reading("2024-03-05T10:59:59.999999", "4")] * 2
    feed(
        lambda bronze_df: live_tables.hourly_stats(bronze_df, lake.gold),
        READINGS_SCHEMA,
        first_batch,
        second_batch,
    )
    expected = [(parse_utc("2024-03-05T10:00"), 3, 3), (parse_utc("2024-03-09"), 1, 9)]
    stored_df = read_table(spark, lake.gold, live_tables.HOURLY_STATS_SCHEMA)
    assert_rows(stored_df, "hour_start row_count mean_value", expected)


def test_older_row_does_not_replace_latest_state(spark, lake, feed):
    first_batch = [reading("2024-03-05", None), reading("2024-03-05", "7", "b")]
    second_batch = [reading("2024-03-04", "9"), reading("2024-03-05", "10", "b")]
    feed(
        lambda bronze_df: live_tables.latest_state(bronze_df, lake.gold),
        READINGS_SCHEMA,
        first_batch,
        second_batch,
    )
    stored_df = live_tables.read_latest_state(spark, lake.gold)
    assert_rows(
        stored_df,
        "entity_id value row_count",
        [("a_lamp_power", None, 2), ("b", "7", 2)],
    )


def test_latest_state_is_written_incrementally_and_compacted_periodically(
    spark, lake, tmp_path
):
    def process_batch(value, *entities):
        write_parquet_file(
            lake.bronze,
            READINGS_SCHEMA,
            [reading(f"2024-03-0{value}", value, entity) for entity in entities],
        )
        job = live_tables.latest_state(
            runner.read_landing(spark, lake.bronze, READINGS_SCHEMA),
            lake.gold,
            compact_every=2,
        )
        runner.run(job, str(tmp_path / "checkpoint"))

    for value, entities in (("1", "abcd"), ("2", "b"), ("3", "c"), ("4", "d")):
        process_batch(value, *entities)
    assert_rows(spark.read.parquet(f"{lake.gold}/slot=1"), "entity_id", [("d",)])
    assert_rows(
        live_tables.read_latest_state(spark, lake.gold),
        "entity_id value",
        list(zip("abcd", "1234")),
    )


def test_late_row_merges_sessions_across_midnight(spark, lake, feed):
    times = ["2024-03-04T23:30", "2024-03-05T00:30", "2024-03-05T01:00:00.000001"]
    first_batch = list(map(reading, times))
    second_batch = [reading("2024-03-05T00:00")]
    feed(
        lambda bronze_df: live_tables.online_sessions(bronze_df, lake.gold),
        READINGS_SCHEMA,
        first_batch,
        second_batch,
    )
    expected = [
        (parse_utc(times[0]), parse_utc(times[1]), 3),
        (parse_utc(times[2]), parse_utc(times[2]), 1),
    ]
    assert_rows(
        live_tables.read_sessions(spark, lake.gold),
        "started_at ended_at row_count",
        expected,
    )


def test_joins_voltage_and_current_across_batches_and_midnight(spark, lake, feed):
    def make_current_reading(time, milliamps):
        return reading(time, milliamps, "a_lamp_current", "mA", "current")

    voltage_reading = reading(
        "2024-03-04T23:59:59.5", "200", "a_lamp_voltage", "V", "voltage"
    )
    first_batch = [voltage_reading, make_current_reading("2024-03-04T23:59:59", "1000")]
    second_batch = [
        make_current_reading("2024-03-05T00:00:00.5", "2000"),
        make_current_reading("2024-03-05T00:00:00.500001", "3"),
    ]
    feed(
        lambda bronze_df: apparent_power(bronze_df, lake.gold, lake.silver),
        READINGS_SCHEMA,
        first_batch,
        second_batch,
    )
    assert_rows(
        read_table(spark, lake.gold, APPARENT_POWER_SCHEMA),
        "volt_amps",
        [(200,), (400,)],
    )


def test_complete_json_files_are_ingested_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "answers"
    target_path = str(tmp_path / "responses")

    def ingest_response_file(site, body, fetched_at):
        path = Path(source_dir, f"site={site}", "answer.json")
        path.parent.mkdir(parents=True)
        path.write_text(body)
        path.with_suffix(".part").write_text("still being written")
        os.utime(path, (parse_utc(fetched_at).timestamp(),) * 2)
        responses_df = read_response_files(
            spark, str(source_dir), SERIES_RESPONSES_SCHEMA
        )
        runner.run(
            land_responses(responses_df, target_path), str(tmp_path / "checkpoint")
        )
        return site, body, parse_utc(fetched_at)

    expected = [
        ingest_response_file("007", '{\n"series": []\n}', "2024-03-05"),
        ingest_response_file("b", "{}", "2024-02-01"),
    ]
    assert_rows(
        read_table(spark, target_path, SERIES_RESPONSES_SCHEMA),
        "site body fetched_at",
        expected,
    )
