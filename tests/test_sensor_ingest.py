"""Tests for flattening sensor responses into bronze. Malformed response bodies are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterlake.errors import RejectedInputError
from meterlake.periods import lookback_window
from meterlake.plans.sensor_bronze import (
    merge_sensor_bronze,
    run_sensor_bronze,
    with_other_cells,
)
from meterlake.plans.sensor_updates import ingest_lookback, ingest_new_responses
from meterlake.quality.series_responses import audit_responses, check_point_times
from meterlake.schemas import READINGS_SCHEMA, SERIES_RESPONSES_SCHEMA
from meterlake.sources.day_folders import scan_days
from meterlake.sources.series_responses import long_cells, parse_series_responses
from tests.support import (
    assert_rows,
    parse_utc,
    day,
    get_data_file_mtimes,
    make_power_series,
    reading,
    make_series_response,
    make_df,
    write_day_partitions,
    write_parquet_file,
)

NOON = "2024-03-05T12:00:00Z"


def parsed(spark, *responses):
    return parse_series_responses(make_df(spark, SERIES_RESPONSES_SCHEMA, responses))


def read_bronze_table(spark, lake):
    return scan_days(spark, lake.bronze, READINGS_SCHEMA, keep_other_columns=True).rows


@pytest.fixture
def landed(tmp_path_factory):
    def write_responses(*responses):
        return str(
            write_parquet_file(
                tmp_path_factory.mktemp("responses"), SERIES_RESPONSES_SCHEMA, responses
            )
        )

    return write_responses


def test_cell_column_names_come_from_their_series(spark):
    response = make_series_response(
        1,
        {"name": "empty", "columns": ["only_here"]},
        {
            "name": "kWh",
            "tags": {"phase": "L1", "gone": None},
            "columns": ["v", "measurement", "tag_gone"],
            "values": [[1.0, "own", "own", "surplus"], []],
        },
        {
            "columns": ["v", "measurement", "v"],
            "values": [["first", "kept", {"b": [True], "a": 1}]],
        },
    )
    metadata_cells = [("measurement", "kWh"), ("tag_phase", "L1"), ("tag_gone", None)]
    expected = [
        (1, row_index, *cell) for row_index in (0, 1) for cell in metadata_cells
    ]
    expected += [(1, 0, "v", "1.0"), (1, 1, "v", None)]
    expected += [(2, 0, "measurement", "kept"), (2, 0, "v", '{"b":[true],"a":1}')]
    assert_rows(
        long_cells(parsed(spark, response)),
        "series_index row_index column_name cell",
        expected,
    )


def test_malformed_series_does_not_affect_other_series(spark):
    malformed_series = {"tags": [], "columns": ["time"], "values": [[NOON], "no row"]}
    responses = [
        make_series_response(1, 5, malformed_series, make_power_series((NOON, 1))),
        make_series_response(2, body="{}"),
    ]
    expected = [(1, "ok", 3, 3, 1), (2, "empty", 0, 0, 0)]
    audit_df = audit_responses(parsed(spark, *responses))
    assert_rows(
        audit_df, "response_id status series_count point_count short_rows", expected
    )


def test_bronze_has_one_string_column_per_name_in_sorted_order(spark, lake, landed):
    columns = [
        "time",
        "_time",
        "timestamp",
        "result",
        "table",
        "_start",
        "_stop",
        "date",
        "fw.build",
    ]
    multi_time_series = {
        "columns": columns,
        "values": [["t", NOON, "x", "x", 0, "x", "x", "x", 7]],
    }
    single_time_series = {
        "name": "W",
        "columns": ["time", "Señal (dBm)", "never"],
        "values": [[NOON, -60]] * 2,
    }
    source = landed(
        make_series_response(1, multi_time_series),
        make_series_response(2, single_time_series),
    )
    assert run_sensor_bronze(spark, source, lake.bronze).bronze.row_count == 3

    (path,) = get_data_file_mtimes(lake.bronze)
    schema = pq.read_schema(path)
    assert path.parent.name == "date=2024-03-05"
    assert schema.names == [
        "Señal (dBm)",
        "fw.build",
        "measurement",
        "never",
        "time",
        "timestamp",
    ]
    assert {str(field.type) for field in list(schema)[:-1]} == {"string"}
    expected = [
        (parse_utc(NOON), "fw.build=7|time=t"),
        *[(parse_utc(NOON), "Señal (dBm)=-60|measurement=W")] * 2,
    ]
    actual_df = with_other_cells(read_bronze_table(spark, lake), ["timestamp", "date"])
    assert_rows(actual_df, "timestamp other_cells", expected)


def test_preserves_ambiguous_and_special_column_names(spark, lake, landed):
    column_names = ["value", "Value", "Date", "", "a`b", "response_id", "row", "tag_x"]
    series = {
        "tags": {"X": "tag"},
        "columns": ["time", *column_names],
        "values": [[NOON, *range(8)]],
    }
    run_sensor_bronze(spark, landed(make_series_response(1, series)), lake.bronze)
    expected_cells = "=3|Date=2|Value=1|a`b=4|response_id=5|row=6|tag_X=tag|tag_x=7"
    actual_df = with_other_cells(
        read_bronze_table(spark, lake), ["timestamp", "date", "value"]
    )
    assert_rows(actual_df, "value other_cells", [("0", expected_cells)])


def test_replace_preserves_other_partitions_and_counts_invalid_timestamps(
    spark, lake, landed
):
    write_day_partitions(
        lake.bronze,
        [reading("2024-03-04T01:00", "old"), reading("2024-03-05T01:00", "old")],
    )
    source = landed(
        make_series_response(1, make_power_series((NOON, 5), ("soon", 6), (None, 7)))
    )
    report = run_sensor_bronze(spark, source, lake.bronze).bronze
    assert (report.partitions, report.row_count, report.dropped_rows) == (
        (day(5),),
        1,
        2,
    )
    assert_rows(
        read_bronze_table(spark, lake), "date value", [(day(4), "old"), (day(5), "5")]
    )


def test_max_loss_prevents_partial_fetch_from_overwriting_partition(
    spark, lake, landed
):
    write_day_partitions(
        lake.bronze, [reading("2024-03-05T01:00", "early"), reading(NOON, "old")]
    )
    source = landed(
        make_series_response(
            1, make_power_series((NOON, 5)) | {"tags": {"fw.build": "7"}}
        )
    )
    with pytest.raises(RejectedInputError):
        run_sensor_bronze(spark, source, lake.bronze, max_loss=0)
    assert_rows(read_bronze_table(spark, lake), "value", [("early",), ("old",)])
    run_sensor_bronze(spark, source, lake.bronze, max_loss=0.5)
    assert_rows(read_bronze_table(spark, lake), "value `tag_fw.build`", [("5", "7")])


def test_invalid_responses_are_quarantined_without_writing_bronze(spark, lake, landed):
    source = landed(
        make_series_response(1, body='{"error":"timeout"}'),
        make_series_response(2, body='{"series":[{"na'),
        make_series_response(3, {"columns": ["value"], "values": [[1]]}),
        make_series_response(4, body='{"series":[]}'),
    )
    report = run_sensor_bronze(
        spark, source, lake.bronze, quarantine_path=lake.quarantine
    )
    assert report.rejected == {"error": 1, "no_time": 1, "unreadable": 1}
    assert not Path(lake.bronze).exists()
    quarantined_df = spark.read.parquet(lake.quarantine).where("body is not null")
    assert_rows(quarantined_df, "response_id", [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    "response",
    [
        make_series_response(2, body="<html>"),
        make_series_response(2, make_power_series(("2024-02-30", 1))),
    ],
    ids=["unreadable", "impossible day"],
)
def test_strict_mode_fails_before_writing(spark, lake, landed, response):
    source = landed(make_series_response(1, make_power_series((NOON, 5))), response)
    with pytest.raises(RejectedInputError):
        run_sensor_bronze(spark, source, lake.bronze, strict=True)
    assert not Path(lake.bronze).exists()


def test_points_with_invalid_timestamps_are_quarantined(spark, lake):
    response = make_series_response(
        1, make_power_series((NOON, 1), (1709640000, 2), (None, 3))
    )
    check_point_times(parsed(spark, response), lake.quarantine)
    expected = [(1, "unparsable", "1709640000"), (2, "missing", None)]
    assert_rows(
        spark.read.parquet(lake.quarantine), "row_index reason time_text", expected
    )


def test_merge_preserves_earlier_rows_and_all_columns(spark, lake, landed, any_scale):
    earlier_row = reading("2024-03-05T01:00", "early", icon_str="bulb")
    write_day_partitions(
        lake.bronze,
        [reading("2024-03-04T01:00"), earlier_row, earlier_row, reading(NOON, "old")],
    )
    mtimes_before = get_data_file_mtimes(Path(lake.bronze, "date=2024-03-04"))
    source = landed(
        make_series_response(
            1, make_power_series((NOON, 8), (NOON, 9)) | {"tags": {"phase": "L1"}}
        ),
        make_series_response(
            2, make_power_series((NOON, 7)), fetched_at="2024-03-05T11:00"
        ),
    )
    for _ in range(2):
        assert merge_sensor_bronze(spark, source, lake.bronze).bronze.partitions == (
            day(5),
        )
    expected = [
        ("1", None, None),
        ("early", "bulb", None),
        ("early", "bulb", None),
        ("9", None, "L1"),
    ]
    assert_rows(read_bronze_table(spark, lake), "value icon_str tag_phase", expected)
    assert get_data_file_mtimes(Path(lake.bronze, "date=2024-03-04")) == mtimes_before


def test_lookback_window_excludes_start_and_includes_end(spark, lake, landed):
    times = ["07:00:00", "07:00:00.000001", "12:00:00", "12:00:01"]
    points = [(f"2024-03-05T{time}Z", index) for index, time in enumerate(times)]
    source = landed(
        make_series_response(
            1, make_power_series(*points), make_power_series(*points, name="state")
        ),
        make_series_response(2, body="<html>", fetched_at="2024-03-05T06:00"),
    )
    window = lookback_window(now=parse_utc(NOON))
    report = merge_sensor_bronze(
        spark, source, lake.bronze, window=window, measurements="^k?W$"
    )
    assert report.rejected == {}
    assert_rows(
        read_bronze_table(spark, lake), "measurement value", [("W", "1"), ("W", "2")]
    )


def test_cell_serialization_is_unaffected_by_malformed_series(spark):
    cells = {
        "2.0": 2.0,
        "1.23456789E7": 12345678.9,
        '{"z":1,"a":2.0}': {"z": 1, "a": 2.0},
        "[1]": "[1]",
    }
    series = {
        "tags": {"t": 2.0},
        "columns": list("abcd"),
        "values": [list(cells.values())],
    }
    malformed_series = {"tags": [], "columns": ["a"], "values": "[[1]]"}
    actual_df = long_cells(
        parsed(
            spark,
            make_series_response(1, series),
            make_series_response(2, malformed_series, series),
        )
    )
    assert_rows(
        actual_df,
        "response_id cell",
        [(response_id, text) for response_id in (1, 2) for text in (*cells, "2.0")],
    )


def test_response_with_thousands_of_columns_preserves_all_cells(spark, lake, landed):
    column_names = [f"field_{index}" for index in range(5001)]
    wide_response = make_series_response(
        1, {"columns": ["time", *column_names], "values": [[NOON, *column_names]]}
    )
    merge_sensor_bronze(spark, landed(wide_response), lake.bronze)
    (path,) = get_data_file_mtimes(lake.bronze)
    assert pq.ParquetFile(path).read(column_names).to_pylist() == [
        dict(zip(column_names, column_names))
    ]


@pytest.mark.parametrize("lookback", ["5H", "", "3000w", "9" * 30 + "d"])
def test_invalid_lookback_is_rejected_before_writing(spark, lake, landed, lookback):
    with pytest.raises(ValueError):
        ingest_lookback(
            spark,
            landed(make_series_response(1, make_power_series((NOON, 1)))),
            lake.bronze,
            parse_utc(NOON),
            lookback,
        )
    assert not Path(lake.bronze).exists()


def test_late_response_backfills_gaps_without_overwriting_newer_data(
    spark, lake, landed
):
    earlier_time = "2024-03-04T09:00:00Z"
    newer_response = make_series_response(1, make_power_series((NOON, 9)))
    late_response = make_series_response(
        2,
        make_power_series((earlier_time, 1), (NOON, 2)),
        fetched_at="2024-03-05T11:00",
    )
    ingest_new_responses(spark, landed(newer_response), lake.bronze, lake.silver)
    assert ingest_new_responses(
        spark, landed(newer_response, late_response), lake.bronze, lake.silver
    ).silver.partitions == (day(4),)
    mtimes_before = get_data_file_mtimes(Path(lake.bronze).parent)
    ingest_new_responses(
        spark, landed(newer_response, late_response), lake.bronze, lake.silver
    )
    assert get_data_file_mtimes(Path(lake.bronze).parent) == mtimes_before
    assert_rows(
        spark.read.parquet(lake.silver),
        "timestamp value",
        [(parse_utc(earlier_time), 1), (parse_utc(NOON), 9)],
    )
