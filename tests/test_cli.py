"""Tests for the command-line interface."""

import json
from pathlib import Path

import pytest

from meterlake.cli import build_parser, execute
from meterlake.cli.options import get_session_settings
from meterlake.cli.reports import REPORTS
from meterlake.schemas import (
    PRICE_RESPONSES_SCHEMA,
    READINGS_SCHEMA,
    SENSOR_REFETCH_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
)
from meterlake.sources.tables import read_table
from tests.support import (
    assert_rows,
    make_price_bar,
    get_data_file_mtimes,
    make_power_series,
    make_price_response,
    reading,
    make_series_response,
    write_day_partitions,
    write_parquet_file,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its parsed JSON output."""

    def run_command(*args, **options):
        flags = [f"--{name}={value}" for name, value in options.items()]
        assert execute(spark, build_parser().parse_args([*args, *flags])) == 0
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "electricity-silver --bronze b --silver s --start_date 2024-02-30 --end_date 2024-03-01",
        "electricity-silver --bronze b",
        "daily-aggregation --source s --gold g --date today",
        "sensor-merge --source s --bronze b --lookback 5hours",
        "replace-days --batch b --lake l --max_loss 10",
        "--conf spark.master catch-up --lake l",
        "--store store.example.com catch-up --lake l",
        "report no-such-report --source s --output o",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(line):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args(line.split())
    assert exc_info.value.code == 2


def test_conf_options_override_store_settings():
    region_key = "spark.hadoop.fs.s3a.endpoint.region"
    line = f"--store https://store.example.com/ --conf {region_key}=north --conf a=b=c catch-up --lake l"
    session_settings = get_session_settings(build_parser().parse_args(line.split()))
    assert (
        session_settings["spark.hadoop.fs.s3a.endpoint"] == "https://store.example.com"
    )
    assert (session_settings[region_key], session_settings["a"]) == ("north", "b=c")


def test_help_describes_every_report(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in REPORTS)


def test_missing_source_prints_error_and_returns_nonzero_exit_code(spark, lake, capsys):
    argv = ["electricity-silver", "--bronze", lake.bronze, "--silver", lake.silver]
    assert execute(spark, build_parser().parse_args(argv)) == 1
    assert "No table at" in capsys.readouterr().err


def test_price_commands(run, lake, tmp_path):
    responses = [
        make_price_response(1, make_price_bar(1, 10), coin="ETH"),
        make_price_response(2, body=None, coin="ETH"),
    ]
    source = write_parquet_file(
        tmp_path / "responses", PRICE_RESPONSES_SCHEMA, responses
    )
    report = run(
        "daily-prices",
        source=source,
        bronze=lake.bronze,
        silver=lake.silver,
        coin="ETH",
    )
    assert report["rejected"] == {"unreadable": 1}
    assert report["silver"] == {
        "partitions": ["2024-03-01"],
        "row_count": 1,
        "dropped_rows": 0,
        "leftovers": [],
    }
    assert (
        run("all-pairs-prices", source=source, silver=lake.gold)["silver"]["row_count"]
        == 1
    )


def test_sensor_commands_end_to_end(spark, run, lake, tmp_path):
    points = [("2024-03-05T01:00:00Z", 60), ("2024-03-05T11:00:00Z", 70)]
    responses = [make_series_response(1, make_power_series(*points))]
    source = write_parquet_file(
        tmp_path / "responses", SERIES_RESPONSES_SCHEMA, responses
    )
    merge_result = run(
        "sensor-merge",
        "--lookback",
        source=source,
        bronze=lake.bronze,
        now="2024-03-05T12",
    )
    assert merge_result["bronze"]["row_count"] == 1
    assert (
        run("sensor-bronze", source=source, bronze=lake.bronze)["bronze"]["row_count"]
        == 2
    )

    layer_paths = {"bronze": lake.bronze, "silver": lake.silver}
    assert (
        run("electricity-silver", **layer_paths, start_date="", end_date=" ")["silver"][
            "row_count"
        ]
        == 0
    )
    assert run("backfill", **layer_paths, ledger=tmp_path / "ledger") == {
        "weeks": ["2024-03-04"]
    }
    assert (
        run("daily-aggregation", source=lake.silver, gold=lake.gold)["row_count"] == 1
    )

    output = str(tmp_path / "report")
    run(
        "report",
        "silver-freshness",
        source=lake.bronze,
        silver=lake.silver,
        output=output,
    )
    assert_rows(spark.read.parquet(output), "status stored_rows", [("current", 2)])


def test_reports_on_bronze_and_versioned_silver(spark, run, lake, tmp_path):
    def run_report(name, **options):
        run("report", name, source=lake.bronze, output=tmp_path / name, **options)
        return spark.read.parquet(str(tmp_path / name))

    write_day_partitions(
        lake.bronze, [reading("2024-03-05T01:00", value) for value in ("5", "12,5")]
    )
    date_range = {"start_date": "2024-03-05", "end_date": "2024-03-05"}
    layer_paths = {"bronze": lake.bronze, "silver": lake.silver}
    run(
        "electricity-silver",
        "--versioned",
        "--verify_pages",
        **layer_paths,
        **date_range,
    )
    assert_rows(
        run_report("silver-freshness", silver=lake.silver),
        "status stored_rows",
        [("current", 2)],
    )
    assert_rows(run_report("bronze-files"), "file_count row_count", [(1, 2)])
    assert_rows(
        run_report("value-problems"), "value reason", [("12,5", "not_a_number")]
    )


def test_maintenance_commands(spark, run, lake, tmp_path):
    write_day_partitions(
        lake.bronze, [reading("2024-03-05T01:00")] * 2 + [reading("2024-03-05T02:00")]
    )
    updates = [reading("2024-03-05T02:00", value, row_id=int(value)) for value in "98"]
    batch = write_parquet_file(tmp_path / "batch", SENSOR_REFETCH_SCHEMA, updates)

    mtimes_before = get_data_file_mtimes(lake.bronze)
    (preview,) = run("replace-days", "--dry_run", batch=batch, lake=tmp_path)["days"]
    assert (
        preview["lost_rows"] == 2 and get_data_file_mtimes(lake.bronze) == mtimes_before
    )
    run("upsert-readings", batch=batch, bronze=lake.bronze)
    assert (
        run("compact", bronze=lake.bronze, start_date="2024-03-05")["days"][0][
            "rows_after"
        ]
        == 2
    )
    assert_rows(
        read_table(spark, lake.bronze, READINGS_SCHEMA), "value", [("1",), ("9",)]
    )
    assert run("replace-days", batch=batch, lake=tmp_path)["gold"]["partitions"] == [
        "2024-03-05"
    ]
    assert run("catch-up", lake=tmp_path)["gold"]["partitions"] == []


def test_stream_commands(spark, run, lake, tmp_path):
    response_file = Path(tmp_path, "answers", "site=a", "1.json")
    response_file.parent.mkdir(parents=True)
    response_file.write_text(
        json.dumps({"series": [make_power_series(("2024-03-05T01:00:00Z", 60))]})
    )
    landing_dir = tmp_path / "responses"
    run(
        "land",
        "sensors",
        source=tmp_path / "answers",
        target=landing_dir,
        checkpoint=tmp_path / "c1",
    )
    paths = {
        "source": landing_dir,
        "target": lake.bronze,
        "quarantine": lake.quarantine,
    }
    run("stream", "sensor-bronze", **paths, checkpoint=tmp_path / "c2")
    run(
        "stream",
        "electricity-silver",
        source=lake.bronze,
        target=lake.silver,
        checkpoint=tmp_path / "c3",
    )
    assert run("daily-aggregation", source=lake.silver, gold=lake.gold)[
        "partitions"
    ] == ["2024-03-05"]
