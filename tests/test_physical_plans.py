"""Tests that physical plans prune scans, minimise shuffles and avoid collecting all rows."""

import re

import pytest

from meterlake.periods import DateRange
from meterlake.plans.electricity_silver import build_electricity_silver
from meterlake.queries import electricity as reports
from meterlake.queries import ingest, layers, prices, sensors
from meterlake.schemas import ELECTRICITY_SILVER_SCHEMA
from meterlake.sinks import merge
from meterlake.sources.inputs import scan_source
from tests.support import (
    make_bronze_df,
    day,
    get_physical_plan,
    reading,
    write_day_partitions,
)


def count(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_silver_uses_single_pruned_scan_without_shuffle(spark, lake, capsys):
    write_day_partitions(
        lake.bronze, [reading(f"2024-03-0{day_of_month}") for day_of_month in (1, 2, 3)]
    )
    scan = scan_source(
        spark, lake.bronze, ELECTRICITY_SILVER_SCHEMA, days=DateRange(day(2), day(3))
    )
    plan = get_physical_plan(build_electricity_silver(scan.rows), capsys)
    assert (count(plan, "Scan parquet"), count(plan, "Exchange")) == (1, 0)
    assert "PushedFilters: [In(device_class_str" in plan and "forecast_str" not in plan
    assert len(scan.rows.inputFiles()) == 2


def test_power_reports_prune_columns_and_push_down_filters(spark, data_dir, capsys):
    plan = get_physical_plan(reports.power_to_energy(spark, data_dir), capsys)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(read_schema.split(",")) == 5
    assert "EqualTo(device_class_str,power)" in plan and "In(measurement" in plan


@pytest.mark.parametrize("query", [prices.price_period_bars, ingest.series_corrections])
def test_response_body_is_parsed_once(spark, data_dir, capsys, query):
    assert (
        get_physical_plan(query(spark, data_dir), capsys).count("StructField(misfit,")
        == 1
    )


def test_price_bars_are_deduplicated_before_shuffle(spark, data_dir, capsys):
    assert "row_number(), 1, Partial" in get_physical_plan(
        prices.price_rolling_stats(spark, data_dir), capsys
    )


@pytest.mark.parametrize(
    "query",
    [
        layers.lookback_windows,
        layers.run_date_ranges,
        reports.device_power_factor,
        reports.energy_cost_in_coin,
        sensors.reporting_gaps,
        ingest.fetch_coverage_gaps,
    ],
)
def test_range_joins_are_equi_joins(spark, data_dir, capsys, query):
    plan = get_physical_plan(query(spark, data_dir), capsys)
    assert (
        count(plan, "CartesianProduct") == count(plan, "BroadcastNestedLoopJoin") == 0
    )


@pytest.mark.parametrize(
    "query, column",
    [(layers.lookback_windows, "timestamp"), (layers.run_date_ranges, "date")],
)
def test_dry_runs_push_down_requested_range(spark, data_dir, capsys, query, column):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*", get_physical_plan(query(spark, data_dir), capsys)
        )
    )
    assert (
        f"GreaterThanOrEqual({column}," in pushed_filters
        and f"LessThanOrEqual({column}," in pushed_filters
    )


def test_append_new_pushes_down_batch_timestamp_range(spark, lake, capsys, monkeypatch):
    write_day_partitions(lake.silver, [reading("2024-03-01T03:00")])
    monkeypatch.setattr(
        merge,
        "append_to_partitions",
        lambda df, *_, **__: get_physical_plan(df, capsys),
    )
    plan = merge.append_new(
        make_bronze_df(spark, [reading("2024-03-01T10:30")]),
        lake.silver,
        "date",
        ["timestamp"],
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp,.*LessThanOrEqual\(timestamp,",
        plan,
    )
