"""Compare the result of every SQL-expressible query against its DuckDB reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from meterlake.queries import (
    electricity,
    electricity_sql,
    ingest,
    ingest_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    prices,
    prices_sql,
    sensors,
    sensors_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.odd_tables import write_tables
from tests.support import LARGE_SCALE_SETTINGS, assert_matches_sql

REPORTS = {
    prices.price_response_audit: prices_sql.RESPONSE_STATUSES,
    prices.price_bars_decode: prices_sql.DECODED_BARS,
    prices.price_bar_checks: prices_sql.BAR_PROBLEMS,
    prices.price_revisions: prices_sql.CLOSE_REVISIONS,
    prices.price_calendar_fill: prices_sql.FILLED_CALENDAR,
    prices.price_period_bars: prices_sql.PERIOD_BARS,
    prices.price_rolling_stats: prices_sql.ROLLING_STATS,
    prices.price_trend_ema: prices_sql.MOVING_AVERAGES,
    prices.price_next_day_model: prices_sql.NEXT_DAY_REGRESSIONS,
    prices.price_market_beta: prices_sql.BETAS,
    prices.price_refetch_plan: prices_sql.DAYS_TO_REFETCH,
    ingest.series_response_audit: ingest_sql.RESPONSE_STATUSES,
    ingest.series_flatten_long: ingest_sql.LONG_CELLS,
    ingest.series_column_catalog: ingest_sql.COLUMN_CATALOG,
    ingest.series_time_rejects: ingest_sql.UNTIMED_POINTS,
    ingest.series_schema_drift: ingest_sql.SCHEMA_DRIFT,
    ingest.series_corrections: ingest_sql.CORRECTED_READINGS,
    ingest.fetch_coverage_gaps: ingest_sql.COVERAGE_GAPS,
    layers.layer_reconciliation: layers_sql.ROW_RECONCILIATION,
    layers.value_cast_rejects: layers_sql.INVALID_VALUES,
    layers.lookback_windows: layers_sql.LOOKBACK_WINDOW_SUMMARY,
    layers.run_date_ranges: layers_sql.DATE_RANGE_SUMMARY,
    layers.bronze_repeats: layers_sql.DUPLICATE_READINGS,
    upkeep.partition_replace_preview: upkeep_sql.REPLACE_PREVIEW,
    sensors.entity_catalog: sensors_sql.ENTITY_CATALOG,
    sensors.entity_name_history: sensors_sql.NAME_HISTORY,
    sensors.entity_lineage: sensors_sql.ENTITY_FAMILIES,
    sensors.reporting_gaps: sensors_sql.REPORTING_GAPS,
    sensors.stuck_sensors: sensors_sql.STUCK_RUNS,
    sensors.approx_chatty_entities: sensors_sql.HIGH_VOLUME_ENTITIES,
    electricity.daily_energy_use: electricity_sql.DAILY_CONSUMPTION,
    electricity.weekly_top_consumers: electricity_sql.TOP_CONSUMERS,
    electricity.energy_by_map_cell: electricity_sql.CONSUMPTION_BY_MAP_CELL,
    electricity.energy_cost_in_coin: electricity_sql.COST_IN_BTC,
    electricity.time_of_use_cost: electricity_sql.COST_BY_BAND,
    electricity.meter_cross_check: electricity_sql.COUNTER_POWER_RECONCILIATION,
    electricity.power_to_energy: electricity_sql.INTEGRATED_POWER,
    electricity.hourly_power_grid: electricity_sql.HOURLY_GRID,
    electricity.site_peak_demand: electricity_sql.PEAK_DEMAND,
    electricity.solar_self_use: electricity_sql.SELF_CONSUMPTION,
    electricity.weekly_load_profile: electricity_sql.WEEKLY_PROFILE,
    electricity.appliance_runs: electricity_sql.APPLIANCE_RUNS,
    electricity.voltage_excursions: electricity_sql.VOLTAGE_EPISODES,
    electricity.device_power_factor: electricity_sql.POWER_FACTORS,
    learning.power_anomalies: learning_sql.POWER_ANOMALIES,
    learning.temperature_load_model: learning_sql.TEMPERATURE_REGRESSIONS,
}

JOBS = {
    prices.daily_price_job: prices_sql.BTC_DAILY_SILVER,
    prices.daily_price_bronze: prices_sql.BTC_LATEST_BARS,
    prices.price_silver_all_pairs: prices_sql.ALL_PAIRS_WITH_RESPONSE,
    ingest.sensor_bronze_job: ingest_sql.FIXED_WIDTH_BRONZE,
    ingest.sensor_bronze_merge: ingest_sql.MERGED_BRONZE,
    ingest.sensor_lookback_ingest: ingest_sql.POINTS_IN_WINDOWS,
    layers.site_erasure: layers_sql.ERASED_ROWS,
    layers.electricity_silver_job: layers_sql.SILVER_IN_RANGE,
    layers.electricity_silver_weekly: layers_sql.SCHEDULED_WEEKS,
    layers.daily_aggregation_job: layers_sql.GOLD_PER_ENTITY,
    layers.sensor_lake_end_to_end: layers_sql.GOLD_FROM_RESPONSES,
    layers.layer_incremental_refresh: layers_sql.GOLD_AFTER_REPLACE,
    layers.layer_catch_up: layers_sql.GOLD_AFTER_UPSERT,
    layers.silver_stale_days: layers_sql.SILVER_DAY_STATUSES,
    upkeep.partition_replace: upkeep_sql.REPLACED_DAYS,
    upkeep.partition_replace_single_day: upkeep_sql.DAYS_AFTER_REPAIR,
    upkeep.partition_replace_text_keys: upkeep_sql.REPLACED_MEASUREMENTS,
    upkeep.partition_replace_concurrent: upkeep_sql.DAYS_AFTER_TWO_RUNS,
    upkeep.bronze_upsert: upkeep_sql.UPSERTED_READINGS,
    upkeep.bronze_schema_audit: upkeep_sql.STORED_COLUMN_TYPES,
    upkeep.scan_mixed_types: upkeep_sql.ALL_ROWS_AS_TEXT,
}

STREAMS = {
    streams.stream_sensor_bronze: streams_sql.ALL_POINTS,
    streams.stream_price_silver: prices_sql.ALL_PAIRS_WITH_FETCH_TIME,
    streams.stream_electricity_silver: streams_sql.ALL_SILVER_ROWS,
    streams.stream_dedupe_readings: streams_sql.DISTINCT_READINGS,
    streams.stream_hourly_stats: streams_sql.HOURLY_STATS,
    streams.stream_latest_state: streams_sql.LATEST_STATE,
    streams.stream_online_sessions: streams_sql.ONLINE_SESSIONS,
    streams.stream_apparent_power: streams_sql.APPARENT_POWER,
}

QUERIES = REPORTS | JOBS | STREAMS


def parametrize_queries(dataset, queries):
    """Parametrize a test over the queries for the "sample", "odd" (edge-case) or "empty" dataset."""
    cases = [pytest.param((query, dataset), id=query.__name__) for query in queries]
    return pytest.mark.parametrize("case", cases)


@pytest.fixture(scope="module")
def matched_rows(request, spark, data_dir, odd_dir, tmp_path_factory):
    """Yield a function that asserts a case matches its reference SQL and returns the row count.

    Query planning dominates the runtime and is single-threaded, so the selected cases run concurrently.
    """
    empty_dir = tmp_path_factory.mktemp("empty")
    large_scale_session = spark.newSession()
    write_tables(empty_dir, {})
    for key, value in LARGE_SCALE_SETTINGS.items():
        large_scale_session.conf.set(key, value)
    inputs = {
        "sample": (spark, data_dir),
        "odd": (large_scale_session, odd_dir),
        "empty": (spark, str(empty_dir)),
    }

    def compare_with_sql(query, dataset):
        session, input_dir = inputs[dataset]
        return assert_matches_sql(query(session, input_dir), QUERIES[query], input_dir)

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {case: pool.submit(compare_with_sql, *case) for case in cases}
        yield lambda case: futures[case].result()
        pool.shutdown(cancel_futures=True)


@parametrize_queries("sample", REPORTS)
def test_report_on_sample_tables(matched_rows, case):
    assert matched_rows(case) > 0


@parametrize_queries("odd", QUERIES)
def test_query_on_edge_case_tables_with_large_scale_settings(matched_rows, case):
    assert matched_rows(case) > 0


@parametrize_queries(
    "sample", [layers.electricity_silver_job, ingest.sensor_bronze_merge]
)
def test_job_on_sample_tables(matched_rows, case):
    assert matched_rows(case) > 0


@parametrize_queries("empty", JOBS)
def test_job_on_empty_tables(matched_rows, case):
    assert matched_rows(case) == 0
