"""Tests for per-task row counts, memory use and shuffle volume."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from meterlake import settings
from meterlake.periods import ALL_DAYS
from meterlake.plans.bronze_upkeep import compact_bronze, upsert_readings
from meterlake.plans.electricity_silver import refresh_silver
from meterlake.plans.sensor_lake import refresh_layers
from meterlake.quality.sensors import plausible_ranges
from meterlake.queries import layers, streams, upkeep
from meterlake.schemas import (
    READINGS_SCHEMA,
    SENSOR_BRONZE_SCHEMA,
    SENSOR_LEGACY_SCHEMA,
    SENSOR_REFETCH_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
)
from meterlake.sinks import partitions
from meterlake.sinks.ledger import Ledger
from meterlake.sources.tables import read_table
from tests.support import (
    assert_rows,
    parse_utc,
    make_bronze_df,
    day,
    reading,
    rows_of,
    make_series_response,
    make_df,
    write_day_partitions,
    write_parquet_file,
)

DAYS = [day(day_of_month) for day_of_month in range(1, 13)]
ROW_COUNT = 4800


def make_readings():
    """Build 100 voltage and 100 current readings per day for each of two sites."""
    return [
        reading(
            parse_utc(str(date)) + timedelta(minutes=minute),
            "2",
            f"{site}_lamp_{device_class}",
            unit,
            device_class,
        )
        for minute in range(100)
        for date in DAYS
        for site in ("h00001", "h00002")
        for device_class, unit in (("voltage", "V"), ("current", "A"))
    ]


def assert_written_without_sort(tasks):
    """Assert that write tasks with no shuffle input buffer no rows in memory."""
    assert {task.memory for task in tasks if task.written and not task.received} == {0}


@pytest.fixture
def folder(tmp_path):
    rows = make_readings()
    for start in (0, ROW_COUNT // 2):
        write_parquet_file(
            tmp_path / "sensor_bronze.parquet",
            SENSOR_BRONZE_SCHEMA,
            rows[start : start + ROW_COUNT // 2],
        )
    write_parquet_file(
        tmp_path / "sensor_legacy.parquet",
        SENSOR_LEGACY_SCHEMA,
        [reading("2024-03-01", 2.5)],
    )
    write_parquet_file(
        tmp_path / "sensor_refetch.parquet",
        SENSOR_REFETCH_SCHEMA,
        [rows[0] | {"row_id": 1}],
    )
    return str(tmp_path)


@pytest.fixture(autouse=True)
def many_days_per_task(spark, configure):
    """Make each task span many dates, with no session-level limit on concurrent file writers."""
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    configure("spark.sql.files.minPartitionNum", 1)
    configure(settings.TASK_ROWS, 200)


@pytest.mark.parametrize("entities", [480, 1])
def test_clipping_limits_rows_per_task(spark, configure, tasks_of, entities):
    configure(settings.HEAVY_GROUP_ROWS, 100)
    rows = [
        reading(
            parse_utc("2024-03-01") + timedelta(seconds=n),
            "2",
            f"e{n * entities // ROW_COUNT}",
        )
        for n in range(ROW_COUNT)
    ]
    actual, tasks = tasks_of(
        lambda: rows_of(plausible_ranges(make_bronze_df(spark, rows)), "kept_count")
    )
    assert actual == [(ROW_COUNT // entities,)] * entities
    assert max(task.received for task in tasks) <= 600


def test_compaction_shuffles_once_into_small_tasks(spark, lake, tasks_of):
    for _ in range(2):
        write_day_partitions(lake.bronze, make_readings())
    report_df, tasks = tasks_of(partial(compact_bronze, spark, lake.bronze))
    assert_rows(
        report_df, "date rows_before rows_after", [(date, 800, 400) for date in DAYS]
    )
    assert max(task.received for task in tasks) <= 600
    assert sum(task.shuffled for task in tasks) < 2.1 * ROW_COUNT


def test_erasure_does_not_sort_or_shuffle_readings(spark, folder, configure, tasks_of):
    configure("spark.sql.files.maxPartitionBytes", 256)
    report_df, tasks = tasks_of(partial(layers.site_erasure, spark, folder))
    erased_counts_df = report_df.groupBy("layer").agg(
        F.sum("rows_erased").alias("rows")
    )
    assert_rows(
        erased_counts_df,
        "layer rows",
        [("bronze", ROW_COUNT // 2), ("silver", ROW_COUNT // 2), ("gold", 24)],
    )
    assert_written_without_sort(tasks)
    assert sum(task.shuffled for task in tasks) < ROW_COUNT / 2


def test_repartitions_input_to_avoid_small_files(spark, lake):
    df = spark.range(240, numPartitions=20).withColumn("slot", F.col("id") % 12)
    partitions.append_to_partitions(
        df, lake.bronze, "slot", arrange=partitions.gathered_if_scattered
    )
    assert len(spark.read.parquet(lake.bronze).inputFiles()) == 12


def test_overlapping_writes_restore_session_config(spark, configure):
    first_context = partitions.side_by_side(spark)
    first_context.__enter__()
    with partitions.side_by_side(spark):
        first_context.__exit__(None, None, None)
        assert int(spark.conf.get(partitions.MAX_WRITERS_CONFIG_KEY)) > 32
    assert spark.conf.get(partitions.MAX_WRITERS_CONFIG_KEY, None) is None

    configure(partitions.MAX_WRITERS_CONFIG_KEY, 3)
    with partitions.side_by_side(spark):
        assert spark.conf.get(partitions.MAX_WRITERS_CONFIG_KEY) == "3"
    assert spark.conf.get(partitions.MAX_WRITERS_CONFIG_KEY) == "3"


def test_stream_join_inputs_are_written_without_sort(spark, folder, tasks_of):
    joined_df, tasks = tasks_of(partial(streams.stream_apparent_power, spark, folder))
    assert_rows(joined_df, "volt_amps", [(4,)] * (ROW_COUNT // 2))
    assert_written_without_sort(tasks)


def test_large_upsert_shuffles_existing_rows_once(
    spark, lake, at_scale, configure, tasks_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    write_day_partitions(
        lake.bronze,
        [
            *make_readings(),
            *[reading("2024-03-01", "old", None), reading("2024-03-01", "twice")] * 2,
        ],
    )
    updates_df = make_bronze_df(
        spark, [reading(str(date), "new", None) for date in DAYS]
    )
    _, tasks = tasks_of(partial(upsert_readings, updates_df, lake.bronze))
    value_counts_df = (
        read_table(spark, lake.bronze, READINGS_SCHEMA).groupBy("value").count()
    )
    assert_rows(
        value_counts_df, "value count", [("2", ROW_COUNT), ("twice", 2), ("new", 12)]
    )
    assert sum(task.shuffled for task in tasks) < 1.1 * ROW_COUNT


def test_selects_unprocessed_responses_without_shuffling_bodies(
    spark, lake, configure, tasks_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    responses_df = make_df(
        spark,
        SERIES_RESPONSES_SCHEMA,
        [make_series_response(response_id, body="{}") for response_id in (1, 2, 3)],
    )
    ledger = Ledger.inside(spark, lake.bronze)
    ledger.record(responses_df.where("response_id = 2"))
    unprocessed_rows, tasks = tasks_of(
        partial(rows_of, ledger.unprocessed(responses_df), "response_id", "body")
    )
    assert sorted(unprocessed_rows) == [(1, "{}"), (3, "{}")]
    assert sum(task.shuffled for task in tasks) == 0


def test_concurrent_runs_shuffle_table_once(spark, folder, configure, tasks_of):
    configure("spark.sql.files.maxPartitionBytes", 256)
    report_df, tasks = tasks_of(
        partial(upkeep.partition_replace_concurrent, spark, folder)
    )
    assert_rows(
        report_df,
        "run row_count whole_for_reader",
        [("3-scheduled", 1, True), *[("2-cluster", 400, True)] * 11],
    )
    assert sum(task.shuffled for task in tasks) < 1.1 * ROW_COUNT


def test_streaming_deduplication_limits_rows_per_task(spark, folder, tasks_of):
    deduplicated_df, tasks = tasks_of(
        partial(streams.stream_dedupe_readings, spark, folder)
    )
    assert deduplicated_df.count() == deduplicated_df.distinct().count() == ROW_COUNT
    assert_written_without_sort(tasks)
    assert max(task.received for task in tasks if task.shuffled) <= 600


def test_multi_day_refresh_does_not_sort_readings(spark, lake, tasks_of):
    write_day_partitions(lake.bronze, make_readings())
    report, tasks = tasks_of(partial(refresh_layers, spark, lake, DAYS))
    assert (report.silver.row_count, report.gold.partitions) == (ROW_COUNT, tuple(DAYS))
    assert_written_without_sort(tasks)


def test_refresh_skips_corrupt_file_without_sorting_readings(spark, lake, tasks_of):
    write_day_partitions(lake.bronze, make_readings())
    # Simulate a corrupt file by truncating it.
    write_parquet_file(
        f"{lake.bronze}/date={DAYS[0]}", READINGS_SCHEMA, []
    ).write_bytes(b"")
    report, tasks = tasks_of(
        partial(
            refresh_silver, spark, lake.bronze, lake.silver, ALL_DAYS, verify_pages=True
        )
    )
    assert (report.silver.row_count, len(report.skipped_files)) == (ROW_COUNT, 1)
    assert_written_without_sort(tasks)


def test_streaming_silver_does_not_sort_readings(spark, folder, tasks_of):
    silver_df, tasks = tasks_of(
        partial(streams.stream_electricity_silver, spark, folder)
    )
    assert silver_df.count() == ROW_COUNT
    assert {task.memory for task in tasks if task.written} == {0}
