"""Tests for the silver and gold jobs and bronze maintenance. Corrupt files are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.errors import RejectedInputError, UnreadableFilesError
from meterlake.plans import bronze_upkeep
from meterlake.plans.backfill import backfill_silver, read_ledger
from meterlake.plans.daily_gold import (
    per_class,
    per_entity,
    read_gold,
    run_daily_aggregation,
)
from meterlake.plans.electricity_silver import refresh_silver, run_electricity_silver
from meterlake.plans.erasure import erase_sites
from meterlake.plans.sensor_lake import (
    Lake,
    rebuild_stale_days,
    refresh_layers,
    replace_and_refresh,
    run_sensor_lake,
)
from meterlake.quality.layers import silver_freshness
from meterlake.queries.upkeep import bronze_compaction
from meterlake.queries.upkeep_sql import COMPACTED_DAYS
from meterlake.schemas import (
    ELECTRICITY_SILVER_SCHEMA,
    READINGS_SCHEMA,
    SENSOR_LEGACY_SCHEMA,
    SERIES_RESPONSES_SCHEMA,
)
from meterlake.sinks.partitions import replace_partitions, list_staging_folders
from meterlake.sources.day_folders import scan_days, stored_days
from meterlake.sources.footers import inspect_files
from meterlake.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_bronze_df,
    day,
    get_data_file_mtimes,
    get_physical_plan,
    make_power_series,
    reading,
    rows_of,
    make_series_response,
    make_df,
    write_day_partitions,
    write_parquet_file,
)


def make_reading_on_day(day_of_month, value="1", **overrides):
    return reading(f"2024-03-{day_of_month:02}T10:00", value, **overrides)


def read_silver_table(spark, lake):
    return read_table(spark, lake.silver, ELECTRICITY_SILVER_SCHEMA)


def write_corrupt_file(lake, day_of_month):
    Path(lake.bronze, f"date={day(day_of_month)}", "garbage.parquet").write_bytes(
        b"this is no table"
    )


def test_silver_keeps_electrical_rows_in_date_range(spark, lake):
    write_day_partitions(
        lake.bronze,
        [make_reading_on_day(2, 2.5, friendly_name=2.0), make_reading_on_day(2, nan)],
        SENSOR_LEGACY_SCHEMA,
    )
    non_electrical_rows = [
        make_reading_on_day(3, kind=device_class)
        for device_class in ("Power", "power ", "temperature", None)
    ]
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(1),
            make_reading_on_day(2, " 3e1 "),
            make_reading_on_day(3, "off"),
            make_reading_on_day(3, "off"),
            make_reading_on_day(4),
            *non_electrical_rows,
        ],
    )
    write_corrupt_file(lake, 3)
    for _ in range(2):
        report = run_electricity_silver(
            spark, lake.bronze, lake.silver, "2024-03-02", "2024-03-03"
        )

    assert (report.silver.row_count, report.silver.partitions) == (5, (day(2), day(3)))
    assert [Path(path).name for path in report.skipped_files] == ["garbage.parquet"]
    expected = [
        (day(2), 2.5, "2.0"),
        (day(2), nan, None),
        (day(2), 30, None),
        *[(day(3), None, None)] * 2,
    ]
    assert_rows(read_silver_table(spark, lake), "date value friendly_name", expected)
    assert all(
        pq.read_schema(path).names == READINGS_SCHEMA.names[:-1]
        for path in get_data_file_mtimes(lake.silver)
    )


def test_lake_supports_hadoop_only_file_systems(spark, tmp_path, capsys):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.home.link./lake", tmp_path.as_uri()
    )
    local_lake = Lake.under(str(tmp_path))
    mounted_lake = Lake.under("viewfs://home/lake")
    write_day_partitions(
        local_lake.bronze, [make_reading_on_day(2, 2.5)], SENSOR_LEGACY_SCHEMA
    )
    write_day_partitions(local_lake.bronze, [make_reading_on_day(2, "3")])
    write_corrupt_file(local_lake, 2)
    report = refresh_silver(spark, mounted_lake.bronze, mounted_lake.silver, [day(2)])
    assert report.skipped_files == (
        f"{mounted_lake.bronze}/date={day(2)}/garbage.parquet",
    )
    assert_rows(read_silver_table(spark, local_lake), "value", [(2.5,), (3,)])
    for lake in (local_lake, mounted_lake):
        files_df = inspect_files(spark, [lake.bronze], verify_pages=True)
        assert "content" not in get_physical_plan(files_df, capsys)
        assert_rows(files_df, "row_count", [(1,), (1,), (None,)])


@pytest.mark.parametrize(
    "damaged",
    [lambda content: b"", lambda content: content[:4] + b"\xff" * 200 + content[204:]],
    ids=["zero bytes", "pages"],
)
def test_corrupt_file_is_skipped_by_default_and_preserves_existing_silver(
    spark, lake, damaged
):
    write_day_partitions(lake.bronze, [make_reading_on_day(1), make_reading_on_day(2)])
    refresh_silver(spark, lake.bronze, lake.silver, [day(2)])
    (path,) = get_data_file_mtimes(Path(lake.bronze, f"date={day(2)}"))
    path.write_bytes(damaged(path.read_bytes()))
    mtimes_before = get_data_file_mtimes(lake.silver)
    with pytest.raises(UnreadableFilesError):
        refresh_silver(spark, lake.bronze, lake.silver, [day(1), day(2)], strict=True)
    with pytest.raises(UnreadableFilesError):
        refresh_layers(spark, lake, [day(1), day(2)])
    assert get_data_file_mtimes(lake.silver) == mtimes_before

    report = run_electricity_silver(spark, lake.bronze, lake.silver, today=day(4))
    assert [Path(skipped).name for skipped in report.skipped_files] == [path.name]
    assert_rows(read_silver_table(spark, lake), "date", [(day(1),), (day(2),)])


def test_extra_columns_are_ignored_regardless_of_type(spark, lake):
    write_day_partitions(lake.bronze, [make_reading_on_day(1, "5")])
    (path,) = get_data_file_mtimes(lake.bronze)
    table_with_counter = (
        pq.ParquetFile(path).read().append_column("counter", pa.array([7], pa.uint32()))
    )
    pq.write_table(
        table_with_counter.append_column("id", pa.array([bytes(16)], pa.uuid())), path
    )
    refresh_silver(spark, lake.bronze, lake.silver, [day(1)])
    assert_rows(read_silver_table(spark, lake), "value", [(5,)])


def test_site_erasure_preserves_other_partitions_and_columns(spark, lake):
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(1, entity="a_x"),
            make_reading_on_day(2, entity="a"),
            make_reading_on_day(2, entity=None, icon_str="bulb"),
        ],
    )
    write_day_partitions(
        lake.bronze, [make_reading_on_day(3, 2.5, entity="ab_x")], SENSOR_LEGACY_SCHEMA
    )
    unaffected_mtimes = get_data_file_mtimes(Path(lake.bronze, f"date={day(3)}"))
    report_df = erase_sites(spark, lake.bronze, lake.silver, lake.gold, ["a"])
    expected = [(day(1), 1, 1, 0), (day(2), 2, 1, 1), (day(3), 1, 0, 1)]
    assert_rows(report_df, "date rows_before rows_erased rows_after", expected)
    assert unaffected_mtimes.items() < get_data_file_mtimes(lake.bronze).items()
    assert stored_days(spark, lake.bronze) == [day(2), day(3)]
    remaining_df = scan_days(
        spark, lake.bronze, READINGS_SCHEMA, keep_other_columns=True
    ).rows
    assert_rows(remaining_df, "entity_id icon_str", [(None, "bulb"), ("ab_x", None)])


def test_scheduled_runs_preserve_other_weeks_and_skip_empty_weeks(spark, lake):
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(3),
            make_reading_on_day(4),
            make_reading_on_day(10),
            make_reading_on_day(11, kind="door"),
        ],
    )
    run_electricity_silver(spark, lake.bronze, lake.silver, today=day(20))
    assert not Path(lake.silver).exists()
    run_electricity_silver(spark, lake.bronze, lake.silver, today=day(10))
    previous_week_mtimes = get_data_file_mtimes(lake.silver)
    run_electricity_silver(spark, lake.bronze, lake.silver, today=day(11))
    assert previous_week_mtimes.items() < get_data_file_mtimes(lake.silver).items()
    assert_rows(
        read_silver_table(spark, lake), "date", [(day(3),), (day(4),), (day(10),)]
    )


def test_invalid_values_are_quarantined_or_fail_in_strict_mode(spark, lake):
    write_day_partitions(
        lake.bronze,
        [make_reading_on_day(4, value) for value in ("1", None, "nan", " ", "12,5")],
    )
    job_args = (spark, lake.bronze, lake.silver)
    with pytest.raises(RejectedInputError):
        run_electricity_silver(*job_args, today=day(11), strict=True)
    with pytest.raises(ValueError):
        run_electricity_silver(*job_args, "2024-03-04", "tomorrow")
    assert not Path(lake.silver).exists()

    report = run_electricity_silver(
        *job_args, today=day(11), quarantine_path=lake.quarantine
    )
    assert report.silver.row_count == 5
    expected = [(" ", "blank"), ("12,5", "not_a_number")]
    assert_rows(spark.read.parquet(lake.quarantine), "value reason", expected)


def test_single_date_gold_run_overwrites_only_that_partition(spark, lake):
    write_day_partitions(
        lake.bronze, [make_reading_on_day(1, "1"), make_reading_on_day(2, "2")]
    )
    run_daily_aggregation(spark, lake.bronze, lake.gold)
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(1, "100"),
            make_reading_on_day(2, "4"),
            make_reading_on_day(2, "inf"),
        ],
    )
    assert run_daily_aggregation(
        spark, lake.bronze, lake.gold, "2024-03-02"
    ).partitions == (day(2),)
    expected = [(day(1), 1, 1, 1), (day(2), 3, 2, 3)]
    assert_rows(
        read_gold(spark, lake.gold, per_entity),
        "date row_count numeric_count mean_value",
        expected,
    )


def test_full_pipeline_is_idempotent(spark, lake, tmp_path):
    points = [("2024-03-04T23:00:00Z", 1), ("2024-03-05T01:00:00Z", 2)]
    responses = [
        make_series_response(1, make_power_series(*points)),
        make_series_response(2, make_power_series(points[1])),
    ]
    source_path = str(
        write_parquet_file(tmp_path / "responses", SERIES_RESPONSES_SCHEMA, responses)
    )
    for _ in range(2):
        report = run_sensor_lake(spark, source_path, lake)
        assert (report.bronze.row_count, report.silver.row_count) == (2, 2)
    gold_df = read_gold(spark, lake.gold, per_class)
    assert_rows(gold_df, "date row_count mean_value", [(day(4), 1, 1), (day(5), 1, 2)])


def test_downstream_partitions_are_cleared_when_no_electrical_rows_remain(spark, lake):
    write_day_partitions(
        lake.bronze,
        [make_reading_on_day(1), make_reading_on_day(2), make_reading_on_day(3)],
    )
    refresh_layers(spark, lake, [day(1), day(2), day(3)])
    unaffected_mtimes = [
        get_data_file_mtimes(Path(layer, "date=2024-03-01"))
        for layer in (lake.silver, lake.gold)
    ]
    report = replace_and_refresh(
        make_bronze_df(
            spark, [make_reading_on_day(2, kind="door"), make_reading_on_day(3, "5")]
        ),
        lake,
    )

    assert report.emptied_days == (day(2),)
    assert_rows(
        read_silver_table(spark, lake), "date value", [(day(1), 1), (day(3), 5)]
    )
    assert_rows(
        read_gold(spark, lake.gold, per_class),
        "date mean_value",
        [(day(1), 1), (day(3), 5)],
    )
    assert unaffected_mtimes == [
        get_data_file_mtimes(Path(layer, "date=2024-03-01"))
        for layer in (lake.silver, lake.gold)
    ]


def test_rebuilds_only_stale_partitions(spark, lake):
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(1),
            make_reading_on_day(1, None, entity=None, unit=None),
            make_reading_on_day(2),
            make_reading_on_day(3),
            make_reading_on_day(4),
        ],
    )
    assert rebuild_stale_days(spark, lake).gold.partitions == (
        day(1),
        day(2),
        day(3),
        day(4),
    )
    changes = [
        make_reading_on_day(2, "7"),
        make_reading_on_day(3, "8"),
        make_reading_on_day(4, kind="door"),
        make_reading_on_day(5),
    ]
    replace_partitions(make_bronze_df(spark, changes), lake.bronze, "date")
    refresh_silver(spark, lake.bronze, lake.silver, [day(3)])

    report = rebuild_stale_days(spark, lake)
    assert (report.gold.partitions, report.emptied_days) == (
        (day(2), day(3), day(5)),
        (day(4),),
    )
    expected = [(day(1), 1), (day(1), None), (day(2), 7), (day(3), 8), (day(5), 1)]
    assert_rows(read_gold(spark, lake.gold, per_class), "date mean_value", expected)
    assert rebuild_stale_days(spark, lake).silver.partitions == ()


def test_overwrite_exceeding_max_loss_leaves_all_partitions_unchanged(spark, lake):
    hourly_readings = [reading(f"2024-03-01T0{hour}:00") for hour in range(4)]
    write_day_partitions(lake.bronze, hourly_readings)
    mtimes_before = get_data_file_mtimes(lake.bronze)
    batch_df = make_bronze_df(
        spark, [*hourly_readings[:3], make_reading_on_day(2), reading(None)]
    )
    with pytest.raises(RejectedInputError, match="lose over 20%"):
        bronze_upkeep.replace_days(batch_df, lake.bronze, max_loss=0.2)
    assert get_data_file_mtimes(
        lake.bronze
    ) == mtimes_before and not list_staging_folders(spark, lake.bronze)

    report = bronze_upkeep.replace_days(batch_df, lake.bronze, max_loss=0.25)
    assert (report.row_count, report.dropped_rows) == (4, 1)
    assert_rows(
        read_table(spark, lake.bronze, READINGS_SCHEMA),
        "date",
        [(day(1),)] * 3 + [(day(2),)],
    )


def test_versioned_silver_supports_concurrent_runs_and_gold_aggregation(spark, lake):
    def refresh(*days):
        return refresh_silver(spark, lake.bronze, lake.silver, days, versioned=True)

    write_day_partitions(
        lake.bronze,
        [make_reading_on_day(1), make_reading_on_day(2), make_reading_on_day(3)],
    )
    with ThreadPoolExecutor() as pool:
        list(pool.map(refresh, (day(1), day(3)), (day(2), day(2))))
    write_day_partitions(lake.bronze, [make_reading_on_day(3, "5")])
    refresh(day(3))

    run_daily_aggregation(spark, lake.silver, lake.gold)
    expected = [(day(1), 1, 1), (day(2), 1, 1), (day(3), 2, 3)]
    assert_rows(
        read_gold(spark, lake.gold, per_entity), "date row_count mean_value", expected
    )
    with pytest.raises(ValueError, match="is versioned"):
        refresh_silver(spark, lake.bronze, lake.silver, [day(1)])
    with pytest.raises(ValueError, match="plain day folders"):
        refresh_silver(spark, lake.bronze, lake.gold, [day(1)], versioned=True)


def test_corrupt_partition_is_not_cleared_or_rewritten(spark, lake):
    write_day_partitions(lake.bronze, [make_reading_on_day(1)])
    write_corrupt_file(lake, 1)
    mtimes_before = get_data_file_mtimes(lake.bronze)
    with pytest.raises(UnreadableFilesError):
        refresh_layers(spark, lake, [day(1)])
    with pytest.raises(UnreadableFilesError):
        bronze_upkeep.upsert_readings(
            make_bronze_df(spark, [make_reading_on_day(1, "2")]), lake.bronze
        )
    with pytest.raises(UnreadableFilesError):
        bronze_upkeep.compact_bronze(spark, lake.bronze)
    assert get_data_file_mtimes(lake.bronze) == mtimes_before


def test_backfill_resumes_after_last_completed_week(spark, lake, tmp_path):
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(3),
            make_reading_on_day(4),
            make_reading_on_day(5),
            make_reading_on_day(12, kind="door"),
            make_reading_on_day(20),
        ],
    )
    job_args = (spark, lake.bronze, lake.silver, str(tmp_path / "ledger"))

    def interrupt_second_write(df, path, partition_column, **options):
        if Path(path).exists():
            replace_partitions(
                make_bronze_df(spark, [make_reading_on_day(4)] * 3),
                path,
                partition_column,
            )
            raise KeyboardInterrupt
        return replace_partitions(df, path, partition_column, **options)

    with pytest.raises(KeyboardInterrupt):
        backfill_silver(*job_args, write=interrupt_second_write)
    completed_week_mtimes = get_data_file_mtimes(Path(lake.silver, "date=2024-03-03"))
    assert backfill_silver(*job_args) == [day(4), day(18)]
    assert backfill_silver(*job_args) == []

    assert (
        get_data_file_mtimes(Path(lake.silver, "date=2024-03-03"))
        == completed_week_mtimes
    )
    assert_rows(
        read_silver_table(spark, lake),
        "date",
        [(day(day_of_month),) for day_of_month in (3, 4, 5, 20)],
    )
    assert_rows(
        read_ledger(spark, job_args[-1]),
        "attempt rows_written",
        [(1, 1), (2, 2), (2, 1)],
    )


def test_compaction_unifies_schema_and_removes_exact_duplicates(spark, lake):
    write_day_partitions(
        lake.bronze,
        [
            make_reading_on_day(1, 2.0),
            make_reading_on_day(1, 2.0),
            make_reading_on_day(1, nan),
        ],
        SENSOR_LEGACY_SCHEMA,
    )
    for _ in range(3):
        write_day_partitions(
            lake.bronze,
            [
                make_reading_on_day(1, "2.0"),
                make_reading_on_day(1, "2"),
                make_reading_on_day(2, None),
            ],
        )
    columns = "date rows_before legacy_rows rows_after files_after"
    first_report_df = bronze_upkeep.compact_bronze(spark, lake.bronze)
    assert_rows(first_report_df, columns, [(day(1), 9, 3, 3, 1), (day(2), 3, 0, 1, 1)])
    second_report_df = bronze_upkeep.compact_bronze(spark, lake.bronze)
    assert_rows(second_report_df, columns, [(day(1), 3, 0, 3, 1), (day(2), 1, 0, 1, 1)])

    assert (
        len(
            {
                pq.read_schema(path).to_string()
                for path in get_data_file_mtimes(lake.bronze)
            }
        )
        == 1
    )
    assert_rows(
        spark.read.parquet(lake.bronze), "value", [("2.0",), ("2",), ("NaN",), (None,)]
    )


def test_compaction_matches_reference_sql_on_edge_case_tables(spark, odd_dir):
    report_df = bronze_compaction(spark, odd_dir)
    assert_matches_sql(report_df.drop("files_after"), COMPACTED_DAYS, odd_dir)
    assert min(rows_of(report_df, "files_after")) >= (1,)


def test_silver_freshness_compares_partition_contents(spark):
    bronze_df = make_bronze_df(
        spark,
        [
            make_reading_on_day(1),
            make_reading_on_day(2, latitude="5"),
            make_reading_on_day(3),
            make_reading_on_day(4, kind="door"),
        ],
    )
    silver_records = [
        make_reading_on_day(1, 1.0),
        make_reading_on_day(2, 1.0, longitude="5"),
        make_reading_on_day(4, 1.0),
    ]
    result_df = silver_freshness(
        bronze_df, make_df(spark, ELECTRICITY_SILVER_SCHEMA, silver_records)
    )
    expected = [
        (day(1), "current"),
        (day(2), "stale"),
        (day(3), "missing"),
        (day(4), "orphaned"),
    ]
    assert_rows(result_df, "date status", expected)
