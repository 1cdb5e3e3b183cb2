"""Tests for reading date partitions with mixed schemas or corrupt files. The corruption is synthetic."""

from math import inf, nan
from pathlib import Path

import pytest

from meterlake.errors import UnreadableFilesError
from meterlake.periods import DateRange
from meterlake.quality.files import inventory, build_scan_report
from meterlake.schemas import (
    ELECTRICITY_SILVER_SCHEMA,
    READINGS_SCHEMA,
    SENSOR_BRONZE_SCHEMA,
    SENSOR_LEGACY_SCHEMA,
)
from meterlake.sources.day_folders import scan_days, stored_days
from meterlake.sources.inputs import scan_source
from tests.support import (
    assert_rows,
    day,
    get_data_file_mtimes,
    reading,
    rows_of,
    write_day_partitions,
    write_parquet_file,
)

FIRST = "2024-03-01T10:00"
SECOND = "2024-03-02T10:00"


def test_scan_reads_mixed_double_and_string_schemas(spark, lake):
    doubles = {
        2.0: "2.0",
        -230.1: "-230.1",
        1e-4: "1.0E-4",
        1.25e7: "1.25E7",
        inf: "Infinity",
    }
    legacy_records = [reading(FIRST, number) for number in (*doubles, nan, None)]
    write_day_partitions(lake.bronze, legacy_records, SENSOR_LEGACY_SCHEMA)
    write_day_partitions(
        lake.bronze, [reading(FIRST, " 7", latitude="40"), reading(SECOND, "off")]
    )

    expected = [(day(1), text, None) for text in (*doubles.values(), "NaN", None)]
    expected += [(day(1), " 7", "40"), (day(2), "off", None)]
    assert_rows(
        scan_days(spark, lake.bronze, READINGS_SCHEMA).rows,
        "date value latitude",
        expected,
    )
    expected_numbers = [(number,) for number in (*doubles, nan, None, 7.0, None)]
    assert_rows(
        scan_days(spark, lake.bronze, ELECTRICITY_SILVER_SCHEMA).rows,
        "value",
        expected_numbers,
    )


def test_scan_supports_paths_with_spaces_and_special_characters(spark, tmp_path):
    table_path = tmp_path / "our lake 100% é"
    write_day_partitions(table_path, [reading(FIRST, 2.0)], SENSOR_LEGACY_SCHEMA)
    write_day_partitions(table_path, [reading(FIRST, "3")])
    assert_rows(
        scan_days(spark, str(table_path), READINGS_SCHEMA).rows,
        "value",
        [("2.0",), ("3",)],
    )


def test_partition_listing_does_not_treat_path_as_glob(spark, tmp_path):
    table_path = tmp_path / "lake [10:00]"
    write_day_partitions(table_path, [reading(FIRST)])
    assert stored_days(spark, str(table_path)) == [day(1)]


@pytest.fixture
def damaged(lake):
    write_day_partitions(lake.bronze, [reading(FIRST), reading(SECOND, None)])
    partition_dir = Path(lake.bronze, "date=2024-03-02")
    (valid_file,) = get_data_file_mtimes(partition_dir)
    (partition_dir / "garbage.parquet").write_bytes(b"this is no table")
    (partition_dir / "half.parquet").write_bytes(
        valid_file.read_bytes()[: valid_file.stat().st_size // 2]
    )
    write_parquet_file(partition_dir, SENSOR_LEGACY_SCHEMA, [])
    return lake.bronze


def test_unreadable_files_are_skipped_and_listed(spark, damaged):
    scan = scan_days(spark, damaged, READINGS_SCHEMA, skip_unreadable=True)
    assert [Path(path).name for path in scan.skipped_paths] == [
        "garbage.parquet",
        "half.parquet",
    ]
    expected = [(day(1), 1, 1, 0), (day(2), 1, 0, 2)]
    assert_rows(
        build_scan_report(scan), "date row_count value_count skipped_files", expected
    )


def test_inventory_lists_file_stats_in_date_order(spark, damaged):
    write_day_partitions(
        damaged, [reading("2024-03-03T10:00", 2.0)], SENSOR_LEGACY_SCHEMA
    )
    write_day_partitions(damaged, [reading("2024-03-03T11:00")] * 2)
    partition_sizes = [
        sum(
            path.stat().st_size
            for path in get_data_file_mtimes(Path(damaged, f"date={day(day_number)}"))
        )
        for day_number in (1, 2, 3)
    ]
    assert rows_of(inventory(spark, damaged)) == [
        (day(1), 1, partition_sizes[0], 1, 1, 0, False),
        (day(2), 4, partition_sizes[1], 1, 2, 2, False),
        (day(3), 2, partition_sizes[2], 3, 2, 0, True),
    ]
    assert rows_of(inventory(spark, damaged, [day(9)])) == []


def test_scan_raises_on_unreadable_files_by_default(spark, damaged):
    with pytest.raises(UnreadableFilesError, match="2 unreadable"):
        scan_days(spark, damaged, READINGS_SCHEMA)


def test_scan_prunes_partitions_outside_date_range(spark, damaged):
    assert (
        scan_days(
            spark, damaged, READINGS_SCHEMA, days=DateRange(day(1), day(1))
        ).rows.count()
        == 1
    )


def test_verify_pages_detects_corruption_despite_valid_footer(spark, lake):
    write_day_partitions(lake.bronze, [reading(FIRST), reading(SECOND)])
    (path,) = get_data_file_mtimes(Path(lake.bronze, "date=2024-03-02"))
    content = path.read_bytes()
    path.write_bytes(content[:4] + b"\xff" * 200 + content[204:])
    scan = scan_days(
        spark, lake.bronze, READINGS_SCHEMA, skip_unreadable=True, verify_pages=True
    )
    assert [Path(skipped_path).name for skipped_path in scan.skipped_paths] == [
        path.name
    ]
    assert_rows(scan.rows, "date", [(day(1),)])


def test_scan_source_requires_existing_path_and_supports_unpartitioned_table(
    spark, lake
):
    with pytest.raises(FileNotFoundError):
        scan_source(spark, lake.bronze, READINGS_SCHEMA)
    write_parquet_file(
        lake.bronze, SENSOR_BRONZE_SCHEMA, [reading(FIRST), reading(SECOND)]
    )
    assert_rows(
        scan_source(spark, lake.bronze, READINGS_SCHEMA, days=[day(2)]).rows,
        "date",
        [(day(2),)],
    )
