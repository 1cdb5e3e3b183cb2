"""Tests for micro-batch file operations: listing files, parsing partition dates and moving files."""

import time

import pytest

from meterlake import storage
from meterlake.schemas import READINGS_SCHEMA, TEXT, build_schema
from meterlake.sources.day_folders import partition_date_from_path, scan_files
from meterlake.sources.tables import create_small_df
from tests.support import (
    assert_rows,
    day,
    get_physical_plan,
    reading,
    write_parquet_file,
)


def get_file_dates(spark, paths):
    paths_df = create_small_df(
        spark, [(path,) for path in paths], build_schema(path=TEXT)
    )
    return dict(paths_df.select("path", partition_date_from_path("path")).collect())


def test_partition_date_comes_from_innermost_date_directory(spark):
    expected = {
        "file:/date=2024-03-01/bronze/date=2024-03-04/batch_id=1/a.parquet": day(4),
        "file:/bronze/date=2024-03-05/date=2024-03-06": day(5),
        "file:/bronze/update=2024-03-04/a.parquet": None,
        "file:/bronze/date=2024-02-30/a.parquet": None,
    }
    assert get_file_dates(spark, expected) == expected


def test_unpartitioned_path_is_parsed_in_linear_time(spark):
    path = "/landing" * 40_000
    start_time = time.monotonic()
    assert get_file_dates(spark, [path]) == {path: None}
    assert time.monotonic() - start_time < 30


def test_file_path_metadata_is_only_read_for_batches_with_date_partitions(
    spark, tmp_path, capsys
):
    unpartitioned = str(
        write_parquet_file(tmp_path, READINGS_SCHEMA, [reading("2024-03-04", "1")])
    )
    partitioned = str(
        write_parquet_file(
            tmp_path / "date=2024-03-06", READINGS_SCHEMA, [reading("2024-03-05", "2")]
        )
    )
    assert "file_path" not in get_physical_plan(
        scan_files(spark, [unpartitioned], READINGS_SCHEMA).rows, capsys
    )
    assert_rows(
        scan_files(spark, [unpartitioned, partitioned], READINGS_SCHEMA).rows,
        "date value",
        [(day(4), "1"), (day(6), "2")],
    )


def test_list_children_preserves_exact_names(spark, tmp_path):
    assert storage.list_children(spark, str(tmp_path)) == []
    names = [".hidden", "[a]*", "two\nlines", "unit=km%2Fh", "unit=°C, or so"]
    for name in names:
        (tmp_path / name).mkdir()
    assert storage.list_children(spark, str(tmp_path)) == names
    assert storage.list_children(spark, str(tmp_path), "[a]") == ["[a]*"]


def test_staged_files_are_moved_without_overwriting(spark, tmp_path):
    staging_dir = tmp_path / "staged"
    target_dir = tmp_path / "table" / "date=2024-03-04"
    staging_dir.mkdir()
    for name in ("a", "b", "_SUCCESS"):
        (staging_dir / name).write_text("first")
    storage.move_data_files(spark, str(staging_dir), str(target_dir))
    (staging_dir / "a").write_text("second")
    with pytest.raises(OSError, match="Could not move a"):
        storage.move_data_files(spark, str(staging_dir), str(target_dir))
    assert {file.name: file.read_text() for file in target_dir.iterdir()} == {
        "a": "first",
        "b": "first",
    }
