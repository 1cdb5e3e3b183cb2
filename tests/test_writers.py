"""Tests for the partition writers: overwrite scope, preserved data and failure handling."""

from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake import storage, workspace
from meterlake.queries.upkeep import with_read_consistency_check
from meterlake.schemas import DATE, LONG, READINGS_SCHEMA, TEXT, build_schema
from meterlake.sinks import partitions, versioned
from meterlake.sinks.audited import AuditedWriter
from meterlake.sinks.merge import append_new, merge_partial_aggregates
from meterlake.sinks.partitions import (
    WriteReport,
    replace_partitions,
    list_staging_folders,
)
from meterlake.sources import versions
from meterlake.sources.tables import read_table, read_text_partitioned, create_small_df
from tests.support import (
    assert_rows,
    make_bronze_df,
    day,
    get_data_file_mtimes,
    list_folder_names,
    reading,
    write_day_partitions,
)

INITIAL_ROWS = [(day(1), "old"), (day(2), "old"), (day(2), "old")]


def make_bronze_df_for_days(spark, value, *days_of_month):
    return make_bronze_df(
        spark, [reading(n and f"2024-03-{n:02}T10:00", value) for n in days_of_month]
    )


def assert_table_rows(spark, path, expected):
    assert_rows(read_table(spark, path, READINGS_SCHEMA), "date value", expected)


@pytest.fixture
def path(lake):
    write_day_partitions(
        lake.bronze, [reading(f"{date}T10:00", value) for date, value in INITIAL_ROWS]
    )
    return lake.bronze


@pytest.mark.parametrize(
    "arrange",
    [partitions.gathered, partitions.as_read, partitions.dealt_out, partitions.salted],
)
def test_replaces_only_partitions_in_batch(spark, path, arrange):
    mtimes_before = get_data_file_mtimes(Path(path, "date=2024-03-01"))
    for _ in range(2):
        report = replace_partitions(
            make_bronze_df_for_days(spark, "new", 3, 2, 3, None),
            path,
            "date",
            arrange=arrange,
        )
    assert report == WriteReport((day(2), day(3)), row_count=3, dropped_rows=1)
    assert_table_rows(
        spark,
        path,
        [(day(1), "old"), (day(2), "new"), (day(3), "new"), (day(3), "new")],
    )
    assert get_data_file_mtimes(Path(path, "date=2024-03-01")) == mtimes_before
    assert list_folder_names(path) == [
        "date=2024-03-01",
        "date=2024-03-02",
        "date=2024-03-03",
    ]


def test_skewed_partition_is_split_across_tasks(spark, lake, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    day_offset = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(1 + F.col("id") % 20).cast("int")
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "date", F.date_add(F.lit(day(1)), day_offset)
    )
    replace_partitions(
        skewed_df.withColumn("noise", F.xxhash64("id")), lake.bronze, "date"
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in get_data_file_mtimes(Path(lake.bronze, "date=2024-03-01"))
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) <= 60_000 / 8


def test_single_partition_write_stores_partition_key_only_in_path(spark, path):
    replace_partitions(make_bronze_df_for_days(spark, "new", 2), path, "date")
    (data_file,) = get_data_file_mtimes(Path(path, "date=2024-03-02"))
    assert "date" not in pq.read_schema(data_file).names


@pytest.mark.parametrize("numbers", [(), (None,)])
def test_batch_without_partition_values_is_noop(spark, path, numbers):
    mtimes_before = get_data_file_mtimes(path)
    report = replace_partitions(
        make_bronze_df_for_days(spark, "new", *numbers), path, "date"
    )
    assert report == WriteReport(dropped_rows=len(numbers))
    assert get_data_file_mtimes(path) == mtimes_before


def test_failed_write_preserves_existing_rows(spark, path):
    fails_on_third_day = F.when(F.col("date") == day(3), F.raise_error("made to fail"))
    batch_df = make_bronze_df_for_days(spark, "new", 2, 3).withColumn(
        "domain", fails_on_third_day.cast("string")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        replace_partitions(batch_df, path, "date", arrange=partitions.as_read)
    assert_table_rows(spark, path, INITIAL_ROWS)


def test_retried_tasks_write_and_count_rows_exactly_once(spark, path):
    def fail_first_attempt_after_write(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Stands in for a lost executor")

    batch_df = make_bronze_df_for_days(spark, "new", 2, 3)
    flaky_df = batch_df.mapInArrow(fail_first_attempt_after_write, batch_df.schema)
    report = replace_partitions(
        flaky_df, path, "date", arrange=partitions.as_read, check_empty=False
    )
    assert report.row_count == 2
    assert_table_rows(spark, path, [(day(1), "old"), (day(2), "new"), (day(3), "new")])


def test_string_partition_keys_round_trip_without_duplicates(spark, lake):
    keys = [
        "km/h",
        "mix 1:n",
        "%",
        "%2F",
        "°C",
        "é",
        "é",
        "007",
        "W",
        "w",
        " W",
        "a=b",
        "..",
        "+",
    ]
    schema = build_schema(unit=TEXT, number=LONG)
    for run_number in (1, 2):
        batch_df = create_small_df(
            spark, [(key, run_number) for key in (*keys, "", None)], schema
        )
        report = replace_partitions(
            batch_df, lake.bronze, "unit", arrange=partitions.salted
        )
    assert (report.partitions, report.dropped_rows) == (tuple(sorted(keys)), 2)
    stored_df = read_text_partitioned(spark, lake.bronze, schema, "unit")
    assert_rows(stored_df, "unit number", [(key, 2) for key in keys])


def test_rejected_batch_stays_staged_until_next_write(spark, path):
    def reject_batch(staged_df):
        raise ValueError(f"{staged_df.count()} row looks wrong")

    other_run_staging_dir = Path(path, ".spark-staging-of-another-run")
    other_run_staging_dir.mkdir()
    writer = AuditedWriter(path, "date")
    with pytest.raises(ValueError, match="1 row"):
        writer.replace(make_bronze_df_for_days(spark, "bad", 2), audit=reject_batch)
    assert_table_rows(spark, path, INITIAL_ROWS)
    assert len(list_staging_folders(spark, path)) == 2

    assert writer.replace(make_bronze_df_for_days(spark, "new", 2)).leftovers == (
        other_run_staging_dir.name,
    )
    assert_table_rows(spark, path, [(day(1), "old"), (day(2), "new")])
    assert list_staging_folders(spark, path) == [other_run_staging_dir.name]


def test_latest_run_takes_precedence_regardless_of_publish_order(spark, lake):
    versioned.publish_days(
        make_bronze_df_for_days(spark, "first", 1, 2, 3), lake.bronze, "1"
    )
    initial_snapshot_df = versions.read_published(spark, lake.bronze, READINGS_SCHEMA)
    versioned.publish_days(make_bronze_df_for_days(spark, "third", 3), lake.bronze, "3")
    versioned.publish_days(
        make_bronze_df_for_days(spark, "second", 2, 3), lake.bronze, "2"
    )
    write_day_partitions(
        Path(lake.bronze, "run=4"), [reading("2024-03-01T10:00", "unfinished")]
    )

    latest_snapshot_df = versions.read_published(spark, lake.bronze, READINGS_SCHEMA)
    assert_rows(
        latest_snapshot_df,
        "date value",
        [(day(1), "first"), (day(2), "second"), (day(3), "third")],
    )
    assert_rows(initial_snapshot_df, "value", [("first",)] * 3)
    assert len(versions.list_superseded_partition_paths(spark, lake.bronze)) == 3
    with pytest.raises(FileExistsError):
        versioned.publish_days(
            make_bronze_df_for_days(spark, "again", 1), lake.bronze, "3"
        )


def test_reader_resolves_current_partitions_without_listing_each_run(
    spark, lake, monkeypatch
):
    for run_number in (1, 2, 3):
        versioned.publish_days(
            make_bronze_df_for_days(spark, "new", run_number),
            lake.bronze,
            str(run_number),
        )
    monkeypatch.setattr(
        versions, "stored_days", lambda *_: pytest.fail("A run was listed")
    )
    assert sorted(versions.get_current_partition_paths(spark, lake.bronze)) == [
        day(1),
        day(2),
        day(3),
    ]


def test_read_consistency_check_flags_partial_or_missing_published_partitions(spark):
    dates_df = create_small_df(
        spark,
        [(day(day_of_month),) for day_of_month in (1, 2, 3, 4)],
        build_schema(date=DATE),
    )
    read_counts_df = create_small_df(
        spark,
        [(day(1), 5, 5), (day(2), 4, 5)],
        build_schema(date=DATE, seen=LONG, written=LONG),
    )
    actual_df = with_read_consistency_check(
        dates_df, read_counts_df, [day(1), day(2), day(3)]
    )
    assert_rows(
        actual_df,
        "date whole_for_reader",
        [(day(1), True), (day(2), False), (day(3), False), (day(4), True)],
    )


def test_rejects_table_with_streaming_metadata_log(spark, path):
    Path(path, "_spark_metadata").mkdir()
    mtimes_before = get_data_file_mtimes(path)
    with pytest.raises(ValueError, match="stream's log"):
        replace_partitions(make_bronze_df_for_days(spark, "new", 2), path, "date")
    assert get_data_file_mtimes(path) == mtimes_before


@pytest.mark.parametrize(
    "status, folder, is_absent",
    [(404, "gone", True), (400, "gone", True), (400, "", False), (403, "gone", False)],
)
def test_storage_errors_are_suppressed_only_for_missing_paths(
    spark, path, monkeypatch, status, folder, is_absent
):
    target_path = storage.join(path, folder)
    original_resolve = storage._resolve
    # Simulate an error response from the object store.
    storage_error = Py4JJavaError(
        "refused", spark._jvm.java.io.IOException(f"Status Code: {status}")
    )
    mock_fs_and_path = (
        Mock(exists=Mock(side_effect=storage_error)),
        original_resolve(spark, target_path)[1],
    )
    monkeypatch.setattr(
        storage,
        "_resolve",
        lambda session, uri: (
            mock_fs_and_path if uri == target_path else original_resolve(session, uri)
        ),
    )
    with nullcontext() if is_absent else pytest.raises(Py4JJavaError):
        assert (
            not storage.exists(spark, target_path)
            and storage.list_children(spark, target_path) == []
        )


def test_replaying_partially_applied_aggregate_batch_does_not_double_count(spark, lake):
    schema = build_schema(date=DATE, total=LONG)

    def merge_batch(batch_id, *totals):
        def sum_totals(df):
            return df.groupBy("date").agg(F.sum("total").alias("total"))

        merge_partial_aggregates(
            create_small_df(spark, totals, schema),
            batch_id,
            lake.gold,
            "date",
            sum_totals,
        )

    merge_batch(0, (day(1), 1), (day(2), 1))
    merge_batch(1, (day(1), 10))
    merge_batch(1, (day(1), 10), (day(2), 10))
    assert_rows(
        read_table(spark, lake.gold, schema), "date total", [(day(1), 11), (day(2), 11)]
    )


def test_appends_only_new_keys(spark, lake, any_scale):
    key_columns = ["timestamp", "value"]
    append_new(
        make_bronze_df_for_days(spark, None, 1), lake.silver, "date", key_columns
    )
    report = append_new(
        make_bronze_df_for_days(spark, None, 1, 2), lake.silver, "date", key_columns
    )
    assert report.partitions == (day(2),)
    assert_table_rows(spark, lake.silver, [(day(1), None), (day(2), None)])


def test_intermediate_results_use_shared_root(spark):
    root = workspace.get_shared_root(spark)
    assert root == spark.conf.get(workspace.CHECKPOINT_DIR, root).rstrip("/")
    assert root in spark.sparkContext.getCheckpointDir()
    assert workspace.make_unique_path(spark, "lake").startswith(root)
