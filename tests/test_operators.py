"""Tests comparing the skew-safe operators with per-key Python reference implementations."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, pairwise
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterlake import settings
from meterlake.operators.components import connected_components
from meterlake.operators.kmeans import k_means
from meterlake.operators.latest import latest_per_key
from meterlake.operators.lookup import Lookup
from meterlake.operators.ranks import lower_middle, apply_with_ranker, with_ordinal
from meterlake.operators.runs import collapse_runs
from meterlake.operators.skew import transform_by_group_size
from meterlake.operators.timeline import (
    SLICE_COLUMN,
    forward_fill,
    find_gaps,
    with_time_slice,
    with_position,
    with_previous,
)
from meterlake.schemas import DOUBLE, TIMESTAMP, LONG, TEXT, build_schema
from meterlake.sources.tables import create_small_df
from tests.support import assert_rows, parse_utc, get_physical_plan, rows_of

TIMELINE_SCHEMA = build_schema(key=TEXT, time=TIMESTAMP, value=DOUBLE)


@pytest.fixture(scope="module")
def timelines():
    """Return ordered ``(time, value)`` pairs per key, starting before the Unix epoch and skewed to one hot key."""
    rng, series = Random(3), defaultdict(list)
    for key, length in {"hot": 600, "few": 20, "one": 1}.items():
        ts, value = parse_utc("1969-12-31T12:00"), 1.0
        for _ in range(length):
            ts += timedelta(minutes=rng.choice([1, 1, 5, 10, 30, 60, 200]))
            value = rng.choice(
                [value] * 4 + [None, 1.0, 2.0, -1e300, 230.0 + rng.random()]
            )
            series[key].append((ts, value))
    return series


@pytest.fixture
def rows(spark, timelines):
    records = [(key, *point) for key, points in timelines.items() for point in points]
    Random(4).shuffle(records)
    return create_small_df(spark, records, TIMELINE_SCHEMA)


@pytest.mark.parametrize(
    "cores, seconds", [(1, 86400), (8, 28800), (4000, 64), (10**6, 1)]
)
def test_time_slice_width_decreases_with_parallelism(cores, seconds):
    stub_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(defaultParallelism=cores)
    )
    assert settings.slice_seconds(stub_session) == seconds


def test_hot_key_time_slices_do_not_exceed_average_rows_per_core(spark):
    seconds_df = spark.range(86_400).withColumn("time", F.timestamp_seconds("id"))
    hot_key_df = seconds_df.where(F.col("id") % 3 == 0)
    (max_slice_rows,) = (
        with_time_slice(hot_key_df, "time")
        .groupBy(SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_slice_rows <= math.ceil(86_400 / spark.sparkContext.defaultParallelism)


def test_only_groups_above_skew_threshold_use_heavy_transform(rows, at_scale):
    def tag_with(strategy):
        return lambda df: df.withColumn("way", F.lit(strategy))

    tagged_df = transform_by_group_size(
        rows, ["key"], light=tag_with("light"), heavy=tag_with("heavy")
    )
    expected = [("hot", "heavy", 600), ("few", "light", 20), ("one", "light", 1)]
    assert_rows(tagged_df.groupBy("key", "way").count(), "key way count", expected)


def test_with_previous_crosses_time_slice_boundaries(rows, timelines, any_scale):
    expected = [
        (key, ts, previous_point and previous_point[0])
        for key, points in timelines.items()
        for previous_point, (ts, _) in pairwise([None, *points])
    ]
    assert_rows(
        with_previous(rows, ["key"], ["time"], ["time"]),
        "key time previous.time",
        expected,
    )


def test_with_position_adds_row_number_and_next_timestamp(rows, timelines, any_scale):
    expected = [
        (key, ts, position, next_point and next_point[0])
        for key, points in timelines.items()
        for position, ((ts, _), next_point) in enumerate(
            pairwise([*points, None]), start=1
        )
    ]
    assert_rows(
        with_position(rows, ["key"], "time"), "key time position next_at", expected
    )


def test_gaps_are_strictly_longer_than_threshold(rows, timelines):
    expected = [
        (key, ts, next_point and next_point[0])
        for key, points in timelines.items()
        for (ts, _), next_point in pairwise([*points, None])
        if next_point is None or next_point[0] - ts > timedelta(minutes=30)
    ]
    assert_rows(
        find_gaps(rows, ["key"], "time", 1800), "key paused_at resumed_at", expected
    )


def test_forward_fill_respects_max_age(rows, timelines, any_scale):
    def get_fill_value(points, as_of):
        cutoff = as_of - timedelta(minutes=30)
        recent_values = [
            value for ts, value in points if cutoff <= ts <= as_of and value is not None
        ]
        return recent_values[-1] if recent_values else None

    expected = [
        (key, ts, get_fill_value(points, ts))
        for key, points in timelines.items()
        for ts, _ in points
    ]
    assert_rows(
        forward_fill(rows, ["key"], "time", ["value"], 1800), "key time value", expected
    )


def test_runs_end_at_value_changes_nulls_and_gaps(rows, timelines, any_scale):
    expected = []
    for key, points in timelines.items():
        for value, group in groupby(points, key=lambda point: point[1]):
            runs = []
            for ts, _ in group:
                if not runs or ts - runs[-1][-1] > timedelta(hours=1):
                    runs.append([])
                runs[-1].append(ts)
            long_runs = [run for run in runs if len(run) >= 3 and value is not None]
            expected += [(key, value, run[0], run[-1], len(run)) for run in long_runs]
    result_df = collapse_runs(
        rows, ["key"], "time", "value", max_pause_seconds=3600, min_rows=3
    )
    assert_rows(result_df, "key value started_at ended_at row_count", expected)


def test_order_statistics_are_exact(rows, timelines, any_scale):
    def add_order_statistics(df, ranker):
        return ranker(
            df, ["key"], "value", middle=lower_middle, last=lambda count: count
        )

    expected = []
    for key, points in timelines.items():
        values = sorted(value for _, value in points if value is not None)
        median_and_max = (
            (values[math.ceil(len(values) / 2) - 1], values[-1])
            if values
            else (None, None)
        )
        expected += [(key, *median_and_max)] * len(points)
    assert_rows(
        apply_with_ranker(rows, ["key"], lambda df: df, add_order_statistics),
        "key middle last",
        expected,
    )


def test_ordinals_are_contiguous_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    words = [f"{letter}{i}" for letter in "aZ_é😀" for i in range(30)]
    ranked_df = with_ordinal(
        create_small_df(spark, [(word,) for word in words], build_schema(word=TEXT)),
        "word",
    )
    assert_rows(ranked_df, "ordinal word", list(enumerate(sorted(words), start=1)))


def test_latest_per_key_treats_null_keys_as_equal(spark):
    records = [(None, 1, "old"), (None, 2, "new"), ("a", 5, None), ("a", 4, "older")]
    versions_df = create_small_df(
        spark, records, build_schema(key=TEXT, arrival=LONG, value=TEXT)
    )
    latest_df = latest_per_key(versions_df, ["key"], ["arrival"])
    assert_rows(latest_df, "key value", [(None, "new"), ("a", None)])


@pytest.mark.parametrize(
    "how, count", [("inner", 600), ("left", 621), ("left_anti", 21)]
)
def test_lookup_join_row_count_is_independent_of_scale(
    spark, rows, any_scale, how, count
):
    lookup_df = create_small_df(
        spark, [("hot", "x"), ("absent", "y")], build_schema(key=TEXT, note=TEXT)
    )
    assert Lookup.of(lookup_df, ["key"]).attach(rows, how).count() == count


def test_lookup_with_large_strings_is_not_broadcast(spark, rows, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for length, is_broadcast in ((100, True), (40_000_000, False)):
        lookup_df = spark.range(1).select(
            F.lit("hot").alias("key"), F.repeat(F.lit("x"), length)
        )
        joined_df = Lookup.of(lookup_df, ["key"]).attach(rows)
        assert (
            "BroadcastExchange" in get_physical_plan(joined_df, capsys)
        ) == is_broadcast


def test_connected_components_handles_long_chains_and_hubs(spark, any_scale):
    rng = Random(5)
    chain = [f"a_{i:02}" for i in range(40)]
    rng.shuffle(chain)
    records = [
        ("a", node, f"link {i + step}")
        for i, node in enumerate(chain)
        for step in (0, 1)
    ]
    records += [("b", f"b_{i:02}", "link 1") for i in range(30)]
    records += [("b", "b_alone", None), ("b", "b_apart", None), ("c", "c_1", "link 1")]
    memberships_df = create_small_df(
        spark, records, build_schema(scope=TEXT, node=TEXT, label=TEXT)
    )

    expected = [(node, "a_00") for node in chain] + [
        (f"b_{i:02}", "b_00") for i in range(30)
    ]
    expected += [(node, node) for node in ("b_alone", "b_apart", "c_1")]
    assert_rows(connected_components(memberships_df), "node component", expected)


def test_k_means_populates_initially_empty_clusters(spark):
    coordinates = [
        (centroid + offset,)
        for centroid in (0.0, 10.0, 50.0)
        for offset in (-1.0, 0.0, 1.0)
    ]
    points_df = create_small_df(spark, coordinates, build_schema(x=DOUBLE)).withColumn(
        "vector", F.array("x")
    )
    result_rows = rows_of(
        k_means(points_df, "vector", 1, [F.lit(0)], 3, 1e-9), "x", "cluster", "distance"
    )
    assert len({(round(x, -1), cluster) for x, cluster, _ in result_rows}) == 3
    assert len({cluster for _, cluster, _ in result_rows}) == 3
    assert sum(distance for *_, distance in result_rows) == pytest.approx(6)
