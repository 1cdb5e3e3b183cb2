"""Compare deadband downsampling and sigma clipping with Python references, since SQL cannot express them."""

import math
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from meterlake.analytics.readings import POWER, extract_readings
from meterlake.analytics.thinning import POWER_DEADBAND, thin_power
from meterlake.operators import deadband
from meterlake.quality.sensors import plausible_ranges
from tests.odd_tables import generate_edge_case_readings
from tests.support import assert_same_rows, parse_utc, make_bronze_df, reading, rows_of


def get_max_per_timestamp(records, unit_factors=None):
    """Return the max value per entity, unit and timestamp. With ``unit_factors``, convert and merge power units."""
    series = defaultdict(dict)
    for row in records:
        is_number = re.fullmatch(r" *[-+]?[0-9.]+(e[0-9])? *", row["value"] or "")
        unit = row["measurement"]
        if row["entity_id"] is None or unit is None or not is_number:
            continue
        if unit_factors is None or (
            row["device_class_str"] == "power" and unit in unit_factors
        ):
            value = float(row["value"]) * (unit_factors[unit] if unit_factors else 1)
            points = series[row["entity_id"], None if unit_factors else unit]
            points[row["timestamp"]] = max(
                value, points.get(row["timestamp"], -math.inf)
            )
    return series


@pytest.fixture(scope="module")
def records():
    """Generate edge-case rows, drifting and constant loads, and outliers that need several clipping passes."""
    rng = Random(11)
    start = parse_utc("2024-03-01T18:00")
    rows = generate_edge_case_readings(rng, 1500)
    watts = 100.0
    for step in range(700):
        watts += rng.choice([-6, -0.5, 0, 4, 10, 10.0004, -10.001, 25, -25])
        rows.append(
            reading(start + timedelta(minutes=step), f"{watts:.4f}", "drift_power")
        )
    rows += [
        reading(start + timedelta(hours=hours), "7", "still_power")
        for hours in range(30)
    ]
    values = [0, 1] * 50 + [10**exponent for exponent in range(2, 7)]
    return rows + [
        reading(
            start + timedelta(minutes=minute), str(value), "nested_level", "m", None
        )
        for minute, value in enumerate(values)
    ]


def downsample_readings(records):
    samples = []
    for (entity, _), points in get_max_per_timestamp(
        records, {"W": 1, "kW": 1000}
    ).items():
        last_sample = None
        for timestamp, watts in sorted(points.items()):
            if (
                last_sample is None
                or timestamp.date() != last_sample[1].date()
                or timestamp - last_sample[1] >= timedelta(hours=4)
                or round(abs(watts - last_sample[2]), 3) > 10
            ):
                last_sample = [entity, timestamp, watts, 0]
                samples.append(last_sample)
            last_sample[3] += 1
    return list(map(tuple, samples))


def test_downsampling_matches_reference_implementation(
    spark, records, any_scale, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    assert_same_rows(
        rows_of(thin_power(make_bronze_df(spark, records))),
        downsample_readings(records),
    )


def test_downsampling_is_idempotent(spark, records):
    samples = [
        reading(timestamp, f"{watts:.4f}", entity)
        for entity, timestamp, watts, _ in downsample_readings(records)
    ]
    assert rows_of(thin_power(make_bronze_df(spark, samples)), "stands_for") == [
        (1,)
    ] * len(samples)


def test_sigma_clipping_matches_reference_implementation(spark, records, any_scale):
    expected = []
    for key, points in get_max_per_timestamp(records).items():
        values, passes = list(points.values()), 0
        while True:
            mean, max_deviation = (
                statistics.fmean(values),
                4 * statistics.pstdev(values) + 1e-6,
            )
            inliers = [value for value in values if abs(value - mean) <= max_deviation]
            if len(inliers) == len(values):
                break
            values, passes = inliers, passes + 1
        expected.append(
            (*key, len(points), len(values), passes, min(values), max(values), mean)
        )
    assert max(row[4] for row in expected) >= 5
    assert_same_rows(
        rows_of(plausible_ranges(make_bronze_df(spark, records))), expected
    )


def make_high_frequency_readings(spark, row_count, value_expr):
    """Generate readings for a single entity at 40 Hz."""
    timestamp = F.timestamp_millis(
        int(parse_utc("2024-03-01").timestamp()) * 1000 + 25 * F.col("id")
    )
    labels = {
        "entity_id": F.lit("feed_power"),
        "measurement": F.lit("W"),
        "device_class_str": F.lit("power"),
    }
    return spark.range(row_count).withColumns(
        labels | {"timestamp": timestamp, "value": value_expr.cast("string")}
    )


def test_sigma_clipping_retains_all_readings_in_large_constant_series(spark):
    result_df = plausible_ranges(
        make_high_frequency_readings(spark, 200_001, F.lit("12345678.9"))
    )
    assert rows_of(result_df) == [
        ("feed_power", "W", 200_001, 200_001, 0, *[12345678.9] * 3)
    ]


def test_smooth_series_is_downsampled_in_multiple_segments(spark):
    ramp_df = make_high_frequency_readings(spark, 400_000, F.col("id") / 100)
    segmented_df = deadband._with_segment_start(
        extract_readings(ramp_df, POWER),
        ["entity_id"],
        "timestamp",
        "watts",
        POWER_DEADBAND,
    )
    assert max(rows_of(segmented_df.groupBy("_piece").count(), "count")) == (144_000,)
    expected = [
        (index / 100, min(1001, 400_000 - index)) for index in range(0, 400_000, 1001)
    ]
    assert_same_rows(rows_of(thin_power(ramp_df), "watts", "stands_for"), expected)
