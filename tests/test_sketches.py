"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

from meterlake.analytics import sketches
from meterlake.queries.sensors import approx_active_entities, approx_value_quantiles
from tests.odd_tables import MALFORMED_VALUES
from tests.support import assert_rows, make_bronze_df, day, reading, rows_of, run_sql


def test_quantiles_are_within_rank_error_bounds(spark):
    rng, values_by_unit = Random(2), defaultdict(list)
    rows = [reading("2024-03-01", text) for text in MALFORMED_VALUES]
    for unit, count in (("W", 20_000), (None, 3), ("kW", 1)):
        values_by_unit[unit] = [
            round(rng.lognormvariate(3, 2), 1) for _ in range(count)
        ]
        rows += [
            reading("2024-03-01", str(value), unit=unit)
            for value in values_by_unit[unit]
        ]

    actual = rows_of(sketches.value_quantiles(make_bronze_df(spark, rows)))
    assert len(actual) == len(values_by_unit)
    for _, _, unit, count, *estimates in actual:
        sorted_values = sorted(values_by_unit[unit])
        rank_tolerance = 0.002 * count + 1
        assert count == len(sorted_values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )


def test_quantile_groups_count_all_numeric_rows_in_edge_case_tables(spark, odd_dir):
    total_rows = sum(
        count
        for (count,) in rows_of(approx_value_quantiles(spark, odd_dir), "row_count")
    )
    reference_sql = r"""
        SELECT count(*) FROM sensor_bronze
        WHERE device_class_str IN ('voltage', 'power', 'energy', 'current')
            AND regexp_full_match(value, ' *[-+]?[0-9.]+(e[0-9])? *')
    """
    assert total_rows == run_sql(reference_sql, odd_dir)[0][0].as_py()


def test_stored_sketches_roll_up_to_weeks_and_months(spark, lake):
    def make_readings(day_of_month, entity_ids):
        return [
            reading(f"2024-03-{day_of_month:02}", entity=f"e{entity_id}")
            for entity_id in entity_ids
        ]

    sketches.store_entity_sketches(
        make_bronze_df(spark, make_readings(3, [1]) + make_readings(4, range(9))),
        lake.gold,
    )
    second_batch = (
        make_readings(4, range(20_000)) + make_readings(5, range(10_000, 30_000)) * 2
    )
    sketches.store_entity_sketches(make_bronze_df(spark, second_batch), lake.gold)

    expected = {
        ("day", day(3)): (1, 1),
        ("day", day(4)): (20_000, 20_000),
        ("day", day(5)): (40_000, 20_000),
        ("week", day(4).replace(month=2, day=26)): (1, 1),
        ("week", day(4)): (60_000, 30_000),
        ("month", day(1)): (60_001, 30_000),
    }
    actual = rows_of(sketches.estimate_active_entities(spark, lake.gold))
    assert len(actual) == len(expected)
    for period, period_start, _, row_count, estimate in actual:
        expected_row_count, exact_entity_count = expected[period, period_start]
        assert (
            row_count == expected_row_count
            and abs(estimate - exact_entity_count) <= 0.05 * exact_entity_count
        )


def test_entity_counts_are_exact_at_low_cardinality(spark, odd_dir):
    reference_sql = """
        SELECT date, device_class_str, count(*), count(DISTINCT entity_id) FROM sensor_bronze
        WHERE device_class_str IN ('voltage', 'power', 'energy', 'current') AND entity_id IS NOT NULL
        GROUP BY ALL
    """
    expected = list(
        zip(*(column.to_pylist() for column in run_sql(reference_sql, odd_dir).columns))
    )
    daily_df = approx_active_entities(spark, odd_dir).where("period = 'day'")
    assert_rows(
        daily_df, "period_start device_class_str row_count entity_estimate", expected
    )
