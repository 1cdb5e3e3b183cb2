"""Boundary condition tests for reports. All expected rows are calculated by hand."""

from datetime import timedelta

import pytest

from meterlake.analytics import energy, entities, power, prices, supply
from meterlake.models.lines import market_beta
from meterlake.quality.layers import repeats
from meterlake.quality.price_responses import refetch_plan
from meterlake.quality.sensors import reporting_gaps, stuck_sensors
from meterlake.quality.series_responses import corrections
from meterlake.schemas import PRICE_RESPONSES_SCHEMA, SERIES_RESPONSES_SCHEMA
from meterlake.sources.price_responses import get_latest_bars, parse_price_responses
from meterlake.sources.series_responses import parse_series_responses
from tests.support import (
    assert_rows,
    parse_utc,
    make_price_bar,
    make_bronze_df,
    day,
    make_power_series,
    make_price_response,
    reading,
    make_series_response,
    make_df,
)

MONDAY = parse_utc("2024-03-04")
MICROSECOND_IN_HOURS = 1 / 3_600_000_000
UNITS = {"power": "W", "energy": "kWh", "voltage": "V", "current": "A"}


def hour(offset):
    return MONDAY + timedelta(hours=offset)


@pytest.fixture
def sensors(spark):
    """Build bronze data from ``{hours since MONDAY: value}`` per entity. The ID suffix sets the device class."""

    def build(**series):
        device_classes = {entity: entity.rpartition("_")[2] for entity in series}
        rows = [
            reading(
                hour(offset),
                str(value),
                entity,
                UNITS[device_classes[entity]],
                device_classes[entity],
            )
            for entity, values in series.items()
            for offset, value in values.items()
        ]
        return make_bronze_df(spark, rows)

    return build


@pytest.fixture
def closes(spark):
    """Build valid daily bars from ``{day of March: closing price}`` per coin."""

    def build(**closes_by_coin):
        responses = [
            make_price_response(
                response_id,
                *(make_price_bar(*item) for item in closes_by_day.items()),
                coin=coin,
            )
            for response_id, (coin, closes_by_day) in enumerate(closes_by_coin.items())
        ]
        return prices.get_valid_daily_bars(
            get_latest_bars(
                parse_price_responses(make_df(spark, PRICE_RESPONSES_SCHEMA, responses))
            )
        )

    return build


def test_solar_totals_match_integrated_power(sensors):
    bronze_df = sensors(
        a_solar_power={10: -1000, 12: -500, 15: 0}, a_oven_power={11.5: 3000, 12.5: 0}
    )
    assert_rows(
        power.daily_energy(bronze_df),
        "entity_id kwh",
        [("a_solar_power", -3), ("a_oven_power", 3)],
    )
    columns = "site generated_kwh consumed_kwh self_used_kwh self_use_share"
    assert_rows(power.solar_self_use(bronze_df), columns, [("a", 3, 3, 1.5, 0.5)])


def test_meter_cross_check_includes_days_missing_one_sensor(sensors):
    bronze_df = sensors(
        a_oven_energy={1: 10, 2: 12, 25: 15},
        a_oven_power={1: 1000, 2: 0, 49: 500, 50: 0},
        a_lamp_power={1: 5, 2: 5},
    )
    expected = [
        ("a_oven", day(4), 2, 1, 2),
        ("a_oven", day(5), 3, None, None),
        ("a_oven", day(6), None, 0.5, None),
    ]
    assert_rows(
        energy.cross_check_meters(bronze_df),
        "device day counter_kwh power_kwh ratio",
        expected,
    )


def test_daily_energy_forward_fills_up_to_two_hours_across_midnight(sensors):
    result_df = power.daily_energy(sensors(a_power={23: 1000, 30: 500, 32: 0}))
    assert_rows(
        result_df, "day covered_seconds kwh", [(day(4), 3600, 1), (day(5), 3 * 3600, 2)]
    )


def test_appliance_run_requires_fifty_watts_and_allows_two_hour_gap(sensors):
    runs_df = power.appliance_runs(
        sensors(
            a_power={
                0: 49.999,
                1: 50,
                3: 70,
                5 + MICROSECOND_IN_HOURS: 50,
                6: 50,
                7: 49.999,
            }
        )
    )
    expected = [
        (hour(1), hour(3), 2, 60),
        (hour(5 + MICROSECOND_IN_HOURS), hour(6), 2, 50),
    ]
    assert_rows(runs_df, "started_at ended_at reading_count mean_watts", expected)


def test_weekly_profile_interpolates_median_for_even_count(sensors):
    profile_df = power.weekly_profile(
        sensors(a_power={0.1: 1, 0.2: 100, 0.3: 2, 0.4: 5})
    )
    assert_rows(
        profile_df, "weekday hour_of_day median_watts standby_watts", [(1, 0, 3.5, 1)]
    )


def test_peak_demand_breaks_ties_by_earliest_time(sensors):
    peaks_df = power.peak_demand(
        sensors(a_x_power={1: 30, 2: 50, 3: 20}, a_y_power={1.1: 20})
    )
    assert_rows(
        peaks_df, "peak_watts peak_start base_watts mean_watts", [(50, hour(1), 20, 40)]
    )


def test_refetch_plan_includes_ongoing_outages_and_invalid_closes(spark):
    closes_by_day = {1: 0, 2: 10, 3: 0, 4: -5, 5: 11}
    responses = [
        make_price_response(
            1,
            *(make_price_bar(*item) for item in closes_by_day.items()),
            fetched_at="2024-03-06",
        ),
        make_price_response(2, body="<html>", fetched_at="2024-03-09T08:00"),
        *(
            make_price_response(n, body=None, coin="ETH", fetched_at=f"2024-03-0{n}")
            for n in (7, 8)
        ),
    ]
    plan_df = refetch_plan(
        parse_price_responses(make_df(spark, PRICE_RESPONSES_SCHEMA, responses))
    )
    expected = [
        ("BTC", day(3), day(4), 2),
        ("BTC", day(6), day(9), 0),
        ("ETH", day(7), day(8), 0),
    ]
    assert_rows(plan_df, "fsym first_day last_day unusable_days", expected)


def test_counter_reset_at_midnight_counts_from_zero(sensors):
    usage_df = energy.daily_use(
        sensors(a_energy={22: 5, 24 - MICROSECOND_IN_HOURS: 7, 24: 0.5, 25: 0.5, 26: 2})
    )
    assert_rows(
        usage_df,
        "day kwh reading_count reset_count closing_kwh",
        [(day(4), 2, 2, 0, 7), (day(5), 2, 3, 1, 2)],
    )


def test_tariff_bands_change_on_the_hour_and_weekends_are_off_peak(sensors):
    counter = {
        0: 0,
        7 - MICROSECOND_IN_HOURS: 1,
        7: 3,
        17: 7,
        21 - MICROSECOND_IN_HOURS: 15,
        21: 31,
        5 * 24 + 18: 63,
    }
    expected = [("off_peak", 33, 2.64), ("standard", 18, 2.7), ("peak", 12, 3.6)]
    assert_rows(
        energy.time_of_use_cost(sensors(a_energy=counter)), "band kwh cost", expected
    )


def test_top_consumers_breaks_ties_by_entity_id(sensors):
    meters = {
        f"a_{name}_energy": {0: 0, 1: kwh} for name, kwh in zip("wxyz", (1, 1, 1, 5))
    }
    expected = [
        (1, "a_z_energy", 5 / 8),
        (2, "a_w_energy", 1 / 8),
        (3, "a_x_energy", 1 / 8),
    ]
    assert_rows(
        energy.top_consumers(sensors(**meters)), "place entity_id share", expected
    )


def test_reporting_gap_must_exceed_six_hours(sensors):
    gaps_df = reporting_gaps(
        sensors(
            a_power={0: 1, 6: 1, 12 + MICROSECOND_IN_HOURS: 1, 13: 1},
            b_power={7: 1},
            c_power={6: 1},
        )
    )
    expected = [
        ("a_power", hour(6), hour(12 + MICROSECOND_IN_HOURS), 21600.000001),
        ("c_power", hour(6), None, 7 * 3600),
    ]
    assert_rows(gaps_df, "entity_id gap_start gap_end gap_seconds", expected)


def test_stuck_sensor_requires_eight_identical_nonzero_readings(sensors):
    values = [5] * 7 + [6] * 8 + [0] * 9
    assert_rows(
        stuck_sensors(sensors(a_power=dict(enumerate(values)))),
        "started_at stuck_value",
        [(hour(7), 6)],
    )


def test_power_factor_uses_voltage_and_current_up_to_ten_minutes_old(sensors):
    bronze_df = sensors(
        a_voltage={0: 200},
        a_current={0: 2},
        a_power={0: 400, 1 / 6: -100, 1 / 6 + MICROSECOND_IN_HOURS: 1},
    )
    assert_rows(
        supply.power_factor(bronze_df),
        "watts power_factor",
        [(400, 1), (-100, 0.25), (1, None)],
    )


def test_voltage_sag_is_below_ninety_percent_of_lower_median(sensors):
    volts = [180, 179, 170, 200, 210, 210, 210, 221]
    excursions_df = supply.voltage_excursions(sensors(a_voltage=dict(enumerate(volts))))
    expected = [("sag", hour(1), 2, 170, 200), ("swell", hour(7), 1, 221, 200)]
    assert_rows(
        excursions_df,
        "kind started_at reading_count extreme_volts usual_volts",
        expected,
    )


def test_name_history_versions_reverted_names_and_breaks_ties_by_max_name(spark):
    names = [
        (0, "Lamp"),
        (1, None),
        (2, "Lamp"),
        (2, "lamp"),
        (30, "Lamp"),
        (31, "Lamp"),
    ]
    history_df = entities.name_history(
        make_bronze_df(
            spark, [reading(hour(n), friendly_name_str=name) for n, name in names]
        )
    )
    expected = [
        (1, "Lamp", hour(0), hour(2)),
        (2, "lamp", hour(2), hour(30)),
        (3, "Lamp", hour(30), None),
    ]
    assert_rows(history_df, "version friendly_name_str valid_from valid_to", expected)


def test_duplicates_conflict_when_strings_differ_or_only_one_is_null(spark):
    values_by_hour = [["1"], ["1", "1"], ["1", "1.0"], ["1", None], [None, None]]
    rows = [
        reading(hour(offset), value)
        for offset, values in enumerate(values_by_hour)
        for value in values
    ]
    columns = "row_count reading_count repeated_readings conflicting_readings"
    assert_rows(repeats(make_bronze_df(spark, rows)), columns, [(9, 5, 4, 2)])


def test_reverted_corrections_are_not_reported(spark):
    timestamps = ["2024-03-04T00:00:00Z", "2024-03-04T01:00:00Z"]
    fetches = enumerate([(1, 1), (2, 2), (1, 3)])
    responses = [
        make_series_response(response_id, make_power_series(*zip(timestamps, values)))
        for response_id, values in fetches
    ]
    result_df = corrections(
        parse_series_responses(make_df(spark, SERIES_RESPONSES_SCHEMA, responses))
    )
    assert_rows(
        result_df,
        "timestamp point_count first_value last_value",
        [(hour(1), 3, "1", "3")],
    )


def test_beta_is_two_when_price_is_market_price_squared(closes):
    market_closes = {day_number: 10 + day_number % 4 for day_number in range(1, 22)}
    squared_closes = {
        day_number: close**2 for day_number, close in market_closes.items()
    }
    betas_df = market_beta(
        closes(BTC=market_closes, ETH=squared_closes, NEW=squared_closes | {1: 0})
    )
    assert_rows(
        betas_df,
        "fsym sample_count beta correlation",
        [("BTC", 20, 1, 1), ("ETH", 20, 2, 1)],
    )


def test_missing_prices_are_forward_filled_but_excluded_from_averages(closes):
    bars_df = closes(BTC={1: 0, 2: 100, 3: -5, 5: 451})
    expected = [
        (day(2), 100, False),
        (day(3), 100, True),
        (day(4), 100, True),
        (day(5), 451, False),
    ]
    assert_rows(prices.fill_calendar(bars_df), "fecha close carried", expected)
    assert_rows(
        prices.moving_averages(bars_df), "ema_12 ema_26", [(100, 100), (154, 126)]
    )
    assert_rows(
        prices.rolling_stats(bars_df),
        "fecha daily_return",
        [(day(2), None), (day(5), None)],
    )


def test_weekly_bar_starts_on_monday_and_uses_first_non_null_open(spark):
    bars = [
        make_price_bar(3, 5) | {"open": 4, "high": 6, "low": 3, "volumefrom": 1},
        make_price_bar(4, 7) | {"high": 9, "low": 5, "volumefrom": 2},
        make_price_bar(10, 8) | {"open": 6, "high": 8, "low": 4},
        make_price_bar(11, 0) | {"open": 1, "high": 99, "low": 1, "volumefrom": 4},
    ]
    parsed = parse_price_responses(
        make_df(spark, PRICE_RESPONSES_SCHEMA, [make_price_response(1, *bars)])
    )
    expected = [
        ("week", day(4) - timedelta(7), 1, 4, 6, 3, 5, 1),
        ("week", day(4), 2, 6, 9, 4, 8, 2),
        ("month", day(1), 3, 4, 9, 3, 8, 3),
    ]
    result_df = prices.period_bars(prices.get_valid_daily_bars(get_latest_bars(parsed)))
    assert_rows(
        result_df,
        "period period_start day_count open high low close volumefrom",
        expected,
    )


def test_rolling_mean_uses_seven_calendar_days_and_drawdown_uses_full_history(closes):
    stats_df = prices.rolling_stats(closes(BTC={1: 100, 7: 50, 8: 75, 9: 187.5}))
    expected = [
        (100, None, 0),
        (75, None, -0.5),
        (62.5, None, -0.25),
        (312.5 / 3, 0.5**0.5, 0),
    ]
    assert_rows(stats_df, "mean_7d volatility_30d drawdown", expected)


def test_catalog_uses_latest_non_null_value_per_attribute(spark):
    rows = [
        (0, "W", "Lamp"),
        (1, "W", "Hall"),
        (1, "W", "Porch"),
        (30, "kW", None),
        (30, "kW", None),
    ]
    bronze_df = make_bronze_df(
        spark,
        [reading(hour(n), unit=unit, friendly_name_str=name) for n, unit, name in rows],
    )
    columns = "first_at last_at row_count day_count measurement friendly_name_str"
    assert_rows(
        entities.catalog(bronze_df), columns, [(hour(0), hour(30), 5, 2, "kW", "Porch")]
    )
