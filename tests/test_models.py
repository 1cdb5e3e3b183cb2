"""Tests for the ML models, covering holdout accuracy and data leakage."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.models import device_classes, disaggregation, forecast, load_shapes
from meterlake.queries import learning
from meterlake.queries.scratch import read_bronze_table
from tests.support import (
    assert_rows,
    assert_same_rows,
    parse_utc,
    make_bronze_df,
    reading,
    rows_of,
)

MONDAY = parse_utc("2024-02-19")


def make_hourly_readings(entity, hour_offsets, watts_fn):
    """Build one reading per hour offset from ``MONDAY``, with the value ``watts_fn(timestamp)``."""
    timestamps = (MONDAY + timedelta(hours=hour, minutes=30) for hour in hour_offsets)
    return [reading(ts, str(watts_fn(ts)), entity) for ts in timestamps]


def test_forecast_outperforms_mean_baseline_on_holdout(spark, data_dir):
    forecast_pdf = learning.hourly_power_forecast(spark, data_dir).toPandas()
    assert set(forecast_pdf.groupby("entity_id").size()) == {168}
    assert np.isfinite(forecast_pdf.predicted_watts).all()
    model_error, baseline_error = (
        (forecast_pdf[c] - forecast_pdf.actual_watts).abs().sum()
        for c in forecast_pdf.columns[:-3:-1]
    )
    assert model_error <= 0.7 * baseline_error


def test_forecast_learns_seasonality_without_data_leakage(spark):
    def get_seasonal_watts(ts):
        return 5 if ts.weekday() >= 5 else 100 * (ts.hour >= 18)

    holdout_start = MONDAY + timedelta(weeks=2)
    rows = make_hourly_readings(
        "a_power", range(336), get_seasonal_watts
    ) + make_hourly_readings("short_power", range(47), get_seasonal_watts)
    rows += make_hourly_readings("mornings_power", range(-24 * 48, 0, 24), lambda ts: 7)
    rows += [
        reading(MONDAY + timedelta(hours=3), invalid_value, "a_power")
        for invalid_value in ("6553.5", "nan", None)
    ]
    rows += make_hourly_readings("a_power", range(336, 340), lambda ts: 9999)

    hours = [holdout_start + timedelta(hours=hour) for hour in range(168)]
    expected = [
        ("a_power", h, 9999 if h < hours[4] else None, get_seasonal_watts(h))
        for h in hours
    ]
    expected += [("mornings_power", hour, None, 7) for hour in hours]
    result_df = forecast.backtest(make_bronze_df(spark, rows), holdout_start)
    assert_rows(
        result_df, "entity_id hour_start actual_watts predicted_watts", expected
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_clusters_converge_with_inertia_at_most_peak_quarter_baseline(
    spark, request, tables
):
    tables_dir = request.getfixturevalue(tables)
    constant_readings = make_hourly_readings("even_power", range(24), lambda ts: -5)
    bronze_df = read_bronze_table(spark, tables_dir).unionByName(
        make_bronze_df(spark, constant_readings)
    )
    shapes = {
        entity: np.array(shape)
        for entity, shape in rows_of(load_shapes.daily_load_shapes(bronze_df))
    }
    assert shapes["even_power"] == pytest.approx([1 / 8] * 8)

    def compute_centroids(assignments):
        members = defaultdict(list)
        for entity, cluster_id in assignments.items():
            members[cluster_id].append(shapes[entity])
        return {
            cluster_id: np.mean(vectors, axis=0)
            for cluster_id, vectors in members.items()
        }

    result_rows = rows_of(load_shapes.cluster_shapes(bronze_df))
    centroids = compute_centroids(
        {entity: cluster for entity, _, cluster, _ in result_rows}
    )
    assert len(result_rows) == len(shapes) and set(centroids) <= {0, 1, 2, 3}
    for entity, peak_share, cluster, distance in result_rows:
        distances = {
            cluster_id: ((shapes[entity] - centroid) ** 2).sum()
            for cluster_id, centroid in centroids.items()
        }
        assert (peak_share, distance) == pytest.approx(
            (shapes[entity].max(), distances[cluster])
        )
        assert distance <= min(distances.values()) + 0.001

    peak_quarters = {
        entity: shape.reshape(4, 2).sum(axis=1).argmax()
        for entity, shape in shapes.items()
    }
    baseline_centroids = compute_centroids(peak_quarters)
    baseline_inertia = sum(
        ((shapes[entity] - baseline_centroids[quarter]) ** 2).sum()
        for entity, quarter in peak_quarters.items()
    )
    assert sum(distance for *_, distance in result_rows) <= baseline_inertia + 1e-12


def test_device_classes_are_predicted_from_other_entities(spark, data_dir):
    predictions_pdf = learning.device_class_inference(spark, data_dir).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="label")
    assert (
        len(labelled_pdf) >= 100
        and (labelled_pdf.label == labelled_pdf.predicted).mean() >= 0.9
    )
    assert (
        predictions_pdf.predicted.isin(device_classes.CLASSES).all()
        and predictions_pdf.confidence.between(0, 1).all()
    )


def test_entity_label_does_not_leak_into_its_prediction(spark):
    def predict_probe(probe_labels):
        rows = [reading(MONDAY, "230", f"v{i}", "V", " Voltage") for i in range(4)]
        rows += [reading(MONDAY, "60", f"p{i}") for i in range(4)]
        rows += [reading(MONDAY, "231", "probe", "V", label) for label in probe_labels]
        result_df = device_classes.infer_classes(make_bronze_df(spark, rows)).where(
            "entity_id = 'probe'"
        )
        return rows_of(result_df, "label", "predicted", "confidence")[0]

    unlabelled_result = predict_probe([None, " "])
    tied_result = predict_probe(["power", "door", "POWER ", "door"])
    assert (unlabelled_result[:2], tied_result[0]) == ((None, "voltage"), "other")
    assert_same_rows([tied_result[1:]], [unlabelled_result[1:]])


def test_disaggregation_recovers_appliance_loads(spark):
    load_profiles = {
        "lamps": lambda ts: 60 * (ts.hour >= 18),
        "boiler": lambda ts: 2000 * (5 <= ts.hour < 8),
        "desk": lambda ts: 150 * (9 <= ts.hour < 17 and ts.weekday() < 5),
    }
    device_counts = {"lamps": 5, "boiler": 2, "desk": 0}
    rows = [
        reading(MONDAY, "unavailable", "main_feed_power"),
        reading(MONDAY, "1", None),
    ]
    for appliance_type, watts in load_profiles.items():
        rows += make_hourly_readings(
            f"h1_hall_{appliance_type}_2_power", range(168), watts
        )

    def get_appliance_loads(ts):
        return {
            appliance_type: device_counts[appliance_type] * watts(ts)
            for appliance_type, watts in load_profiles.items()
        }

    rows += make_hourly_readings(
        "main_feed_power",
        range(168, 336),
        lambda ts: sum(get_appliance_loads(ts).values()),
    )
    result_rows = rows_of(disaggregation.disaggregate(make_bronze_df(spark, rows)))
    assert len(result_rows) == 168 * 4
    for _, hour_start, _, appliance, watts in result_rows:
        assert watts == pytest.approx(
            get_appliance_loads(hour_start).get(appliance, 0), abs=1e-6
        )


def test_sample_disaggregation_sums_to_feed_with_small_residual(spark, data_dir):
    abs_residual = F.when(
        F.col("appliance") == disaggregation.UNEXPLAINED, F.abs("watts")
    )
    hourly_pdf = (
        learning.appliance_disaggregation(spark, data_dir)
        .groupBy("hour_start", "feed_watts")
        .agg(F.sum("watts").alias("parts"), F.sum(abs_residual).alias("rest"))
        .toPandas()
    )
    assert np.allclose(hourly_pdf.parts, hourly_pdf.feed_watts)
    assert hourly_pdf.rest.sum() <= 0.3 * hourly_pdf.feed_watts.abs().sum()


def test_disaggregation_keeps_all_appliance_types_and_ignores_negative_spike(spark):
    appliance_types = ["lamps", *("x" * length for length in range(1, 31))]
    rows = make_hourly_readings(
        "h1_lamps_power",
        range(24),
        lambda ts: -999 if ts.hour == 3 else 60 * (ts.hour >= 18),
    )
    rows += [
        reading(MONDAY, "5", f"h1_{appliance_type}_power")
        for appliance_type in appliance_types[1:]
    ]
    rows += make_hourly_readings(
        "main_feed_power", range(24), lambda ts: 120 * (ts.hour >= 18)
    )
    result_df = disaggregation.disaggregate(make_bronze_df(spark, rows))
    assert set(rows_of(result_df, "appliance")) == {
        (appliance_type,)
        for appliance_type in (*appliance_types, disaggregation.UNEXPLAINED)
    }
    assert_rows(
        result_df.where("abs(watts) > 1e-6"), "appliance watts", [("lamps", 120)] * 6
    )
