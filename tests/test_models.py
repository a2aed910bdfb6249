"""Test models for holdout accuracy, data leakage, and detection of injected patterns."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from airshed.analytics.measures import with_parameter_codes
from airshed.models.daily_cycles import cluster_stations, compute_daily_profiles
from airshed.models.drift import score_sensors
from airshed.models.forecast import forecast_next_day
from airshed.models.imputation import impute_pm25
from airshed.models.training import MODEL_SCORES
from airshed.operators.kmeans import with_clusters
from airshed.operators.regression import fit_huber
from airshed.queries import estimates
from airshed.queries.shared_sql import FACTS_WITH_PARAMETERS, HOUR, USABLE
from airshed.sources.export import read_export
from airshed.tables import DIM_LOCATION, DIM_PARAMETER, FACT
from tests.support import (
    assert_same_rows,
    parse_utc,
    frame,
    run_sql,
    group_by_label,
    collect_sorted,
)


def make_facts(spark, readings):
    """Build facts for one parameter from synthetic ``(location, hour offset, value)`` tuples."""
    rows = []
    for fact_id, (location, hour_offset, value) in enumerate(readings):
        timestamp = parse_utc("2025-01-01T00:00") + timedelta(hours=hour_offset)
        rows.append((fact_id, timestamp.date(), location, 1, timestamp, value))
    return frame(spark, FACT, rows)


def inject_anomalies(facts, condition):
    return facts.withColumn("value_num", expr(f"value_num * if({condition}, 3, 1)"))


@pytest.fixture
def sample(spark, sample_data):
    return read_export(spark, str(sample_data / "sf0.01"), FACT, DIM_PARAMETER)


def test_huber_fit_is_robust_to_outliers(spark):
    rng = random.Random(2)
    xs = [rng.uniform(-1, 1) for _ in range(2000)]
    rows = [
        (1.0, x, 0.1 + 0.4 * x + (50 if i % 50 == 0 else 0)) for i, x in enumerate(xs)
    ]
    train_df = frame(spark, "bias double, x double, y double", rows)
    weights = fit_huber(train_df, ["bias", "x"], "y", delta=0.3)
    assert weights == pytest.approx({"bias": 0.1, "x": 0.4}, abs=0.01)


def test_every_holdout_day_with_previous_day_has_valid_forecast(spark, any_export):
    query = f"""
        WITH daily AS (
            SELECT location_sk, date_id, avg(value_num) AS mean FROM {FACTS_WITH_PARAMETERS}
            WHERE parameter_code = 'pm25' AND {USABLE} GROUP BY ALL
        )
        SELECT d.location_sk, d.date_id, p.mean AS previous, d.mean
        FROM daily d JOIN daily p ON p.location_sk = d.location_sk AND p.date_id = d.date_id - 1
        WHERE d.date_id > (SELECT max(date_id) FROM daily) - 14"""
    actual = collect_sorted(estimates.pm25_next_day_forecast(spark, str(any_export)))
    assert_same_rows(
        [row[:-1] for row in actual], collect_sorted(run_sql(any_export, query))
    )
    assert all(0 <= row[-1] < math.inf for row in actual)


def test_forecast_beats_persistence_baseline_without_leakage(warehouse, sample):
    readings = with_parameter_codes(*sample, "pm25")
    original = collect_sorted(forecast_next_day(warehouse, "honest", readings))
    previous, actual, forecast = np.array([row[2:] for row in original]).T
    errors = (abs(forecast - actual).mean(), abs(previous - actual).mean())
    assert len(original) >= 200 and errors[0] < errors[1]
    reported = collect_sorted(
        warehouse.read(MODEL_SCORES), "model_error", "baseline_error"
    )
    assert_same_rows(reported, [errors])

    cutoff = max(row[1] for row in original) - timedelta(5)
    perturbed = collect_sorted(
        forecast_next_day(
            warehouse, "probe", inject_anomalies(readings, f"date_id >= '{cutoff}'")
        )
    )
    unaffected = [
        [(*row[:2], row[-1]) for row in rows if row[1] <= cutoff]
        for rows in (original, perturbed)
    ]
    assert_same_rows(*unaffected)


def test_forecast_falls_back_to_previous_day_without_training_data(spark, warehouse):
    readings = make_facts(spark, [(1, 0, 0.1), (1, 24, 7.3), (1, 48, 2.0)])
    forecasts = forecast_next_day(warehouse, "untrained", readings)
    assert collect_sorted(forecasts, "previous", "forecast") == [(0.1, 0.1), (7.3, 7.3)]


def test_every_hour_with_pm10_has_valid_pm25_estimate(spark, any_export):
    query = f"""
        SELECT location_sk, {HOUR} AS hour_start,
            avg(value_num) FILTER (WHERE parameter_code = 'pm10') AS pm10,
            avg(value_num) FILTER (WHERE parameter_code = 'pm25') AS pm25,
            pm25 IS NOT NULL AND day(hour_start) % 5 = 0
        FROM {FACTS_WITH_PARAMETERS} WHERE {USABLE} GROUP BY 1, 2 HAVING pm10 IS NOT NULL"""
    actual = collect_sorted(estimates.pm25_imputation(spark, str(any_export)))
    assert_same_rows(
        [row[:-1] for row in actual], collect_sorted(run_sql(any_export, query))
    )
    assert all(0 <= row[-1] < math.inf for row in actual)


def test_imputation_beats_fixed_ratio_baseline_without_leakage(warehouse, sample):
    facts, parameters = sample
    original = impute_pm25(warehouse, "honest", facts, parameters)
    (score,) = warehouse.read(MODEL_SCORES).collect()
    assert score.test_rows >= 200 and score.model_error < score.baseline_error

    is_holdout = "parameter_code = 'pm25' AND day(date_id) % 5 = 0"
    perturbed_facts = inject_anomalies(
        facts.join(parameters, "parameter_sk"), is_holdout
    ).select(*facts.columns)
    perturbed = impute_pm25(warehouse, "probe", perturbed_facts, parameters)
    columns = ("location_sk", "hour_start", "estimate")
    assert_same_rows(
        collect_sorted(original, *columns), collect_sorted(perturbed, *columns)
    )


@pytest.mark.parametrize("peaks", [(8,), (8, 19), (2, 8, 14, 19)])
def test_stations_cluster_by_profile_shape_regardless_of_scale(spark, peaks):
    stations = {
        10 * peak + scale: (peak, scale) for peak in peaks for scale in (1, 3, 7)
    }
    readings = [
        (station, hour, scale * (5.0 if hour in (peak, peak + 1) else 1.0))
        for station, (peak, scale) in stations.items()
        for hour in range(24)
    ]
    ineligible = [(1, hour, 0.0) for hour in range(24)] + [
        (2, hour, 1.0) for hour in range(23)
    ]
    actual = collect_sorted(cluster_stations(make_facts(spark, readings + ineligible)))
    assert [row[:2] for row in actual] == [
        (key, peak) for key, (peak, _) in stations.items()
    ]
    assert group_by_label((row[0], row[2]) for row in actual) == group_by_label(
        row[:2] for row in actual
    )
    assert {row[2] for row in actual} == set(range(len(peaks)))


def test_clustering_is_deterministic_and_assigns_nearest_centroid(spark, sample_data):
    facts, parameters = read_export(
        spark, str(sample_data / "sf0.1"), FACT, DIM_PARAMETER
    )
    readings = with_parameter_codes(facts, parameters, "pm25")
    actual = collect_sorted(cluster_stations(readings))
    assert actual == collect_sorted(cluster_stations(readings.repartition(5)))
    labels = np.array([row[2] for row in actual])
    profiles = np.array(
        [row[2] for row in collect_sorted(compute_daily_profiles(readings))]
    )
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_rare_pattern_in_imbalanced_data_gets_its_own_cluster(spark):
    coord_sql = (
        "if(shape = {0}, if(shape = 3, 20, 5), 0) + pmod(hash(id, {0}), 1000) / 10000"
    )
    df = spark.range(40_005).selectExpr("id", "if(id < 40000, id % 3, 3) AS shape")
    df = df.selectExpr(
        "shape", f"array({', '.join(map(coord_sql.format, range(4)))}) AS vector"
    )
    actual = collect_sorted(with_clusters(df, "vector", 4).drop("vector").distinct())
    assert sorted(cluster for _, cluster in actual) == [0, 1, 2, 3]


def test_clustering_warns_when_not_converged(spark, caplog):
    with_clusters(
        spark.range(5000).selectExpr("array(sqrt(id)) AS v"), "v", 6, 1e-9, max_passes=1
    )
    assert "had not settled" in caplog.text


def test_scoring_covers_inactive_new_and_negative_valued_sensors(spark):
    rng = random.Random(5)
    active_days = {1: range(60), 2: range(30), 3: range(55, 60), 4: range(60)}
    readings = [
        (station, 24 * day, rng.gauss(-2, 1) + 9 * (station == 4 and day >= 46))
        for station, days in active_days.items()
        for day in days
    ]
    dimensions = frame(spark, DIM_LOCATION, []), frame(
        spark, DIM_PARAMETER, [(1, "temperature")]
    )
    actual = collect_sorted(
        score_sensors(make_facts(spark, readings), *dimensions),
        "location_sk",
        "finding",
    )
    assert actual == [(1, "ok"), (2, "silent"), (3, "short_history"), (4, "drifting")]


def test_injected_sensor_faults_rank_first_and_regional_shift_is_not_flagged(spark):
    rng = random.Random(4)
    faults = {
        0: ("drifting", lambda value, day: value * (1 + (day - 45) / 7)),
        1: ("noisy", lambda value, day: value * (2 if day % 2 else 0.5)),
        2: ("flat", lambda value, day: 40.0),
        3: ("invalid", lambda value, day: -999.0 if day % 2 else value),
    }
    # Pollution doubles at every station in the last two weeks, which is not a sensor fault.
    regional_levels = [
        rng.lognormvariate(3, 0.25) * (2 if day >= 46 else 1) for day in range(60)
    ]
    readings = []
    for station in range(25):
        for day, level in enumerate(regional_levels):
            value = level * rng.lognormvariate(0, 0.1)
            if station in faults and day >= 46:
                value = faults[station][1](value, day)
            readings.append((station, 24 * day, value))
    locations = [
        (station, f"S{station}", 50 + station / 5000, 8.0, "feed")
        for station in range(25)
    ]
    scores = score_sensors(
        make_facts(spark, readings),
        frame(spark, DIM_LOCATION, locations),
        frame(spark, DIM_PARAMETER, [(1, "pm25")]),
    )
    ranked = collect_sorted(scores, "priority", "location_sk", "finding")
    assert [row[0] for row in ranked] == list(range(1, 26))
    assert {row[1:] for row in ranked[:4]} == {
        (key, name) for key, (name, _) in faults.items()
    }
    assert {row[2] for row in ranked[4:]} == {"ok"}


def test_drift_scores_are_finite_and_non_negative(spark, sample_data):
    scores = collect_sorted(
        estimates.sensor_drift_scores(spark, str(sample_data / "sf0.01")), "score"
    )
    assert all(0 <= score < math.inf for (score,) in scores)
    sensors_query = "SELECT DISTINCT location_sk, parameter_sk FROM fact_measurement"
    assert len(scores) == run_sql(sample_data / "sf0.01", sensors_query).num_rows
