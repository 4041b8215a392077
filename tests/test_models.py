"""Test models against brute force, known ground truth and held-out data. Built trips are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, make_dt_interval, when

from faretally.models.anomalies import score_trips
from faretally.models.clusters import cluster_trips
from faretally.models.fares import impute_earnings
from faretally.models.forecast import forecast_earnings
from faretally.models.robust import robust_tariffs
from faretally.models.solvers import ConvergenceError
from faretally.models.tariffs import least_squares_tariffs
from faretally.plans import models, sql
from faretally.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    make_table_df,
    make_line_records,
    query_rows,
    collect_rows,
)

PAID_TRIPS_SQL = f"""(
    SELECT *, (epoch_us(dropoff_at) - epoch_us(pickup_at)) / 6e7 AS minutes
    FROM {sql.DISTINCT_TRIPS} LEFT JOIN cabs USING (cab_id)
    WHERE isfinite(distance) AND isfinite(earnings) AND distance > 0 AND earnings > 0)"""


def build_trips_and_cabs(spark, readings):
    """Build trips from (cab, distance, minutes, earnings) tuples, and cabs with one fleet each."""
    dropoff_at = datetime(2024, 3, 1)
    trips = [
        {
            "trip_id": trip_id,
            "cab_id": cab,
            "pickup_at": (
                None if minutes is None else dropoff_at - timedelta(minutes=minutes)
            ),
            "dropoff_at": dropoff_at,
            "distance": distance,
            "earnings": earnings,
        }
        for trip_id, (cab, distance, minutes, earnings) in enumerate(readings)
    ]
    cabs = [
        {"cab_id": cab, "fleet_id": cab} for cab in {reading[0] for reading in readings}
    ]
    return make_table_df(spark, "trips", trips), make_table_df(spark, "cabs", cabs)


def generate_meter_readings(
    cab, count, base=3.0, rate=2.0, per_minute=0.25, noise=0.05
):
    rng = random.Random(cab)
    readings = []
    for _ in range(count):
        distance = rng.uniform(0.5, 20)
        minutes = round(2 + distance * rng.uniform(1.5, 4))
        fare = (base + rate * distance + per_minute * minutes) * (
            1 + rng.uniform(-noise, noise)
        )
        readings.append((cab, distance, minutes, fare))
    return readings


def test_least_squares_matches_numpy(spark, data_dir):
    query = f"""
        SELECT fleet_id, list([1, distance, minutes]), list(earnings) FROM {PAID_TRIPS_SQL}
        WHERE fleet_id IS NOT NULL AND distance <= 2 * minutes GROUP BY 1 HAVING count(*) >= 30
    """
    actual = {
        row[0]: row[1:]
        for row in collect_rows(models.tariff_regression(spark, data_dir))
    }
    for fleet, design_matrix, earnings in query_rows(data_dir, query):
        coefs, [rss], *_ = np.linalg.lstsq(
            np.array(design_matrix), np.array(earnings), rcond=None
        )
        expected = (len(earnings), *coefs, math.sqrt(rss / len(earnings)))
        assert actual.pop(fleet) == pytest.approx(expected, rel=1e-8)
    assert not actual


def test_rank_deficient_least_squares_fit_is_null(spark):
    constant = [(1, 0.1, minutes, 5.0 + minutes) for minutes in range(1, 41)]
    collinear = [
        (2, 0.3 * minutes + 0.1, minutes, 5.0 + minutes % 7) for minutes in range(1, 41)
    ]
    fits = least_squares_tariffs(
        *build_trips_and_cabs(
            spark, constant + collinear + generate_meter_readings(3, 29)
        )
    )
    assert sorted(collect_rows(fits)) == [
        (fleet, 40, None, None, None, None) for fleet in (1, 2)
    ]


def mean_huber_loss(distance, earnings, base_fare, rate):
    abs_residuals = np.abs(earnings - base_fare - rate * distance)
    return np.where(
        abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
    ).mean()


def find_min_huber_loss(distance, earnings):
    """Minimize the loss by nested bisection; it is convex, so each derivative changes sign once."""

    def find_root(decreasing_fn):
        low, high = -1e9, 1e9
        for _ in range(70):
            middle = (low + high) / 2
            low, high = (middle, high) if decreasing_fn(middle) > 0 else (low, middle)
        return low

    def compute_clipped_residuals(base_fare, rate):
        return np.clip(earnings - base_fare - rate * distance, -1, 1)

    def fit_base_fare(rate):
        return find_root(
            lambda base_fare: compute_clipped_residuals(base_fare, rate).sum()
        )

    rate = find_root(
        lambda rate: compute_clipped_residuals(fit_base_fare(rate), rate) @ distance
    )
    return mean_huber_loss(distance, earnings, fit_base_fare(rate), rate)


def assert_nearly_optimal(fit, distance, earnings):
    distance = np.array(distance)
    earnings = np.array(earnings)
    min_loss = find_min_huber_loss(distance, earnings)
    loss = mean_huber_loss(distance, earnings, fit.base_fare, fit.rate)
    assert fit.trip_count == len(distance)
    assert fit.mean_loss == pytest.approx(loss, rel=1e-9, abs=1e-12)
    assert loss <= max(1.001 * min_loss, min_loss + 1e-6)


def test_robust_fit_loss_is_near_minimum(spark, data_dir):
    query = f"""
        SELECT fleet_id, list(distance), list(earnings) FROM {PAID_TRIPS_SQL}
        WHERE fleet_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 30
    """
    fits = {
        fit.fleet_id: fit for fit in models.robust_tariff_fit(spark, data_dir).collect()
    }
    for fleet, distance, earnings in query_rows(data_dir, query):
        assert_nearly_optimal(fits.pop(fleet), distance, earnings)
    assert not fits


def test_robust_fit_handles_outliers_and_edge_cases(spark):
    fleet_readings = {
        1: generate_meter_readings(1, 60, per_minute=0, noise=0),
        2: generate_meter_readings(2, 400, per_minute=0, noise=0.01)
        + [(2, 5.0, 9, 21474836.47)] * 8,
        3: generate_meter_readings(3, 50) + [(3, 2000.0, 9, 20.0)],
        4: generate_meter_readings(4, 3000, base=3e4, rate=2e4),
        5: [
            (5, 4.0 + 0.001 * (trip % 2), 9, 10.0 + trip % 2 + trip % 3)
            for trip in range(30)
        ],
        6: generate_meter_readings(6, 3000, per_minute=0, noise=0.0005),
    }
    ineligible_readings = generate_meter_readings(7, 29) + [
        (8, 0.1, 9, 5.0 + trip) for trip in range(40)
    ]
    fits = robust_tariffs(
        *build_trips_and_cabs(spark, sum(fleet_readings.values(), ineligible_readings))
    ).collect()
    assert sorted(fit.fleet_id for fit in fits) == list(fleet_readings)
    for fit in fits:
        _, distance, _, earnings = zip(*fleet_readings[fit.fleet_id])
        assert_nearly_optimal(fit, distance, earnings)
        if fit.fleet_id in (1, 2):
            assert (fit.base_fare, fit.rate) == pytest.approx((3, 2), abs=0.1)


def test_models_raise_if_not_converged_within_max_passes(spark):
    # The two tariffs are too close together for the initial grid to resolve.
    low_fares = generate_meter_readings(1, 2000, rate=2e4, noise=0)
    high_fares = generate_meter_readings(1, 900, rate=2.02e4, noise=0)
    trips, cabs = build_trips_and_cabs(spark, low_fares + high_fares)
    with pytest.raises(ConvergenceError, match="tariffs"):
        robust_tariffs(trips, cabs, max_passes=2)
    with pytest.raises(ConvergenceError, match="centres"):
        cluster_trips(trips, max_passes=1)
    [fit] = robust_tariffs(trips, cabs).collect()
    assert_nearly_optimal(
        fit, *zip(*collect_rows(trips.select("distance", "earnings")))
    )


def test_imputation_covers_expected_trips_and_beats_median_baseline(spark, data_dir):
    query = f"""
        SELECT trip_id, earnings, CASE WHEN NOT coalesce(isfinite(earnings), false) THEN 'missing'
                                       WHEN trip_day >= '2024-07-01' THEN 'test' END
        FROM {sql.DISTINCT_TRIPS} WHERE trip_day IS NOT NULL AND isfinite(distance) AND distance > 0
    """
    trips = query_rows(data_dir, query)
    result = collect_rows(models.earnings_imputation(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(trip_id, split) for trip_id, _, split in trips if split],
    )
    predictions = {trip_id: value for trip_id, _, value in result}
    assert all(map(math.isfinite, predictions.values()))

    train_median = np.median(
        [earnings for _, earnings, split in trips if split is None]
    )
    test_pairs = [
        (earnings, predictions[trip_id])
        for trip_id, earnings, split in trips
        if split == "test"
    ]
    error = np.median(
        [abs(earnings - prediction) for earnings, prediction in test_pairs]
    )
    assert error <= 0.25 * np.median(
        [abs(earnings - train_median) for earnings, _ in test_pairs]
    )


def test_held_out_earnings_do_not_leak_into_predictions(spark, sample_dir):
    trips, cabs = read_tables(spark, sample_dir, "trips", "cabs")
    factor = when(col("dropoff_at") >= "2024-07-01", 50).otherwise(1)
    scaled_trips = trips.withColumn("earnings", col("earnings") * factor).repartition(3)
    assert_same_rows(
        collect_rows(impute_earnings(scaled_trips, cabs)),
        collect_rows(impute_earnings(trips, cabs)),
    )


def test_imputation_uses_per_fleet_tariffs_and_ignores_implausible_readings(spark):
    high_rate_cab = 2**60 + 1
    training = (
        generate_meter_readings(1, 300)
        + generate_meter_readings(high_rate_cab, 100, rate=5.0)
        + [(1, 900.0, None, 20.0)] * 3
    )
    to_impute = [
        (1, 10.0, 30, None),
        (high_rate_cab, 10.0, 30, None),
        (1, 10.0, None, None),
        (1, 1e3, 30, None),
    ]
    predictions = sorted(
        collect_rows(
            impute_earnings(*build_trips_and_cabs(spark, to_impute + training))
        )
    )
    assert [row[2] for row in predictions] == pytest.approx(
        [30.5, 60.5, 30.5, 30.5], rel=0.1
    )


@pytest.mark.parametrize("training", [[], [(1, 2.0, None, -3.0)], [(1, 500.0, 1, 0.0)]])
def test_prediction_is_null_only_without_training_data(spark, training):
    to_impute = [(2, 3.0, 10, None), (2, 1.7e308, None, math.nan)]
    predictions = [
        row[2]
        for row in collect_rows(
            impute_earnings(*build_trips_and_cabs(spark, to_impute + training))
        )
    ]
    assert len(predictions) == 2
    assert (
        all(map(math.isfinite, predictions))
        if training
        else predictions == [None, None]
    )


@pytest.mark.parametrize("model", [least_squares_tariffs, robust_tariffs, score_trips])
def test_overflow_in_one_fleet_does_not_affect_other_fleets(spark, model):
    extremes = [5e-324, 1e-200, 1e200, 1.7e308, 1.7e308]
    extreme_readings = [
        (2, distance, 9, earnings) for distance in extremes for earnings in extremes
    ]
    expected_df, actual_df = (
        model(*build_trips_and_cabs(spark, readings))
        .filter("fleet_id = 1")
        .drop("score")
        for readings in (
            generate_meter_readings(1, 300),
            generate_meter_readings(1, 300)
            + generate_meter_readings(2, 40)
            + extreme_readings,
        )
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_injected_anomalies_are_flagged_and_normal_trips_are_not(spark):
    expected_reasons = {
        (1, 10.0, 30, 55.0): "overcharged",
        (2, 10.0, 30, 55.0): None,
        (2, 10.0, 30, 30.0): "undercharged",
        (1, 10.0, 30, 21474836.47): "overcharged",
        (1, 1000.0, 30, 30.0): "impossible_speed",
        (1, 10.0, -30, 30.0): "impossible_duration",
        (1, -1.0, 30, 30.0): "impossible_distance",
        (1, 10.0, 30, math.nan): "impossible_earnings",
        (1, 10.0, 30, None): None,
        (1, None, None, 30.0): None,
    }
    normal_readings = generate_meter_readings(1, 400) + generate_meter_readings(
        2, 400, rate=4.5
    )
    scores = sorted(
        score_trips(
            *build_trips_and_cabs(spark, [*expected_reasons, *normal_readings])
        ).collect()
    )
    assert [row.reason for row in scores] == [
        *expected_reasons.values(),
        *[None] * len(normal_readings),
    ]
    assert all(row.is_suspicious == (row.reason is not None) for row in scores)


def test_clock_reset_is_flagged_but_late_arriving_trip_is_not(spark):
    trips, cabs = build_trips_and_cabs(spark, generate_meter_readings(1, 100))
    delay = make_dt_interval(when(col("trip_id") == 7, 9000).otherwise(40))
    scores = score_trips(trips.withColumn("sent_at", col("dropoff_at") + delay), cabs)
    flagged_df = scores.filter("is_suspicious").select("trip_id", "reason")
    assert collect_rows(flagged_df) == [(7, "impossible_date")]


def test_every_trip_gets_one_score(spark, data_dir):
    scores = models.suspicious_trip_scores(spark, data_dir).collect()
    trips = query_rows(data_dir, "SELECT DISTINCT trip_id FROM trips")
    assert_same_rows([(row.trip_id,) for row in scores], trips)
    assert all(0 <= row.score <= 100 for row in scores)


def test_scores_are_independent_of_row_order(spark, sample_dir):
    trips, cabs = read_tables(spark, sample_dir, "trips", "cabs")
    assert_same_rows(
        collect_rows(score_trips(trips.repartition(5), cabs)),
        collect_rows(score_trips(trips, cabs)),
    )


def test_forecast_beats_baseline_on_held_out_days(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    start = date(2024, 12, 4)
    query = f"""
        SELECT fleet_id, {sql.to_iso_date("day_key")} AS day, sum(earnings) FROM {sql.TRIP_ROWS}
        WHERE fleet_id IS NOT NULL AND day IS NOT NULL AND isfinite(distance + earnings)
        GROUP BY ALL
    """
    actual = {(fleet, day): total for fleet, day, total in query_rows(data_dir, query)}
    forecast = collect_rows(models.daily_earnings_forecast(spark, data_dir))

    def compute_baseline(fleet):
        return (
            sum(
                actual.get((fleet, start - timedelta(lag)), 0.0) for lag in range(1, 29)
            )
            / 28
        )

    fleets = {fleet for fleet, day in actual if day < start}
    expected = [
        (f, start + timedelta(offset), compute_baseline(f))
        for f in fleets
        for offset in range(28)
    ]
    assert_same_rows([row[:3] for row in forecast], expected)
    errors = np.abs(
        [np.subtract(row[2:], actual.get(row[:2], 0)) for row in forecast]
    ).sum(axis=0)
    assert errors[1] < 0.85 * errors[0]


def test_forecast_preserves_weekly_seasonality_despite_spikes_and_future_data(spark):
    start = date(2024, 6, 3)

    def get_weekday_earnings(day):
        return 100.0 * (1 + day.weekday())

    history_days = [start + timedelta(offset) for offset in range(-70, 0)]
    lines = [f"t,{day},,,,,1,{get_weekday_earnings(day)}" for day in history_days]
    lines += [f"t,{history_days[-5]},,,,,1,1e9", f"t,{start},,,,,1,1e9"]
    records = make_line_records(lines, fleet_id=1)
    records += make_line_records(["t,2020-01-01,,,,,1,-5"], fleet_id=2)
    records += make_line_records([f"t,{start},,,,,1,5"], fleet_id=3)
    forecast = forecast_earnings(
        make_table_df(spark, "trip_lines", records), start, days=9
    )
    forecast_days = [start + timedelta(offset) for offset in range(9)]
    expected = [(1, day, get_weekday_earnings(day)) for day in forecast_days] + [
        (2, day, 0.0) for day in forecast_days
    ]
    assert_same_rows(collect_rows(forecast.drop("baseline_earnings")), expected)


def test_forecast_uses_full_history_weighted_by_recency(spark):
    start = date(2024, 6, 3)

    def make_weekly_records(fleet, weeks, earnings):
        lines = [
            f"t,{start - timedelta(weeks=week)},,,,,1,{earnings}" for week in weeks
        ]
        return make_line_records(lines, fleet_id=fleet)

    # The last three weeks account for 41% of the weight, and the last five for 58%.
    records = make_weekly_records(1, range(1, 4), 900) + make_weekly_records(
        1, range(4, 99), 100
    )
    records += make_weekly_records(2, range(1, 6), 900) + make_weekly_records(
        2, range(6, 99), 100
    )
    records += make_weekly_records(3, range(6, 99), 100)
    forecast = forecast_earnings(
        make_table_df(spark, "trip_lines", records), start, days=1
    )
    assert dict(collect_rows(forecast.select("fleet_id", "forecast_earnings"))) == {
        1: 100,
        2: 900,
        3: 0,
    }


def find_best_kmeans_cost(points, k):
    """Return the lowest cost over random restarts of Lloyd's algorithm on the individual points."""
    rng, costs = np.random.default_rng(5), []
    unique_points = np.unique(points, axis=0)
    for _ in range(15):
        centroids = rng.permutation(unique_points)[:k]
        for _ in range(40):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = sq_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def assert_good_clustering(result, measures):
    result = np.array(sorted(collect_rows(result)))
    points = np.log(measures)
    labels = result[:, 1].astype(int)
    assigned_centroids = result[:, 2:]
    centroids = np.unique(assigned_centroids, axis=0)
    assert len(points) == len(result)
    assert len(centroids) == min(5, len(np.unique(points, axis=0)))
    assert np.array_equal(centroids[labels - 1], assigned_centroids)
    cost = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.all(
        cost <= ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1) + 1e-12
    )
    for label, centroid in enumerate(centroids, 1):
        assert np.linalg.norm(points[labels == label].mean(axis=0) - centroid) <= 0.02
    assert cost.sum() <= 1.1 * find_best_kmeans_cost(points, 5) + 1e-24


def test_clusters_are_converged_and_nearly_optimal(spark, data_dir):
    measures = query_rows(
        data_dir, f"SELECT distance, earnings FROM {PAID_TRIPS_SQL} ORDER BY trip_id"
    )
    assert_good_clustering(models.trip_clusters(spark, data_dir), measures)


@pytest.mark.parametrize(
    "measures",
    [
        [(0.3, 0.7)] * 7,
        [(0.3, 0.7), (0.3, 9.1), (5.5, 0.7)] * 11,
        [(1 + step * 1e-7, 3.0) for step in range(4)] * 3 + [(1e200, 1e-200)],
        [(1 + step / 1e4, 3 + step % 7 / 1e4) for step in range(200)]
        + [(1e9, 1.0), (1.0, 1e9)],
    ],
)
def test_clustering_handles_few_or_nearly_identical_points(spark, measures):
    trips, _ = build_trips_and_cabs(
        spark, [(1, distance, 9, earnings) for distance, earnings in measures]
    )
    assert_good_clustering(cluster_trips(trips), measures)
