"""Tests comparing approximate aggregates with exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, when

from faretally.operators.sketches import (
    estimate_frequent_values,
    estimate_rolling_distinct_counts,
)
from faretally.plans import estimates, sql
from faretally.sources.tables import read_table
from faretally.trips.estimates import estimate_monthly_totals, sample_trips
from tests.support import query_rows, collect_rows


def is_close(estimate: int, exact: int) -> bool:
    return estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_frequent_tokens_within_error_bounds(spark, data_dir):
    exact = dict(query_rows(data_dir, f"FROM {sql.TOKEN_COUNTS}"))
    total = sum(exact.values())
    actual = estimates.approx_frequent_tokens(spark, data_dir).collect()
    assert {row.token for row in actual} >= {
        t for t, n in exact.items() if n >= 0.01 * total
    }
    for row in actual:
        assert row.total_tokens == total
        assert exact[row.token] >= 0.009 * total
        assert abs(row.freq_estimate - exact[row.token]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 10, "edge").when(bucket < 18, "below").when(bucket < 300, "hot")
    )
    df = spark.range(0, 1_000_000, 1, 5).select(
        value.otherwise(F.hex("id")).alias("value")
    )
    actual = dict(
        collect_rows(estimate_frequent_values(df, "value", 0.01, 4e-4).drop("total"))
    )
    assert actual.keys() == {"edge", "hot"}
    assert abs(actual["edge"] - 10_000) <= 400 and abs(actual["hot"] - 282_000) <= 400


def test_approx_distinct_combinations_within_tolerance(spark, data_dir):
    query = f"SELECT game_id, count(*), count(DISTINCT picks) FROM {sql.VALID_DRAWS} GROUP BY 1"
    actual = sorted(
        collect_rows(estimates.approx_distinct_combinations(spark, data_dir))
    )
    for row, exact in zip(actual, sorted(query_rows(data_dir, query)), strict=True):
        assert row[:2] == exact[:2]
        assert is_close(row[2], exact[2]) and row[2] <= row[1]


def test_approx_active_cabs_within_tolerance(spark, data_dir):
    query = """
        SELECT dropoff_at::DATE AS day, list(DISTINCT cab_id) FROM trips
        WHERE cab_id IS NOT NULL AND day IS NOT NULL GROUP BY day
    """
    cabs_by_day = dict(query_rows(data_dir, query))
    actual = estimates.approx_active_cabs(spark, data_dir).collect()
    assert sorted(row.trip_day for row in actual) == sorted(cabs_by_day)
    for row in actual:
        window_days = (row.trip_day - timedelta(days=offset) for offset in range(28))
        assert is_close(row.day_cabs, len(cabs_by_day[row.trip_day]))
        assert is_close(
            row.trailing_cabs,
            len({cab for day in window_days for cab in cabs_by_day.get(day, [])}),
        )


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    day = date_add(lit("2024-01-01"), (col("id") % 2).cast("int"))
    df = spark.range(0, 200_000, 1, 1).select(day.alias("day"), "id")
    first, second = sorted(
        collect_rows(estimate_rolling_distinct_counts(df, "day", "id", 2))
    )
    assert is_close(first[1], 100_000) and is_close(second[2], 200_000)
    shuffled = df.union(df).repartition(5)
    assert sorted(
        collect_rows(estimate_rolling_distinct_counts(shuffled, "day", "id", 2))
    ) == [first, second]


def test_fleet_quantiles_within_rank_error(spark, data_dir):
    query = f"""
        SELECT (fleet_id, name), list(value ORDER BY value)
        FROM (UNPIVOT {sql.TRIP_ROWS} ON distance, earnings) WHERE isfinite(value) GROUP BY ALL
    """
    exact = dict(query_rows(data_dir, query))
    actual = estimates.approx_trip_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        values = exact[row.fleet_id, row.measure_name]
        assert row.value_count == len(values)
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert bisect_right(values, value) >= (quantile - 0.001) * len(values)
            assert bisect_left(values, value) <= (quantile + 0.001) * len(values)


def test_sampled_totals_within_six_standard_errors(spark, data_dir):
    query = f"""
        SELECT {sql.trunc_to_month("trip_day")}, count(*), [sum(distance), sum(earnings)],
               [sum(distance ** 2), sum(earnings ** 2)]
        FROM {sql.VALID_TRIPS} GROUP BY 1 ORDER BY 1
    """
    actual = sorted(collect_rows(estimates.sampled_monthly_totals(spark, data_dir)))
    exact = query_rows(data_dir, query)
    for row, (month, n, totals, sums_of_squares) in zip(actual, exact, strict=True):
        assert row[0] == month and abs(row[1] - n / 10) <= 1 + 1.8 * math.sqrt(n)
        for estimate, total, sum_of_squares in zip(row[2:], totals, sums_of_squares):
            assert abs(estimate - total) <= 18 * math.sqrt(sum_of_squares)


def test_sampling_ignores_row_order_and_duplicates(spark, sample_dir):
    trips = read_table(spark, sample_dir, "trips")
    sample = sorted(collect_rows(sample_trips(trips)))
    assert (
        sorted(collect_rows(sample_trips(trips.union(trips).repartition(5)))) == sample
    )
    assert sorted(collect_rows(sample_trips(trips, seed=1))) != sample


def test_unsampled_months_have_zero_totals(spark, awkward_dir):
    trips = read_table(spark, awkward_dir, "trips")
    totals = collect_rows(estimate_monthly_totals(trips, sample_trips(trips).limit(0)))
    assert {total[1:] for total in totals} == {(0, 0.0, 0.0)}
