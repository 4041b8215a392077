"""Earnings per fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, isnotnull, when

from faretally.functions.dates import month_start
from faretally.functions.fuel import DISTANCE_PER_UNIT, fuel_cost, net_earnings
from faretally.functions.numbers import is_finite
from faretally.operators.aggregates import sum_by_key, sums
from faretally.operators.joins import join_lookup
from faretally.operators.ranking import top_and_bottom_k_per_key
from faretally.sources.delimited import parse_valid_lines
from faretally.sources.layouts import TRIPS
from faretally.sources.scratch import checkpoint
from faretally.trips.feed import (
    MEASURES,
    deduplicate_trips,
    is_valid_trip,
    trip_day,
    with_fleet_id,
)
from faretally.trips.prices import get_prices_by_date, get_daily_prices


def net_rollup(
    trips: DataFrame,
    cabs: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Roll up earnings, fuel cost and net of priced trips by fleet and month, fleet, and overall.

    ``grain`` distinguishes subtotals from rows for cabs without a fleet. Subtotals are computed
    from the monthly aggregates, so trip rows are not replicated for each rollup level.
    """
    prices = checkpoint(get_prices_by_date(fuel_lines, "trip_day", finite_only=True))
    # Join prices first to drop unpriced trips before the deduplication shuffle.
    priced = join_lookup(
        trips.filter(is_valid_trip()).select("*", trip_day()), prices, ["trip_day"]
    )
    priced = priced.withColumn("fuel_cost", fuel_cost(distance_per_unit))
    deduplicated = with_fleet_id(deduplicate_trips(priced), cabs)
    month = month_start("trip_day").alias("month_start")
    monthly_totals = sum_by_key(
        deduplicated, ["fleet_id", month], ["earnings", "fuel_cost"], "trip_count"
    )
    grain = (
        when(grouping("fleet_id") == 1, "total")
        .when(grouping("month_start") == 1, "fleet")
        .otherwise("fleet_month")
    )
    metric_columns = ["trip_count", "earnings", "fuel_cost"]
    return (
        monthly_totals.rollup("fleet_id", "month_start")
        .agg(grain.alias("grain"), *sums(*metric_columns))
        .select("grain", "fleet_id", "month_start", *metric_columns)
        .withColumn("net_earnings", col("earnings") - col("fuel_cost"))
    )


def best_and_worst_days(
    trip_lines: DataFrame,
    fuel_lines: DataFrame,
    k: int = 5,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Return each fleet's top ``k`` and bottom ``k`` days by finite net earnings.

    Ranking uses values rounded to four decimals, so summation order does not affect ties.
    """
    trips = parse_valid_lines(trip_lines.filter(isnotnull("fleet_id")), TRIPS)
    daily_net = (
        sum_by_key(trips, ["fleet_id", "day_key"], MEASURES)
        .join(get_daily_prices(fuel_lines), "day_key")
        .select("fleet_id", "day_key", net_earnings(distance_per_unit))
        .filter(is_finite("net_earnings"))
    )
    score = F.round("net_earnings", 4)
    return top_and_bottom_k_per_key(
        daily_net, ["fleet_id"], score, "day_key", ("best", "worst"), k
    )
