"""Per-trip, daily and monthly metrics from the deduplicated typed feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    last_day,
    sequence,
    when,
    year,
)

from faretally.functions.dates import DAYS_PER_WEEK, month_start
from faretally.functions.fuel import DISTANCE_PER_UNIT, net_earnings
from faretally.operators.aggregates import sum_by_key
from faretally.operators.joins import join_as_of, join_lookup
from faretally.operators.ranking import top_k_per_key
from faretally.operators.rows import filter_complete
from faretally.sources.scratch import checkpoint
from faretally.trips.daily import with_net_earnings
from faretally.trips.feed import MEASURES, deduplicate_trips, trip_day, get_valid_trips
from faretally.trips.prices import get_prices_by_date


def net_per_trip(
    trips: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Compute net earnings for each trip with non-null distance, earnings and price."""
    net = net_earnings(distance_per_unit)
    prices = checkpoint(get_prices_by_date(fuel_lines, "trip_day", finite_only=False))
    complete = filter_complete(trips, ["dropoff_at", *MEASURES])
    priced = join_lookup(
        complete.select("trip_id", trip_day(), *MEASURES), prices, ["trip_day"]
    )
    day_key = col("trip_day").cast("string").alias("day_key")
    return deduplicate_trips(priced).select("trip_id", day_key, *MEASURES, "price", net)


def compute_totals_by_date(trips: DataFrame) -> DataFrame:
    """Aggregate ``trip_count``, ``distance`` and ``earnings`` by ``trip_day``."""
    return sum_by_key(get_valid_trips(trips), ["trip_day"], MEASURES, "trip_count")


def net_with_carried_price(
    trips: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Compute daily net earnings, forward-filling prices to retain weekends and holidays.

    Both sides are reduced to one row per date first, so the as-of join's global window is small.
    """
    totals = checkpoint(compute_totals_by_date(trips).drop("trip_count"))
    prices = get_prices_by_date(fuel_lines, "price_day", finite_only=True)
    priced = join_as_of(totals, prices, [], "trip_day", "price_day")
    return with_net_earnings(priced, distance_per_unit)


def compute_daily_trend(trips: DataFrame) -> DataFrame:
    """Build a daily series for months with trips, with a 7-day average and year-to-date total.

    Each daily total is exploded across its month to fill date gaps, and across the following
    week to feed the rolling metrics. This avoids an unpartitioned window over the whole series.
    """
    day = col("trip_day")
    target_dates = sequence(
        month_start(day), greatest(last_day(day), date_add(day, DAYS_PER_WEEK))
    )
    lag_days = datediff("date", day)

    def sum_over_lags(column: str, min_lag: int, max_lag: int) -> Column:
        return F.sum(when(lag_days.between(min_lag, max_lag), col(column)).otherwise(0))

    series = (
        compute_totals_by_date(trips)
        .withColumn("date", explode(target_dates))
        .groupBy("date")
        .agg(
            sum_over_lags("trip_count", 0, 0).alias("trip_count"),
            sum_over_lags("earnings", 0, 0).alias("earnings"),
            (sum_over_lags("earnings", 0, DAYS_PER_WEEK - 1) / DAYS_PER_WEEK).alias(
                "earnings_avg_7d"
            ),
            sum_over_lags("earnings", DAYS_PER_WEEK, DAYS_PER_WEEK).alias(
                "earnings_week_before"
            ),
            bool_or(month_start("date") == month_start(day)).alias("month_has_trips"),
        )
        .filter("month_has_trips")
        .drop("month_has_trips")
        .withColumnRenamed("date", "trip_day")
    )
    ytd_window = Window.partitionBy(year(day)).orderBy(day)
    return series.withColumn(
        "earnings_year_to_date", F.sum("earnings").over(ytd_window)
    )


def top_routes(trips: DataFrame, k: int = 5) -> DataFrame:
    """Return each month's top ``k`` routes by trip count. Ties share a rank and are all kept."""
    route_keys = ["pickup_zone", "dropoff_zone"]
    month = month_start("trip_day").alias("month_start")
    totals = sum_by_key(
        get_valid_trips(filter_complete(trips, route_keys)),
        [month, *route_keys],
        MEASURES,
        "trip_count",
    )
    ranked = top_k_per_key(
        totals, ["month_start"], [desc("trip_count")], k, keep_ties=True
    )
    return ranked.select("month_start", *route_keys, "pos", "trip_count", *MEASURES)
