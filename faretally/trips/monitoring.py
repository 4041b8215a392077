"""Data quality checks for the typed feeds: latency, completeness and plausibility."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull

from faretally.functions.dates import micros_between, month_start, whole_periods
from faretally.operators.aggregates import count_by_key, row_count
from faretally.operators.joins import join_lookup
from faretally.operators.overlaps import measure_overlaps, filter_overlap_candidates
from faretally.operators.quantiles import compute_exact_quantiles, compute_value_counts
from faretally.sources.scratch import checkpoint, materialize
from faretally.trips.feed import (
    deduplicate_trips,
    is_valid_trip,
    trip_day,
    with_fleet_id,
)
from faretally.trips.prices import get_station_prices

DELAY_LIMITS_SECONDS = {
    "within_hour": 3600,
    "within_day": 86_400,
    "within_week": 604_800,
}


def compute_arrival_delays(trips: DataFrame) -> DataFrame:
    """Summarize daily latency from drop-off to sending, to help decide when to finalize a day."""
    delay = whole_periods(micros_between("dropoff_at", "sent_at"), period_seconds=1)
    dated_trips = trips.filter(isnotnull("dropoff_at"))
    return (
        deduplicate_trips(
            dated_trips.select("trip_id", trip_day(), delay.alias("delay"))
        )
        .groupBy("trip_day")
        .agg(
            row_count("trip_count"),
            *(
                count_if(col("delay") <= limit).alias(name)
                for name, limit in DELAY_LIMITS_SECONDS.items()
            ),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def compute_feed_quality(trips: DataFrame, cabs: DataFrame) -> DataFrame:
    """Count trips, redeliveries and data quality violations by fleet and month sent.

    A trip can violate several rules. Only ``unusable`` trips are excluded from the totals.
    """
    violations = {
        "unusable": ~is_valid_trip(),
        "not_positive": (col("distance") <= 0) | (col("earnings") <= 0),
        "ends_before_start": col("dropoff_at") < col("pickup_at"),
        "without_route": isnull("pickup_zone") | isnull("dropoff_zone"),
    }
    flagged = trips.withColumns({"sent_month": month_start("sent_at"), **violations})
    delivery_counts = count_by_key(
        flagged, ["trip_id", "cab_id", "sent_month", *violations], "deliveries"
    )
    return (
        with_fleet_id(delivery_counts, cabs)
        .groupBy("fleet_id", "sent_month")
        .agg(
            row_count("trip_count"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            *(count_if(violation).alias(violation) for violation in violations),
        )
    )


def find_overlapping_trips(trips: DataFrame) -> DataFrame:
    """Find overlapping trips by the same cab, a sign of double billing or a shared meter."""
    intervals = trips.filter(
        isnotnull("cab_id") & (col("pickup_at") < col("dropoff_at"))
    )
    intervals = intervals.select(
        "trip_id", "cab_id", "earnings", "pickup_at", "dropoff_at"
    )
    candidates = deduplicate_trips(
        filter_overlap_candidates(intervals, "cab_id", "pickup_at", "dropoff_at")
    )
    return (
        measure_overlaps(candidates, "cab_id", "trip_id", "pickup_at", "dropoff_at")
        .filter(col("overlap_count") > 0)
        .select("trip_id", "cab_id", "overlap_count", "shared_seconds", "earnings")
    )


def find_price_outliers(quotes: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Find station prices whose relative deviation from the daily median exceeds ``tolerance``.

    Such a price, often zero, would distort the fuel cost of all the station's cabs.
    """
    prices = materialize(get_station_prices(quotes))
    counts = compute_value_counts(prices, ["business_day"], "price")
    medians = compute_exact_quantiles(
        counts, ["business_day"], "price", {"median_price": Fraction(1, 2)}
    )
    prices_with_median = join_lookup(prices, checkpoint(medians), ["business_day"])
    median = col("median_price")
    return prices_with_median.filter(
        F.abs(col("price") - median) > tolerance * F.abs(median)
    )
