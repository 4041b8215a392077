"""Per-cab metrics. Spare meters share one ``cab_id``, so the key can be heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from faretally.functions.dates import month_start
from faretally.functions.fuel import DISTANCE_PER_UNIT, fuel_cost
from faretally.functions.numbers import is_positive
from faretally.operators.aggregates import sum_by_key
from faretally.operators.clipping import THREE_SIGMAS, ClipRule, sigma_clip_by_key
from faretally.operators.joins import join_as_of
from faretally.operators.sessions import sessionize
from faretally.sources.scratch import checkpoint
from faretally.trips.feed import MEASURES, get_paid_trips, get_valid_trips
from faretally.trips.prices import get_station_prices

SHIFT_BREAK_SECONDS = 2 * 3600


def compute_monthly_net(
    trips: DataFrame, cabs: DataFrame, fuel_quotes: DataFrame
) -> DataFrame:
    """Compute each known cab's monthly net earnings from its fuel economy and as-of station price.

    Amounts include only trips with a fuel price and are null if there are none.
    """
    cab_days = sum_by_key(
        get_valid_trips(trips), ["cab_id", "trip_day"], MEASURES, "trip_count"
    )
    enriched = checkpoint(cab_days.join(cabs.drop("fleet_id"), "cab_id"))
    prices = get_station_prices(fuel_quotes)
    priced = join_as_of(enriched, prices, ["station_id"], "trip_day", "business_day")

    cab_economy = col("distance_per_unit")
    fuel_economy = when(is_positive(cab_economy), cab_economy).otherwise(
        DISTANCE_PER_UNIT
    )
    has_price = isnotnull("price")
    return (
        priced.groupBy("cab_id", month_start("trip_day").alias("month_start"))
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum(when(has_price, col("trip_count")).otherwise(0)).alias(
                "priced_trips"
            ),
            F.sum(when(has_price, col("earnings"))).alias("earnings"),
            F.sum(fuel_cost(fuel_economy)).alias("fuel_cost"),
        )
        .withColumn("net_earnings", col("earnings") - col("fuel_cost"))
    )


def shifts(trips: DataFrame, break_seconds: int = SHIFT_BREAK_SECONDS) -> DataFrame:
    """Sessionize trips into per-shift totals. A gap longer than ``break_seconds`` ends a shift."""
    eligible = trips.filter(
        isnotnull("cab_id") & (col("pickup_at") <= col("dropoff_at"))
    )
    intervals = get_valid_trips(eligible).withColumnsRenamed(
        {"pickup_at": "shift_start", "dropoff_at": "shift_end"}
    )
    return sessionize(
        intervals,
        ["cab_id"],
        "shift_start",
        "shift_end",
        break_seconds,
        MEASURES,
        "trip_count",
    )


def compute_clipped_rates(trips: DataFrame, rule: ClipRule = THREE_SIGMAS) -> DataFrame:
    """Summarize each cab's earnings per unit of distance after sigma-clipping outliers."""
    rates = get_paid_trips(trips.filter(isnotnull("cab_id"))).select(
        "cab_id", (col("earnings") / col("distance")).alias("rate")
    )
    return sigma_clip_by_key(rates, "cab_id", "rate", rule).withColumnsRenamed(
        {
            "value_count": "trip_count",
            "passes": "rounds",
            "mean": "mean_rate",
            "min": "min_rate",
            "max": "max_rate",
        }
    )
