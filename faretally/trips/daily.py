"""Daily totals and net earnings from raw trip lines.

Trips are always aggregated before prices are joined. Both sides of a join then have one row per
day, so busy days do not cause skew. Trip lines are not deduplicated.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, row_number, when

from faretally.functions.dates import calendar_date, month_start
from faretally.functions.fuel import DISTANCE_PER_UNIT, net_earnings
from faretally.functions.numbers import is_finite
from faretally.operators.aggregates import (
    last_by_key,
    last_values,
    row_count,
    sum_by_key,
    sums,
)
from faretally.operators.joins import join_by_key, join_latest, join_lookup
from faretally.operators.quantiles import compute_exact_quantiles, compute_value_counts
from faretally.operators.rows import filter_complete
from faretally.sources.delimited import aggregate_lines, parse_valid_lines, parse_lines
from faretally.sources.layouts import FUEL, SAVED_TOTALS, TRIPS
from faretally.sources.scratch import checkpoint
from faretally.trips.feed import MEASURES
from faretally.trips.prices import (
    get_prices_by_area,
    get_daily_prices,
    parse_price_lines,
)

QUARTILES = {
    "earnings_p25": Fraction(1, 4),
    "earnings_p50": Fraction(1, 2),
    "earnings_p75": Fraction(3, 4),
}


def compute_daily_totals(trip_lines: DataFrame) -> DataFrame:
    """Aggregate ``trip_count``, ``distance`` and ``earnings`` by ``day_key``."""
    return sum_by_key(
        parse_valid_lines(trip_lines, TRIPS), ["day_key"], MEASURES, "trip_count"
    )


def compute_daily_totals_with_rejects(
    trip_lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``day_totals`` and the malformed lines, from a single pass."""
    parsed = parse_lines(trip_lines, TRIPS, strict, text_key="day_key")
    return aggregate_lines(
        parsed, ["day_key"], [row_count("trip_count"), *sums(*MEASURES)]
    )


def get_saved_totals_with_rejects(
    total_lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The last totals that each file saved for each ``day_key``, and the malformed lines."""
    parsed = parse_lines(total_lines, SAVED_TOTALS, strict, text_key="day_key")
    return aggregate_lines(
        parsed, ["file_name", "day_key"], last_values(MEASURES, "line_id")
    )


def inner_join_daily_prices(trip_lines: DataFrame, fuel_lines: DataFrame) -> DataFrame:
    """Inner join daily totals with daily prices. Prices are not forward-filled."""
    totals = compute_daily_totals(trip_lines).drop("trip_count")
    return join_latest(totals, parse_price_lines(fuel_lines), ["day_key"], "line_id")


def outer_join_daily_prices(trip_lines: DataFrame, fuel_lines: DataFrame) -> DataFrame:
    """Full outer join daily totals with daily prices, leaving nulls for the missing side."""
    return compute_daily_totals(trip_lines).join(
        get_daily_prices(fuel_lines), "day_key", "full"
    )


def with_net_earnings(
    df: DataFrame, distance_per_unit: float = DISTANCE_PER_UNIT
) -> DataFrame:
    """Add ``net_earnings``, computed from ``distance``, ``earnings`` and ``price``."""
    return df.select("*", net_earnings(distance_per_unit))


def net_by_calendar_date(
    trip_lines: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Compute net earnings per date, merging day keys that differ in format or time of day.

    Trips are pre-aggregated by key, so each distinct key is parsed only once.
    """
    date = calendar_date("day_key").alias("trip_day")
    totals = sum_by_key(
        compute_daily_totals(trip_lines), [date], ["trip_count", *MEASURES]
    )
    prices = (
        parse_price_lines(fuel_lines)
        .select(date, "price", "line_id")
        .filter(isnotnull("trip_day"))
    )
    latest_prices = last_by_key(prices, ["trip_day"], "line_id").drop("line_id")
    return with_net_earnings(
        join_by_key(totals, latest_prices, ["trip_day"]), distance_per_unit
    )


def net_by_price_area(
    trip_lines: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Compute daily net earnings for each area price in the fuel file."""
    priced = compute_daily_totals(trip_lines).join(
        get_prices_by_area(fuel_lines), "day_key"
    )
    return priced.select(
        "day_key", "price_field", "price", net_earnings(distance_per_unit)
    )


def restatements(
    trip_lines: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Return each day's metrics as of every month in which trips or a price arrived for it.

    ``revision`` 1 is the first month by which the day had both trips and a price.
    """
    keys = ["day_key", "arrival_month"]
    month = month_start("arrived_at").alias("arrival_month")
    totals = sum_by_key(
        parse_valid_lines(trip_lines, TRIPS), ["day_key", month], MEASURES, "trip_count"
    )
    prices = parse_valid_lines(fuel_lines, FUEL).select(
        "day_key", month, "price", "line_id"
    )

    running_window = Window.partitionBy("day_key").orderBy("arrival_month")
    snapshots = totals.join(last_by_key(prices, keys, "line_id"), keys, "full").select(
        *keys,
        *(
            F.sum(column).over(running_window).alias(column)
            for column in ("trip_count", *MEASURES)
        ),
        max_by("price", "line_id").over(running_window).alias("price"),
    )
    return filter_complete(snapshots, ["trip_count", "price"]).select(
        *keys,
        row_number().over(running_window).alias("revision"),
        "trip_count",
        *MEASURES,
        "price",
        net_earnings(distance_per_unit),
    )


def compute_earnings_quartiles(
    trip_lines: DataFrame, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Compute exact daily quartiles of finite earnings, with the count and sum of outliers.

    An outlier is more than ``iqr_multiplier`` interquartile ranges above the third quartile. A
    tolerance of 1e-6 prevents rounding errors from flagging values exactly at the threshold.
    """
    finite_trips = parse_valid_lines(trip_lines, TRIPS).filter(is_finite("earnings"))
    counts = compute_value_counts(finite_trips, ["day_key"], "earnings")
    quartiles = checkpoint(
        compute_exact_quantiles(counts, ["day_key"], "earnings", QUARTILES)
    )
    q1 = col("earnings_p25")
    q3 = col("earnings_p75")
    is_outlier = col("earnings") > q3 + iqr_multiplier * (q3 - q1) + 1e-6
    outlier_freq = when(is_outlier, col("freq")).otherwise(0)
    return (
        join_lookup(counts, quartiles, ["day_key"])
        .groupBy("day_key")
        .agg(
            F.sum("freq").alias("trip_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.sum(outlier_freq).alias("outlier_count"),
            F.sum(outlier_freq * col("earnings")).alias("outlier_earnings"),
        )
    )
