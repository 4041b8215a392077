"""Data quality checks for missing, duplicate and conflicting raw inputs to the daily metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    when,
    xxhash64,
)

from faretally.functions.columns import with_columns_once
from faretally.functions.dates import calendar_date, month_start
from faretally.functions.fuel import DISTANCE_PER_UNIT, fuel_cost
from faretally.functions.numbers import is_finite
from faretally.operators.aggregates import count_by_key, last_by_key, row_count
from faretally.operators.copies import find_duplicate_groups
from faretally.operators.joins import BROADCAST_BYTES, fits_broadcast
from faretally.operators.rows import filter_complete
from faretally.sources.delimited import parse_valid_lines
from faretally.sources.layouts import TRIPS
from faretally.sources.scratch import materialize
from faretally.trips.daily import outer_join_daily_prices, compute_daily_totals
from faretally.trips.feed import MEASURES
from faretally.trips.prices import parse_price_lines


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with exactly the same lines as an earlier file, which would be double-counted."""
    duplicates = find_duplicate_groups(lines, "file_name", "line", "line_id")
    return duplicates.withColumnsRenamed(
        {"original": "original_file", "size": "line_count"}
    )


def compute_duplicate_line_overcount(
    trip_lines: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Compute the overcount caused by duplicate trip lines for each affected day.

    The first pass shuffles only line hashes. If the duplicate hashes fit in a broadcast, only their
    lines are shuffled for a byte-for-byte comparison; otherwise all valid lines are shuffled.
    """
    hashed = trip_lines.select("line", xxhash64("line").alias("hash"))
    duplicate_hashes = materialize(
        count_by_key(hashed, ["hash"]).filter(col("freq") > 1)
    )
    lines = parse_valid_lines(hashed, TRIPS)
    dedup_key = col("line")
    if fits_broadcast(duplicate_hashes, broadcast_bytes):
        lines = lines.join(broadcast(duplicate_hashes), "hash", "left")
        dedup_key = when(isnotnull("freq"), dedup_key)
    line_groups = lines.groupBy("day_key", dedup_key.alias("compared")).agg(
        row_count("copies"), *(first(measure).alias(measure) for measure in MEASURES)
    )
    # Null for unique lines, so their NaN values cannot propagate into the sums.
    overcount = when(isnotnull("compared") & (col("copies") > 1), col("copies") - 1)
    return (
        line_groups.groupBy("day_key")
        .agg(
            F.sum("copies").alias("line_count"),
            F.sum(overcount).alias("extra_lines"),
            *(
                F.sum(overcount * col(measure)).alias(f"extra_{measure}")
                for measure in MEASURES
            ),
        )
        .filter(col("extra_lines") > 0)
    )


def find_unmatched_days(trip_lines: DataFrame, fuel_lines: DataFrame) -> DataFrame:
    """Find days excluded from net earnings. ``missing`` names the absent side: price or trips."""
    return (
        outer_join_daily_prices(trip_lines, fuel_lines)
        .filter(isnull("price") | isnull("trip_count"))
        .select(
            "day_key",
            when(isnull("price"), "price").otherwise("trips").alias("missing"),
            coalesce("trip_count", lit(0)).alias("trip_count"),
            "earnings",
            "price",
        )
    )


def price_conflicts(
    trip_lines: DataFrame,
    fuel_lines: DataFrame,
    distance_per_unit: float = DISTANCE_PER_UNIT,
) -> DataFrame:
    """Find days with conflicting finite prices and the resulting spread in net earnings."""
    finite_prices = parse_price_lines(fuel_lines).filter(is_finite("price"))
    conflicts = (
        last_by_key(finite_prices, ["day_key", "price"], "line_id")
        .groupBy("day_key")
        .agg(
            row_count("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            max_by("price", "line_id").alias("last_price"),
        )
        .filter(col("price_count") > 1)
    )
    spread = fuel_cost(distance_per_unit, price=col("max_price") - col("min_price"))
    return conflicts.join(compute_daily_totals(trip_lines), "day_key", "left").select(
        *conflicts.columns, spread.alias("net_spread")
    )


def find_missing_fleet_months(trip_lines: DataFrame) -> DataFrame:
    """Find whole-month gaps within each fleet's trip history, which indicate missing files."""
    days = parse_valid_lines(trip_lines, TRIPS).select("fleet_id", "day_key").distinct()
    days_with_month = with_columns_once(
        days, {"month": month_start(calendar_date("day_key"))}
    )
    months = filter_complete(
        days_with_month.drop("day_key"), ["fleet_id", "month"]
    ).distinct()
    next_month = lead("month").over(Window.partitionBy("fleet_id").orderBy("month"))
    return months.select(
        "fleet_id",
        add_months("month", 1).alias("first_missing"),
        add_months(next_month, -1).alias("last_missing"),
    ).filter(col("first_missing") <= col("last_missing"))
