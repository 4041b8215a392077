"""Approximate metrics that are much cheaper to compute than exact ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, zeroifnull

from faretally.functions.dates import month_start
from faretally.functions.numbers import is_finite
from faretally.operators.aggregates import row_count, sum_by_key
from faretally.operators.rows import sample_by_key
from faretally.operators.sketches import estimate_rolling_distinct_counts
from faretally.sources.delimited import parse_valid_lines
from faretally.sources.layouts import TRIPS
from faretally.trips.feed import MEASURES, is_valid_trip, trip_day, get_valid_trips

QUANTILE_LEVELS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SAMPLE_FRACTION = 0.1


def estimate_active_cabs(trips: DataFrame, days: int = 28) -> DataFrame:
    """Estimate the distinct active cabs per day and over a trailing window of ``days`` days."""
    estimates = estimate_rolling_distinct_counts(
        trips.select(trip_day(), "cab_id"), "trip_day", "cab_id", days
    )
    return estimates.withColumnsRenamed(
        {"on_day": "day_cabs", "trailing": "trailing_cabs"}
    )


def estimate_fleet_quantiles(trip_lines: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate quantiles of finite measures per fleet, to relative rank error ``1 / accuracy``."""
    values = (
        parse_valid_lines(trip_lines, TRIPS)
        .unpivot("fleet_id", MEASURES, "measure_name", "value")
        .filter(is_finite("value"))
    )
    quantiles = percentile_approx("value", list(QUANTILE_LEVELS.values()), accuracy)
    return values.groupBy("fleet_id", "measure_name").agg(
        row_count("value_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILE_LEVELS)),
    )


def sample_trips(
    trips: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of valid trips. Only the sampled rows are shuffled."""
    sample = get_valid_trips(sample_by_key(trips, "trip_id", fraction, seed))
    return sample.select("trip_id", "cab_id", "dropoff_at", *MEASURES)


def estimate_monthly_totals(
    trips: DataFrame, sample: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Extrapolate monthly totals from a sample. Months with no sampled trips are zero-filled."""
    month = month_start("dropoff_at").alias("month_start")
    months = trips.filter(is_valid_trip()).select(month).distinct()
    sample_totals = sum_by_key(sample, [month], MEASURES, "sample_size")
    return months.join(sample_totals, "month_start", "left").select(
        "month_start",
        zeroifnull("sample_size").alias("sample_size"),
        *(
            (zeroifnull(name) * (1 / fraction)).alias(f"{name}_estimate")
            for name in MEASURES
        ),
    )
