"""Per-fleet tariff estimation using ordinary least squares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, isnotnull, sqrt, when

from faretally.functions.dates import minutes_between
from faretally.operators.aggregates import row_count
from faretally.trips.feed import MAX_DISTANCE_PER_MINUTE, get_paid_trips, with_fleet_id

# Minimum number of trips required to fit a tariff for a fleet.
MIN_TRIPS = 30

# Distance and minutes are treated as collinear if 1 - r^2 is below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def get_paid_fleet_trips(trips: DataFrame, cabs: DataFrame) -> DataFrame:
    """Return paid trips with a non-null ``fleet_id``."""
    return with_fleet_id(get_paid_trips(trips), cabs).filter(isnotnull("fleet_id"))


def least_squares_tariffs(
    trips: DataFrame, cabs: DataFrame, min_trips: int = MIN_TRIPS
) -> DataFrame:
    """Fit ``earnings = base_fare + distance_rate * distance + minute_rate * minutes`` per fleet.

    Trips with an impossible speed are excluded. A single aggregation computes each fleet's means
    and covariances, and the coefficients are solved in closed form. They are null if there is no
    unique solution.
    """
    trips_with_duration = get_paid_fleet_trips(trips, cabs).withColumn(
        "minutes", minutes_between("pickup_at", "dropoff_at")
    )
    valid_trips = trips_with_duration.filter(
        col("distance") <= MAX_DISTANCE_PER_MINUTE * col("minutes")
    )
    columns = {"d": "distance", "m": "minutes", "e": "earnings"}
    covariance_pairs = ("dd", "dm", "de", "mm", "me", "ee")
    moments = valid_trips.groupBy("fleet_id").agg(
        row_count("trip_count"),
        (_varies("distance") & _varies("minutes")).alias("varies"),
        *(avg(name).alias(name) for name in columns.values()),
        *(covar_pop(columns[a], columns[b]).alias(a + b) for a, b in covariance_pairs),
    )

    dd, dm, de, mm, me, ee = map(col, covariance_pairs)
    determinant = dd * mm - dm * dm
    divisor = when(
        col("varies") & (determinant > _COLLINEARITY_TOLERANCE * dd * mm), determinant
    )
    rates = {
        "distance_rate": (de * mm - me * dm) / divisor,
        "minute_rate": (me * dd - de * dm) / divisor,
    }
    distance_rate, minute_rate = map(col, rates)
    base_fare = (
        col("earnings") - distance_rate * col("distance") - minute_rate * col("minutes")
    )
    rmse = sqrt(F.abs(ee - distance_rate * de - minute_rate * me))
    return (
        moments.filter(col("trip_count") >= min_trips)
        .withColumns(rates)
        .select(
            "fleet_id",
            "trip_count",
            base_fare.alias("base_fare"),
            *rates,
            rmse.alias("rmse"),
        )
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)
