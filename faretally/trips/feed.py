"""Helpers for the typed meter feed, which may redeliver trips as exact duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from faretally.functions.dates import day_of
from faretally.functions.numbers import is_finite, is_positive
from faretally.operators.joins import join_lookup

MEASURES = ("distance", "earnings")

# A speed above this threshold indicates a faulty meter.
MAX_DISTANCE_PER_MINUTE = 2


def trip_day() -> Column:
    """Return the trip's reporting date, which is its drop-off date."""
    return day_of("dropoff_at").alias("trip_day")


def is_valid_trip() -> Column:
    """Check that a trip has the drop-off time and finite measures required for aggregation."""
    return isnotnull("dropoff_at") & is_finite("distance") & is_finite("earnings")


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate by ``trip_id``. Only columns used downstream are read and shuffled."""
    return trips.dropDuplicates(["trip_id"])


def get_valid_trips(trips: DataFrame) -> DataFrame:
    """Return deduplicated valid trips with a ``trip_day`` column."""
    return deduplicate_trips(trips.filter(is_valid_trip())).select("*", trip_day())


def get_paid_trips(trips: DataFrame) -> DataFrame:
    """Return deduplicated trips with finite, positive distance and earnings."""
    return deduplicate_trips(
        trips.filter(is_positive("distance") & is_positive("earnings"))
    )


def with_fleet_id(df: DataFrame, cabs: DataFrame) -> DataFrame:
    """Add the ``fleet_id`` of each row's cab; null if the cab or its fleet is unknown."""
    return join_lookup(df, cabs.select("cab_id", "fleet_id"), ["cab_id"], "left")
