"""Back-office corrections: a ``put`` upserts a trip and a ``void`` deletes it.

Only the most recently issued correction for each trip applies, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, zeroifnull

from faretally.operators.aggregates import last_by_key
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_tagged
from faretally.sources.scratch import materialize
from faretally.trips.feed import MEASURES, deduplicate_trips, is_valid_trip, trip_day

PUT = "put"
VOID = "void"

# The payload columns of a put, and the columns that order a trip's corrections.
TRIP_COLUMNS = ("trip_id", "cab_id", "dropoff_at", *MEASURES)
VERSION_COLUMNS = ("issued_at", "correction_id")


def is_valid_correction() -> Column:
    """Return whether a correction has a ``trip_id`` and is exactly a put or a void. Never null."""
    return isnotnull("trip_id") & col("change_kind").isin(PUT, VOID).eqNullSafe(True)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each trip, with a ``voided`` flag for deletes."""
    valid = corrections.filter(is_valid_correction()).select(
        *TRIP_COLUMNS, *VERSION_COLUMNS, (col("change_kind") == VOID).alias("voided")
    )
    return last_by_key(valid, ["trip_id"], struct(*VERSION_COLUMNS))


def compute_daily_impact(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compute the daily count and earnings of valid trips removed and added by corrections.

    An updated trip counts as removed with its old day and amount, and as added with the new ones.
    """
    latest = materialize(get_latest_corrections(corrections))
    replaced = join_lookup(trips, latest.select("trip_id"), ["trip_id"], "semi")
    sides = {
        "removed": deduplicate_trips(replaced),
        "added": latest.filter(~col("voided")),
    }
    agg_exprs = []
    for side in sides:
        earnings = when(col("side") == side, col("earnings"))
        agg_exprs.append(count(earnings).alias(f"trips_{side}"))
        agg_exprs.append(zeroifnull(F.sum(earnings)).alias(f"earnings_{side}"))
    return (
        union_tagged(sides, "side")
        .filter(is_valid_trip())
        .groupBy(trip_day())
        .agg(*agg_exprs)
    )
