"""Ledger entries: every change to a trip is posted in the month in which it became known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    lit,
    max_by,
    posexplode,
    sort_array,
    stack,
    struct,
    when,
)

from faretally.functions.dates import month_start
from faretally.trips.corrections import PUT, VERSION_COLUMNS, is_valid_correction
from faretally.trips.feed import MEASURES, deduplicate_trips, is_valid_trip, trip_day

POST = "post"
REVERSE = "reverse"


def build_ledger_entries(
    trips: DataFrame,
    corrections: DataFrame,
    closed_entries: DataFrame,
    open_month: Column,
) -> DataFrame:
    """Build the ledger entries that follow ``closed_entries``, from ``open_month`` onward.

    A trip is posted in the month in which it was sent. If it differs at the end of a later month,
    its old values are reversed and its new ones posted. Changes dated before ``open_month`` and
    missing from the closed entries are posted in that month. ``open_month`` may be null.
    """

    def build_state(timestamp_column: str, is_active: Column) -> list[Column]:
        values = when(
            is_active & is_valid_trip(), struct("cab_id", trip_day(), *MEASURES)
        )
        month = greatest(month_start(timestamp_column), open_month)
        return [month.alias("month"), values.alias("values")]

    initial_state = struct(*build_state("sent_at", lit(True))).alias("sent")
    originals = deduplicate_trips(trips).select("trip_id", initial_state)
    # Keep one state per month to bound the array size regardless of the number of corrections.
    correction_history = (
        corrections.filter(is_valid_correction())
        .select(
            "trip_id",
            *VERSION_COLUMNS,
            *build_state("issued_at", col("change_kind") == PUT),
        )
        .groupBy("trip_id", "month")
        .agg(max_by("values", struct(*VERSION_COLUMNS)).alias("values"))
        .groupBy("trip_id")
        .agg(sort_array(collect_list(struct("month", "values"))).alias("corrected"))
    )
    is_sent_first = col("sent.month") < get("corrected", 0)["month"]
    states = when(is_sent_first, array_prepend("corrected", col("sent"))).otherwise(
        coalesce("corrected", array("sent"))
    )
    transitions = (
        originals.join(correction_history, "trip_id", "full")
        .join(_get_current_posted_values(closed_entries), "trip_id", "left")
        .withColumn("states", states)
        .select("*", posexplode("states").alias("step", "state"))
    )

    step, after = col("step"), col("state.values")
    before = when(step == 0, col("standing")).otherwise(
        get("states", step - 1)["values"]
    )
    entries = stack(lit(2), lit(REVERSE), before, lit(POST), after).alias(
        "entry", "values"
    )
    return (
        transitions.filter(~before.eqNullSafe(after))
        .select("trip_id", col("state.month").alias("posting_month"), entries)
        .filter(isnotnull("values"))
        .select("trip_id", "posting_month", "entry", "values.*")
    )


def compute_monthly_totals(entries: DataFrame) -> DataFrame:
    """Sum distance and earnings by ``posting_month``, as postings minus reversals."""
    sign = when(col("entry") == POST, 1).otherwise(-1)
    totals = (F.sum(sign * col(measure)).alias(measure) for measure in MEASURES)
    return entries.groupBy("posting_month").agg(*totals)


def _get_current_posted_values(entries: DataFrame) -> DataFrame:
    """Return each trip's currently posted values, or null if its latest entry is a reversal."""
    is_post = col("entry") == POST
    values = when(is_post, struct("cab_id", "trip_day", *MEASURES))
    latest_values = max_by(values, struct("posting_month", is_post))
    return entries.groupBy("trip_id").agg(latest_values.alias("standing"))
