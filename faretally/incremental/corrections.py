"""Persisted tables that are updated incrementally from back-office corrections."""

from __future__ import annotations

import posixpath
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from faretally.functions.numbers import finite_or_null
from faretally.incremental.batches import DEFAULT_BATCHES, batches_by_id
from faretally.operators.joins import build_key_filter
from faretally.operators.rows import filter_complete, union_all
from faretally.sources.scratch import materialized
from faretally.sources.stored import KeyedTable
from faretally.sources.tables import SCHEMAS
from faretally.trips.corrections import (
    TRIP_COLUMNS,
    VERSION_COLUMNS,
    is_valid_correction,
    get_latest_corrections,
)
from faretally.trips.feed import MEASURES, deduplicate_trips, trip_day

_CAB_DAY = ["cab_id", "trip_day"]
_CORRECTED_TRIP = (
    "trip_id bigint, cab_id bigint, dropoff_at timestamp_ntz, distance double, earnings double,"
    " issued_at timestamp_ntz, correction_id bigint, voided boolean"
)


class CorrectedTrips:
    """Persisted trips with corrections applied. Invalid corrections go to ``quarantine``.

    A voided trip is kept as a tombstone, so that an older, late-arriving put cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.quarantine = KeyedTable(
            spark,
            posixpath.join(path, "quarantine"),
            SCHEMAS["trip_corrections"],
            ["correction_id"],
        )
        self._table = KeyedTable(
            spark,
            posixpath.join(path, "trips"),
            _CORRECTED_TRIP,
            ["trip_id"],
            # Compact rarely: a snapshot rewrites all trips, which far outnumber their corrections.
            compact_every=200,
        )

    def create(self, trips: DataFrame) -> None:
        """Create the table from deduplicated trips if it does not exist."""
        defaults = {name: lit(None) for name in VERSION_COLUMNS} | {
            "voided": lit(False)
        }
        self._table.create(deduplicate_trips(trips).withColumns(defaults))

    def merge(self, label: str, corrections: DataFrame) -> None:
        """Merge a batch of corrections, skipping it if its label was already applied.

        Any correction supersedes an uncorrected trip, so the batch is compared only with existing
        corrections for the same trips. The bulk of the table is neither read nor rewritten.
        """
        self.quarantine.upsert(label, corrections.filter(~is_valid_correction()))
        existing = self._table.read(only=corrections).filter(isnotnull("correction_id"))
        self._table.upsert(label, _get_superseding_corrections(corrections, existing))

    def catch_up(self, corrections: DataFrame, batches: int = DEFAULT_BATCHES) -> None:
        """Merge all corrections past the ``correction_id`` watermark."""
        pending = batches_by_id(
            corrections, "correction_id", self._table.labels(), batches
        )
        for label, batch in pending.items():
            self.merge(label, batch)

    def read(self) -> DataFrame:
        """Return non-voided trips, with ``corrected`` set where the values come from a put."""
        active_trips = self._table.read().filter(~col("voided"))
        return active_trips.select(
            *TRIP_COLUMNS, isnotnull("correction_id").alias("corrected")
        )


class CabDayTotals:
    """Persisted totals per cab and day, refreshed only for groups affected by new corrections.

    Alongside ``totals/`` it stores each trip's current correction and the affected groups. A group
    is affected if it contains, or used to contain, a corrected trip.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "cab_id bigint, trip_day date, trip_count bigint, distance double, earnings double"
        self._totals = KeyedTable(
            spark, posixpath.join(path, "totals"), schema, _CAB_DAY
        )
        self._touched = KeyedTable(
            spark, posixpath.join(path, "touched"), schema, _CAB_DAY
        )
        self._in_force = KeyedTable(
            spark,
            posixpath.join(path, "corrections"),
            f"{_CORRECTED_TRIP}, overruled struct<cab_id: bigint, trip_day: date, voided: boolean>",
            ["trip_id"],
        )

    def create(self, trips: DataFrame) -> None:
        """Create the table from the uncorrected trips if it does not exist."""
        self._totals.create(
            deduplicate_trips(_select_cab_day_trips(trips))
            .groupBy(*_CAB_DAY)
            .agg(*_total_aggregates())
        )

    def refresh(self, trips: DataFrame, corrections: DataFrame) -> DataFrame:
        """Apply new corrections and return the totals of all groups affected so far.

        Only groups that the newly corrected trips leave or enter are rewritten. A group that
        becomes empty is deleted from the totals and returned with zeros.
        """
        # An interrupted run may have stored corrections without recomputing their groups.
        for label in islice(self._in_force.labels(), 1):
            self._rewrite_groups(label, trips)
        pending = batches_by_id(
            corrections, "correction_id", self._in_force.labels(), batches=1
        )
        for label, batch in pending.items():
            existing = self._in_force.read(only=batch)
            superseded = struct("cab_id", trip_day(), "voided").alias("overruled")
            self._in_force.upsert(
                label, _get_superseding_corrections(batch, existing, superseded)
            )
            self._rewrite_groups(label, trips)
        return self._touched.read()

    def read(self) -> DataFrame:
        """Return the totals of all non-empty groups."""
        return self._totals.read()

    def _rewrite_groups(self, label: str, trips: DataFrame) -> None:
        """Recompute affected groups, since subtracting a bad value would leave rounding error."""
        if not self._touched.has(label):
            with materialized(
                _get_affected_groups(self._in_force.read_batch(label), trips)
            ) as stale_groups:
                filter_stale = build_key_filter(stale_groups, _CAB_DAY)
                puts = filter_stale(
                    _select_cab_day_trips(self._in_force.read().filter(~col("voided")))
                )
                with materialized(
                    deduplicate_trips(filter_stale(_select_cab_day_trips(trips)))
                ) as original_trips:
                    totals = _corrected_totals(
                        stale_groups,
                        original_trips,
                        self._in_force.read(original_trips),
                        puts,
                    )
                    self._touched.upsert(label, totals, delete_where=~col("is_touched"))
        updated_totals = self._touched.read_batch(label)
        self._totals.upsert(label, updated_totals, delete_where=col("trip_count") == 0)


def _get_superseding_corrections(
    corrections: DataFrame, existing: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Return each trip's latest correction if it is the first or supersedes the existing one.

    ``extra_columns`` are selected from the existing correction and included in the result.
    """
    current_versions = existing.select(
        "trip_id", struct(*VERSION_COLUMNS).alias("in_force"), *extra_columns
    )
    return (
        get_latest_corrections(corrections)
        .join(current_versions, "trip_id", "left")
        .filter(isnull("in_force") | (struct(*VERSION_COLUMNS) > col("in_force")))
    )


def _get_affected_groups(changes: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the cab-day groups that changed trips enter or leave.

    A trip leaves the group of its previous put, or its original group on its first correction.
    """
    new_puts = _select_cab_day_trips(changes.filter(~col("voided")))
    old_puts = filter_complete(
        changes.select("overruled.*").filter(~col("voided")), _CAB_DAY
    )
    original_trips = build_key_filter(changes.filter(isnull("overruled")), ["trip_id"])(
        _select_cab_day_trips(trips)
    )
    return union_all([new_puts, old_puts, original_trips]).select(*_CAB_DAY).distinct()


def _corrected_totals(
    groups: DataFrame,
    original_trips: DataFrame,
    corrections: DataFrame,
    puts: DataFrame,
) -> DataFrame:
    """Compute totals for the given groups from their uncorrected trips and their puts."""
    replaced_ids = corrections.select("trip_id", lit(True).alias("replaced"))
    trip_dfs = [
        original_trips.join(replaced_ids, "trip_id", "left"),
        puts.withColumn("replaced", lit(False)),
    ]
    aggregates = _total_aggregates(counted=~col("replaced").eqNullSafe(True))
    is_touched = (count("replaced") > 0).alias("is_touched")
    return (
        union_all([*trip_dfs, groups]).groupBy(*_CAB_DAY).agg(*aggregates, is_touched)
    )


def _select_cab_day_trips(trips: DataFrame) -> DataFrame:
    return filter_complete(
        trips.select("trip_id", "cab_id", trip_day(), *MEASURES), _CAB_DAY
    )


def _total_aggregates(counted: Column | bool = True) -> list[Column]:
    """Build the group aggregates. A row with a null ``trip_id`` is only a group placeholder."""
    counted = lit(counted)
    return [
        count(when(counted, col("trip_id"))).alias("trip_count"),
        *(
            zeroifnull(F.sum(when(counted, finite_or_null(m)))).alias(m)
            for m in MEASURES
        ),
    ]
