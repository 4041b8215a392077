"""Streaming jobs for the live trip feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from faretally.operators.aggregates import sum_by_key
from faretally.sources.scratch import cached
from faretally.sources.stored import AppendTable, TotalsTable
from faretally.streaming.base import StreamJob
from faretally.streaming.deliveries import DeliveryLog, is_late_event
from faretally.trips.feed import MEASURES, is_valid_trip, trip_day, with_fleet_id

WINDOW_DURATION = "1 hour"
SLIDE_DURATION = "15 minutes"

_TRIP_SCHEMA = "trip_id bigint, cab_id bigint, dropoff_at timestamp_ntz, distance double, earnings double"
_REQUIRED_COLUMNS = ["trip_id", "cab_id", "dropoff_at", *MEASURES, "sent_at"]


class TripIngestionStream(StreamJob):
    """Ingest each trip exactly once, routing invalid trips to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = DeliveryLog(
            spark, self._path("quarantine"), _TRIP_SCHEMA, "trip_id"
        )
        self._trips = DeliveryLog(
            spark, self._path("table"), f"{_TRIP_SCHEMA}, trip_day date", "trip_id"
        )

    def read(self) -> DataFrame:
        return self._trips.read().select(
            "trip_id", "cab_id", "dropoff_at", "trip_day", *MEASURES
        )

    def _select(self, trips: DataFrame) -> DataFrame:
        return trips.select(*_REQUIRED_COLUMNS)

    def _add(self, label: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self.quarantine.land(label, batch_df.filter(~is_valid_trip()))
            self._trips.land(
                label, batch_df.filter(is_valid_trip()).select("*", trip_day())
            )


class SlidingTotalStream(StreamJob):
    """Maintain per-fleet totals over one-hour windows that slide every 15 minutes.

    Takes a trip stream and the static cabs table. Trips exceeding the allowed lateness are routed
    to ``overdue``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.overdue = AppendTable(
            spark, self._path("overdue"), f"{_TRIP_SCHEMA}, sent_at timestamp_ntz"
        )
        self._deliveries = DeliveryLog(
            spark, self._path("deliveries"), _TRIP_SCHEMA, "trip_id"
        )
        self._table = TotalsTable(
            spark,
            self._path("table"),
            "fleet_id bigint, window_start timestamp_ntz, trip_count bigint, distance double,"
            " earnings double",
            ["fleet_id", "window_start"],
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _select(self, trips: DataFrame) -> DataFrame:
        return trips.filter(isnotnull("dropoff_at")).select(*_REQUIRED_COLUMNS)

    def _add(self, label: str, batch_df: DataFrame, cabs: DataFrame) -> None:
        with cached(batch_df):
            new_trips = self._deliveries.land(label, batch_df)
        self.overdue.append(label, new_trips.filter(is_late_event("dropoff_at")))
        on_time_trips = with_fleet_id(
            new_trips.filter(is_valid_trip() & ~is_late_event("dropoff_at")), cabs
        )
        self._table.upsert(label, compute_sliding_totals(on_time_trips))


def compute_sliding_totals(trips: DataFrame) -> DataFrame:
    """Compute totals per fleet and window, pre-aggregating by slide to limit row fan-out."""
    slides = sum_by_key(
        trips,
        ["fleet_id", F.window("dropoff_at", SLIDE_DURATION)],
        MEASURES,
        "trip_count",
    )
    slides = slides.withColumn("slide_start", col("window.start")).drop("window")
    window = F.window("slide_start", WINDOW_DURATION, SLIDE_DURATION)
    totals = sum_by_key(slides, ["fleet_id", window], ["trip_count", *MEASURES])
    return totals.withColumn("window_start", col("window.start")).drop("window")
