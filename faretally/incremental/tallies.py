"""All-time aggregates, initialized from archived runs and updated incrementally from new lines."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from faretally.draws.tokens import count_tokens
from faretally.incremental.batches import DEFAULT_BATCHES, batches_by_arrival
from faretally.operators.aggregates import last_by_key, sum_by_key
from faretally.sources.delimited import parse_valid_lines
from faretally.sources.layouts import SAVED_TOKEN_COUNTS, SAVED_TOTALS
from faretally.sources.stored import TotalsTable
from faretally.trips.daily import compute_daily_totals
from faretally.trips.feed import MEASURES


class IncrementalAggregate(ABC):
    """A persisted table of sums per key. Results do not depend on how the input is batched."""

    key: str
    schema: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = TotalsTable(spark, path, self.schema, [self.key])

    def create(self, archive_lines: DataFrame) -> None:
        """Create the table from the archive if it does not exist."""
        self._table.create(self._from_archive(archive_lines))

    def merge(self, label: str, lines: DataFrame) -> None:
        """Merge a batch of lines, skipping it if its label was already applied."""
        self._table.upsert(label, self._from_lines(lines))

    def catch_up(self, lines: DataFrame, batches: int = DEFAULT_BATCHES) -> None:
        """Merge all lines past the ``line_id`` watermark."""
        for label, batch in batches_by_arrival(
            lines, self._table.labels(), batches
        ).items():
            self.merge(label, batch)

    def read(self) -> DataFrame:
        """Return the table as of its last committed batch."""
        return self._table.read()

    @abstractmethod
    def _from_archive(self, archive_lines: DataFrame) -> DataFrame:
        """Build the table's initial rows from the archive."""

    @abstractmethod
    def _from_lines(self, lines: DataFrame) -> DataFrame:
        """Aggregate a batch of lines into per-key increments."""


class IncrementalTokenCounts(IncrementalAggregate):
    """Draw frequency per token: archived, new since the archive, and total."""

    key = "token"
    schema = "token string, saved_freq bigint, new_freq bigint, freq bigint"

    def _from_archive(self, archive_lines: DataFrame) -> DataFrame:
        saved_counts = sum_by_key(
            parse_valid_lines(archive_lines, SAVED_TOKEN_COUNTS), ["token"], ["freq"]
        )
        return saved_counts.withColumns({"saved_freq": col("freq"), "new_freq": lit(0)})

    def _from_lines(self, lines: DataFrame) -> DataFrame:
        return count_tokens(lines).withColumns(
            {"saved_freq": lit(0), "new_freq": col("freq")}
        )


class IncrementalDailyTotals(IncrementalAggregate):
    """Daily distance and earnings, with the number of trips added since the archive."""

    key = "day_key"
    schema = "day_key string, new_trips bigint, distance double, earnings double"

    def _from_archive(self, archive_lines: DataFrame) -> DataFrame:
        # Keep the last line per file and day, then sum across files.
        dedup_keys = ["file_name", "day_key"]
        saved_totals = parse_valid_lines(archive_lines, SAVED_TOTALS).select(
            *dedup_keys, "line_id", *MEASURES
        )
        totals = sum_by_key(
            last_by_key(saved_totals, dedup_keys, "line_id"), ["day_key"], MEASURES
        )
        return totals.withColumn("new_trips", lit(0))

    def _from_lines(self, lines: DataFrame) -> DataFrame:
        return compute_daily_totals(lines).withColumnRenamed("trip_count", "new_trips")
