"""A persisted history of fuel price validity periods per station (SCD Type 2)."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from faretally.incremental.batches import DEFAULT_BATCHES, batches_by_id
from faretally.operators.aggregates import last_by_key, last_values
from faretally.sources.stored import KeyedTable, TotalsTable
from faretally.trips.prices import compute_price_periods, filter_valid_quotes

_STATION_DAY = ["station_id", "business_day"]
_PERIOD = ["station_id", "valid_from"]


class PriceHistory:
    """Price periods per station in ``periods/``, derived from the daily prices in ``days/``.

    A late or corrected quote can split or merge periods. Only the stations in a batch are
    recomputed, and only changed periods are written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._days = TotalsTable(
            spark,
            posixpath.join(path, "days"),
            "station_id bigint, business_day date, price double, quote_id bigint",
            _STATION_DAY,
            last_values(["price", "quote_id"], "quote_id"),
        )
        self._periods = KeyedTable(
            spark,
            posixpath.join(path, "periods"),
            "station_id bigint, valid_from date, valid_to date, price double, quoted_days bigint",
            _PERIOD,
        )

    def merge(self, label: str, quotes: DataFrame) -> None:
        """Merge a batch of quotes, skipping it if its label was already applied."""
        self._days.upsert(
            label, last_by_key(filter_valid_quotes(quotes), _STATION_DAY, "quote_id")
        )
        stations = self._days.read_batch(label).select("station_id")
        values = struct("valid_to", "price", "quoted_days")
        existing = self._periods.read(only=stations).select(
            *_PERIOD, values.alias("stored")
        )
        joined = compute_price_periods(self._days.read(only=stations)).join(
            existing, _PERIOD, "full"
        )
        changed_periods = joined.filter(~values.eqNullSafe(col("stored")))
        self._periods.upsert(label, changed_periods, delete_where=isnull("price"))

    def catch_up(self, quotes: DataFrame, batches: int = DEFAULT_BATCHES) -> None:
        """Merge all quotes past the ``quote_id`` watermark."""
        pending = batches_by_id(quotes, "quote_id", self._periods.labels(), batches)
        for label, batch in pending.items():
            self.merge(label, batch)

    def read(self) -> DataFrame:
        """Return the periods as of the last committed batch."""
        return self._periods.read()
