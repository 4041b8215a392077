"""Streaming jobs for the fuel quote feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, desc, inline, lit, struct, when

from faretally.operators.aggregates import last_by_key
from faretally.operators.ranking import top_k_per_key
from faretally.operators.rows import union_all
from faretally.sources.scratch import cached
from faretally.sources.stored import KeyedTable
from faretally.streaming.base import StreamJob
from faretally.trips.prices import filter_valid_quotes

# Stored columns for each station's two most recent quoted business days.
_CURRENT_QUOTE_COLUMNS = ("business_day", "price", "quote_id")
_PREVIOUS_QUOTE_COLUMNS = ("previous_day", "previous_price", "previous_quote_id")


class LatestPriceStream(StreamJob):
    """Maintain the current and previous price for each station.

    Only quotes for a station's latest two days are stored, since an older day can never re-enter
    the top two. Late and corrected quotes are ranked together with the stored ones.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(
            spark,
            self._path("table"),
            "station_id bigint, business_day date, price double, quote_id bigint,"
            " previous_day date, previous_price double, previous_quote_id bigint",
            ["station_id"],
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("quote_id", "previous_quote_id")

    def _select(self, quotes: DataFrame) -> DataFrame:
        return filter_valid_quotes(quotes).withColumn("is_new", lit(True))

    def _add(self, label: str, batch_df: DataFrame) -> None:
        with cached(batch_df):
            stored = _unpivot_to_quotes(self._table.read(only=batch_df))
            self._table.upsert(
                label,
                _get_latest_two_quotes(union_all([batch_df, stored])).filter("changed"),
            )


def _get_latest_two_quotes(quotes: DataFrame) -> DataFrame:
    daily_quotes = last_by_key(quotes, ["station_id", "business_day"], "quote_id")
    latest = top_k_per_key(daily_quotes, ["station_id"], [desc("business_day")], k=2)
    pivot_exprs = [
        F.max(when(col("pos") == pos, col(quote_col))).alias(name)
        for pos, names in enumerate(
            (_CURRENT_QUOTE_COLUMNS, _PREVIOUS_QUOTE_COLUMNS), start=1
        )
        for quote_col, name in zip(_CURRENT_QUOTE_COLUMNS, names)
    ]
    return latest.groupBy("station_id").agg(
        *pivot_exprs, bool_or("is_new").alias("changed")
    )


def _unpivot_to_quotes(stations: DataFrame) -> DataFrame:
    quote_structs = [
        struct(
            *(
                col(name).alias(quote_col)
                for quote_col, name in zip(_CURRENT_QUOTE_COLUMNS, names)
            )
        )
        for names in (_CURRENT_QUOTE_COLUMNS, _PREVIOUS_QUOTE_COLUMNS)
    ]
    return filter_valid_quotes(
        stations.select("station_id", inline(array(*quote_structs)))
    )
