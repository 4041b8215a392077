"""Fuel prices. If a day has several prices, the last one read takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
)

from faretally.functions.dates import iso_date
from faretally.functions.numbers import is_finite
from faretally.operators.aggregates import last_by_key, last_values
from faretally.operators.rows import filter_complete
from faretally.sources.delimited import aggregate_lines, parse_valid_lines, parse_lines
from faretally.sources.layouts import AREA_PRICE_FIELDS, FUEL, FUEL_AREAS

_STATION_DAY_KEYS = ["station_id", "business_day"]


def parse_price_lines(fuel_lines: DataFrame) -> DataFrame:
    """Parse valid fuel lines into ``line_id``, ``day_key`` and ``price``."""
    return parse_valid_lines(fuel_lines, FUEL).select("line_id", "day_key", "price")


def get_daily_prices(fuel_lines: DataFrame) -> DataFrame:
    """Return the latest ``price`` for each ``day_key``."""
    return last_by_key(parse_price_lines(fuel_lines), ["day_key"], "line_id").drop(
        "line_id"
    )


def get_daily_prices_with_rejects(
    fuel_lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``day_prices`` and the malformed lines, from a single pass."""
    parsed = parse_lines(fuel_lines, FUEL, strict)
    return aggregate_lines(parsed, ["day_key"], last_values(["price"], "line_id"))


def get_prices_by_date(
    fuel_lines: DataFrame, date_column: str, finite_only: bool
) -> DataFrame:
    """Return the latest ``price`` per strict ``yyyy-MM-dd`` day key, parsed as ``date_column``."""
    lines = parse_price_lines(fuel_lines)
    if finite_only:
        lines = lines.filter(is_finite("price"))
    prices = lines.select(iso_date("day_key").alias(date_column), "price", "line_id")
    return last_by_key(
        prices.filter(isnotnull(date_column)), [date_column], "line_id"
    ).drop("line_id")


def get_prices_by_area(fuel_lines: DataFrame) -> DataFrame:
    """Return the latest ``price`` per ``day_key`` and area (by position, in ``price_field``)."""
    area_prices = [
        struct(lit(field.position).alias("price_field"), col(field.name).alias("price"))
        for field in AREA_PRICE_FIELDS
    ]
    prices = (
        parse_valid_lines(fuel_lines, FUEL_AREAS)
        .select("line_id", "day_key", inline(array(*area_prices)))
        .filter(isnotnull("price"))
    )
    return last_by_key(prices, ["day_key", "price_field"], "line_id").drop("line_id")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes that have a station, a business day and a finite price."""
    valid_quotes = filter_complete(quotes, _STATION_DAY_KEYS).filter(is_finite("price"))
    return valid_quotes.select(*_STATION_DAY_KEYS, "quote_id", "price")


def get_station_prices(quotes: DataFrame) -> DataFrame:
    """Return the ``price`` of the latest valid quote for each station and business day."""
    return last_by_key(filter_valid_quotes(quotes), _STATION_DAY_KEYS, "quote_id").drop(
        "quote_id"
    )


def compute_price_periods(station_prices: DataFrame) -> DataFrame:
    """Collapse each station's runs of equal prices into periods, valid until the next begins."""
    station_window = Window.partitionBy("station_id").orderBy("business_day")
    boundary_columns = {
        "opens": ~col("price").eqNullSafe(lag("price").over(station_window)),
        "place": count("*").over(station_window),
        "end": count("*").over(Window.partitionBy("station_id")) + 1,
    }
    period_starts = station_prices.withColumns(boundary_columns).filter("opens")
    return period_starts.select(
        "station_id",
        col("business_day").alias("valid_from"),
        lead("business_day").over(station_window).alias("valid_to"),
        "price",
        (coalesce(lead("place").over(station_window), "end") - col("place")).alias(
            "quoted_days"
        ),
    )
