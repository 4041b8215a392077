"""Schemas and readers for the standard tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Raw text, one row per line. line_id increases in ingestion order.
LINE_SCHEMA = "line_id bigint, file_name string, arrived_at timestamp_ntz, line string"

SCHEMAS = {
    "trip_lines": f"{LINE_SCHEMA}, fleet_id bigint",
    "fuel_lines": LINE_SCHEMA,
    "draw_lines": LINE_SCHEMA,
    "archive_count_lines": LINE_SCHEMA,
    "archive_total_lines": LINE_SCHEMA,
    "trips": (
        "trip_id bigint, cab_id bigint, pickup_at timestamp_ntz, dropoff_at timestamp_ntz,"
        " pickup_zone bigint, dropoff_zone bigint, distance double, earnings double,"
        " remark string, sent_at timestamp_ntz"
    ),
    "trip_corrections": (
        "correction_id bigint, trip_id bigint, change_kind string, cab_id bigint,"
        " dropoff_at timestamp_ntz, distance double, earnings double, issued_at timestamp_ntz"
    ),
    "cabs": "cab_id bigint, fleet_id bigint, station_id bigint, distance_per_unit double",
    "fuel_quotes": (
        "quote_id bigint, station_id bigint, business_day date, price double,"
        " sent_at timestamp_ntz"
    ),
    "draws": (
        "draw_id bigint, game_id bigint, drawn_at timestamp_ntz, numbers string,"
        " multiplier int, sent_at timestamp_ntz"
    ),
    "games": "game_id bigint, game_name string, pick_count int, max_number int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def table_paths(data_dir: str, *names: str) -> list[str]:
    """Return the paths of several standard tables, in the order given."""
    return [table_path(data_dir, name) for name in names]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several standard tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
