"""Jobs that aggregate trips by day and subtract fuel costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from faretally.functions.fuel import DISTANCE_PER_UNIT, net_earnings
from faretally.jobs.output import JobOutput
from faretally.operators.aggregates import row_count, sums
from faretally.operators.joins import join_lookup
from faretally.operators.ordering import sort_by_key
from faretally.sources import layouts
from faretally.sources.delimited import aggregate_lines, parse_lines
from faretally.sources.lines import Paths, read_lines
from faretally.sources.scratch import checkpoint
from faretally.sources.sinks import write_table
from faretally.trips.daily import (
    compute_daily_totals_with_rejects,
    get_saved_totals_with_rejects,
)
from faretally.trips.feed import MEASURES
from faretally.trips.prices import get_daily_prices_with_rejects

# Output subfolders.
AGGREGATE = "aggregate"
JOIN = "join"
TOTALS = "totals"
REJECTED_FILES = "rejected_files"


def run_daily_totals(
    spark: SparkSession,
    trips: Paths,
    output: str,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Sum distance and earnings per drop-off day.

    Writes ``aggregate/`` as ``day_key,distance,earnings``, sorted by day key in byte order.
    """
    out = JobOutput(spark, output, [AGGREGATE], ["trips"], resume)
    if out.lacks(AGGREGATE):
        _write_by_day(
            out,
            AGGREGATE,
            _aggregate_daily_totals(read_lines(spark, trips), out, strict),
        )
    return out.read_text(AGGREGATE, layouts.SAVED_TOTALS)


def run_daily_net(
    spark: SparkSession,
    trips: Paths,
    fuel: Paths,
    output: str,
    distance_per_unit: float = DISTANCE_PER_UNIT,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Compute daily earnings net of fuel cost.

    Writes ``aggregate/`` with every trip day as ``day_key,distance,earnings,0.0``, where the last
    field is a placeholder for the price. Then writes ``join/`` with the days that have a price,
    as ``day_key,net_earnings``. Both are sorted by day key in byte order.
    """
    net_column = net_earnings(distance_per_unit)
    out = JobOutput(spark, output, [AGGREGATE, JOIN], ["trips", "fuel"], resume)
    if out.lacks(JOIN):
        if out.lacks(AGGREGATE):
            totals = _aggregate_daily_totals(read_lines(spark, trips), out, strict)
            _write_by_day(out, AGGREGATE, totals.withColumn("price", lit(0.0)))
        prices = _load_fuel_prices(read_lines(spark, fuel), out, strict)
        joined = out.read_text(AGGREGATE, layouts.SAVED_TOTALS).join(prices, "day_key")
        _write_by_day(out, JOIN, joined.select("day_key", net_column))
    return out.read_text(JOIN, layouts.SAVED_NET)


def run_daily_net_from_totals(
    spark: SparkSession,
    totals: Paths,
    fuel: Paths,
    output: str,
    distance_per_unit: float = DISTANCE_PER_UNIT,
    strict: bool = False,
) -> DataFrame:
    """Compute net earnings from saved totals, per file, without reading the original trips.

    Writes ``join/`` as ``file_name,day_key,distance,earnings,price,net_earnings``.
    """
    net_column = net_earnings(distance_per_unit)
    out = JobOutput(spark, output, [JOIN], ["totals", "fuel"])
    saved_totals, rejected = get_saved_totals_with_rejects(
        read_lines(spark, totals), strict
    )
    out.quarantine("totals", rejected)
    joined = join_lookup(
        saved_totals,
        _load_fuel_prices(read_lines(spark, fuel), out, strict),
        ["day_key"],
    )
    daily_net = joined.select("file_name", "day_key", *MEASURES, "price", net_column)
    out.write_text(JOIN, daily_net, layouts.COMMA)
    return daily_net


def run_whole_file_totals(spark: SparkSession, trips: Paths, output: str) -> DataFrame:
    """Total the trips per day, leaving out every file that has a malformed line.

    Writes ``rejected_files/`` with each such file's first malformed line, and ``totals/`` as
    ``day_key,trip_count,file_count,distance,earnings``.
    """
    out = JobOutput(spark, output, [REJECTED_FILES, TOTALS])
    file_day_totals, rejected = aggregate_lines(
        parse_lines(read_lines(spark, trips), layouts.TRIPS, text_key="day_key"),
        ["file_name", "day_key"],
        [row_count("trip_count"), *sums(*MEASURES)],
    )
    first_errors = (
        rejected.groupBy("file_name")
        .agg(F.min(struct("line_id", "reason", "line")).alias("first"))
        .select("file_name", "first.*")
    )
    rejected_files = write_table(first_errors, out.path(REJECTED_FILES))
    totals = checkpoint(
        join_lookup(
            file_day_totals, rejected_files.select("file_name"), ["file_name"], "anti"
        )
        .groupBy("day_key")
        .agg(*sums("trip_count"), row_count("file_count"), *sums(*MEASURES))
    )
    _write_by_day(out, TOTALS, totals)
    return totals


def _aggregate_daily_totals(
    trip_lines: DataFrame, out: JobOutput, strict: bool
) -> DataFrame:
    totals, rejected = compute_daily_totals_with_rejects(trip_lines, strict)
    out.quarantine("trips", rejected)
    return totals.select("day_key", *MEASURES)


def _load_fuel_prices(fuel_lines: DataFrame, out: JobOutput, strict: bool) -> DataFrame:
    prices, rejected = get_daily_prices_with_rejects(fuel_lines, strict)
    out.quarantine("fuel", rejected)
    return prices


def _write_by_day(out: JobOutput, folder: str, df: DataFrame) -> None:
    out.write_text(folder, sort_by_key(df, ["day_key"]), layouts.COMMA)
