"""Approximate queries based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.draws.combinations import estimate_distinct_combinations
from faretally.draws.tokens import estimate_frequent_tokens
from faretally.sources.scratch import new_scratch_path
from faretally.sources.sinks import write_table
from faretally.sources.tables import read_table, read_tables
from faretally.trips import estimates


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tokens account for at least 1% of all drawn tokens, using fixed memory."""
    return estimate_frequent_tokens(read_table(spark, data_dir, "draw_lines"))


def approx_distinct_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct combinations drawn per game."""
    return estimate_distinct_combinations(
        *read_tables(spark, data_dir, "draws", "games")
    )


def approx_active_cabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active cabs per day and over a trailing 28-day window."""
    return estimates.estimate_active_cabs(read_table(spark, data_dir, "trips"))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of distance and earnings per fleet."""
    return estimates.estimate_fleet_quantiles(read_table(spark, data_dir, "trip_lines"))


def sampled_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly totals from a materialized, deterministic 10% sample of trips."""
    trips_df = read_table(spark, data_dir, "trips")
    sample_df = write_table(
        estimates.sample_trips(trips_df), new_scratch_path(spark, "sample")
    )
    return estimates.estimate_monthly_totals(trips_df, sample_df)
