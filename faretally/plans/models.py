"""Queries that fit models to the trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faretally.models.anomalies import score_trips
from faretally.models.clusters import cluster_trips
from faretally.models.fares import impute_earnings
from faretally.models.forecast import forecast_earnings
from faretally.models.robust import robust_tariffs
from faretally.models.tariffs import least_squares_tariffs
from faretally.sources.tables import read_table, read_tables
from faretally.trips.cabs import compute_clipped_rates


def clipped_earning_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cab's typical earnings per unit of distance, excluding outlier trips."""
    return compute_clipped_rates(read_table(spark, data_dir, "trips"))


def robust_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fleet's base fare and rate with a regression robust to faulty readings."""
    return robust_tariffs(*read_tables(spark, data_dir, "trips", "cabs"))


def tariff_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least squares regression of earnings on distance and time for each fleet."""
    return least_squares_tariffs(*read_tables(spark, data_dir, "trips", "cabs"))


def earnings_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing trip earnings, and predict earnings for later trips as a test set."""
    return impute_earnings(*read_tables(spark, data_dir, "trips", "cabs"))


def daily_earnings_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fleet's daily earnings four weeks ahead."""
    return forecast_earnings(read_table(spark, data_dir, "trip_lines"))


def trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paid trip to one of five clusters by distance and earnings."""
    return cluster_trips(read_table(spark, data_dir, "trips"))


def suspicious_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's anomaly score for meter faults and overcharging."""
    return score_trips(*read_tables(spark, data_dir, "trips", "cabs"))
