"""Prediction of expected trip earnings by robust regression per fleet."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from faretally.functions.dates import day_of, minutes_between
from faretally.functions.numbers import clamp, is_finite, is_positive, log_bin
from faretally.models.solvers import fit_huber, weighted_median
from faretally.models.tariffs import MIN_TRIPS
from faretally.operators.aggregates import row_count, sums
from faretally.operators.joins import join_lookup
from faretally.sources.scratch import checkpoint
from faretally.trips.feed import (
    MAX_DISTANCE_PER_MINUTE,
    deduplicate_trips,
    with_fleet_id,
)

TRAIN_BEFORE = date(2024, 7, 1)

# Longer durations are treated as clock errors.
MAX_MINUTES = 12 * 60

# Feature columns for each basis. A trip's basis identifies which of its readings are valid.
BASES = {
    "both": ["distance", "minutes"],
    "distance": ["distance"],
    "minutes": ["minutes"],
}

_READINGS = ("distance", "minutes", "earnings")
_TARIFF_COLUMNS = ("base_fare", "per_distance", "per_minute")


def with_basis(trips: DataFrame) -> DataFrame:
    """Add ``minutes`` (null unless the duration is plausible) and the prediction ``basis``.

    If the implied speed is impossible, the distance is treated as the invalid reading.
    """
    elapsed = minutes_between("pickup_at", "dropoff_at")
    with_minutes = trips.withColumn(
        "minutes", when((elapsed > 0) & (elapsed <= MAX_MINUTES), elapsed)
    )
    is_plausible_speed = col("distance") <= MAX_DISTANCE_PER_MINUTE * col("minutes")
    basis = (
        when(is_positive("distance") & is_plausible_speed, "both")
        .when(isnotnull("minutes"), "minutes")
        .when(is_positive("distance"), "distance")
    )
    return with_minutes.withColumn("basis", basis)


@dataclass(frozen=True)
class FareModel:
    """Linear tariffs per fleet and basis.

    Tariffs with a null ``fleet_id`` are fitted on all trips. They are the fallback for cabs without
    a fleet and for fleets with too few trips.
    """

    tariffs: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> FareModel:
        """Fit the model on trips with a ``fleet_id`` column, a ``basis`` and finite earnings.

        A single pass aggregates the trips into cells of binned readings. The tariffs minimise the
        cells' absolute errors normalised by trip length, so an outlier in earnings or distance has
        no more influence than a typical trip.
        """
        bins = {
            f"{name}_bin": log_bin(name, 8 if name == "earnings" else 4)
            for name in _READINGS
        }
        cells = (
            trips.where(isnotnull("basis"))
            .withColumns(bins)
            .groupBy("fleet_id", "basis", *bins)
            .agg(row_count("trips"), *sums(*_READINGS))
        )
        fleet_and_global_ids = array_distinct(array("fleet_id", lit(None)))
        # Casting to float drops summation-order rounding noise, keeping the fit deterministic.
        means = [
            (F.sum(name) / F.sum("trips")).cast("float").alias(name)
            for name in _READINGS
        ]
        pooled_cells = (
            cells.withColumn("fleet_id", explode(fleet_and_global_ids))
            .groupBy("fleet_id", "basis", *bins)
            .agg(*sums("trips"), *means)
        )
        return cls(checkpoint(_fit_tariffs(pooled_cells, list(bins))))

    def predict(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add finite expected earnings as ``output_col``; null without a basis or training data."""
        tariff = struct(*_TARIFF_COLUMNS)
        fleet_tariffs = self.tariffs.select("fleet_id", "basis", tariff.alias("own"))
        # At most one row per basis, so this is safe to broadcast.
        global_tariffs = self.tariffs.where(isnull("fleet_id")).select(
            "basis", tariff.alias("common")
        )
        base_fare, per_distance, per_minute = (
            coalesce("own", "common")[x] for x in _TARIFF_COLUMNS
        )
        distance = when(is_positive("distance"), col("distance")).otherwise(0)
        fare = base_fare + per_distance * distance + per_minute * zeroifnull("minutes")
        finite_fare = when(
            fare.isNotNull(), clamp(fare, -sys.float_info.max, sys.float_info.max)
        )
        return (
            join_lookup(trips, fleet_tariffs, ["fleet_id", "basis"], "left")
            .join(broadcast(global_tariffs), "basis", "left")
            .select(*trips.columns, finite_fare.alias(output_col))
        )


def _fit_tariffs(cells: DataFrame, bin_cols: list[str]) -> DataFrame:
    def fit_tariff(
        training_cells: pd.DataFrame, features: list[str]
    ) -> tuple[float, float, float]:
        weights = training_cells["trips"].to_numpy()
        readings = np.nan_to_num(training_cells[features].to_numpy()).astype(float)
        earnings = np.nan_to_num(training_cells["earnings"].to_numpy()).astype(float)
        medians = [weighted_median(column, weights) or 1.0 for column in readings.T]
        trip_length = 1 + np.abs(readings / medians).sum(axis=1)
        design = (
            np.column_stack([np.ones(len(training_cells)), readings])
            / trip_length[:, None]
        )
        threshold = 0.02 * weighted_median(np.abs(earnings), weights) or 1.0
        base_fare, *rates = fit_huber(
            design, earnings / trip_length, weights, threshold
        )
        rate_by_feature = dict(zip(features, rates))
        return (
            base_fare,
            rate_by_feature.get("distance", 0.0),
            rate_by_feature.get("minutes", 0.0),
        )

    def fit_fleet(fleet_cells: pd.DataFrame) -> pd.DataFrame:
        fleet_cells = fleet_cells.sort_values(["basis", *bin_cols])
        fleet_id = fleet_cells["fleet_id"].iloc[0]
        tariffs = []
        for basis, features in BASES.items():
            training_cells = fleet_cells[fleet_cells["basis"].isin(["both", basis])]
            if training_cells["trips"].sum() >= (1 if fleet_id is None else MIN_TRIPS):
                tariffs.append((fleet_id, basis, *fit_tariff(training_cells, features)))
            elif fleet_id is None:
                tariffs.append(
                    (fleet_id, basis, *fit_tariff(fleet_cells, ["distance"]))
                )
        return pd.DataFrame(tariffs)

    # Pass the ID as a string, because pandas would convert a nullable 64-bit integer to a float.
    return (
        cells.withColumn("fleet_id", col("fleet_id").cast("string"))
        .groupBy("fleet_id")
        .applyInPandas(
            fit_fleet,
            "fleet_id string, basis string, base_fare double, per_distance double,"
            " per_minute double",
        )
        .withColumn("fleet_id", col("fleet_id").cast("bigint"))
    )


def impute_earnings(
    trips: DataFrame, cabs: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict earnings for trips that lack them (``missing``) and for held-out trips (``test``).

    The model is trained only on trips that ended before ``train_before``; later trips are held out.
    """
    valid_trips = trips.where(isnotnull("dropoff_at") & is_positive("distance"))
    is_training = is_finite("earnings") & (
        day_of("dropoff_at") < lit(train_before.isoformat())
    )
    training_trips, scoring_trips = (
        with_basis(with_fleet_id(deduplicate_trips(valid_trips.where(condition)), cabs))
        for condition in (is_training, ~is_training)
    )
    subset = when(is_finite("earnings"), "test").otherwise("missing").alias("subset")
    predictions = FareModel.fit(training_trips).predict(
        scoring_trips, "predicted_earnings"
    )
    return predictions.select("trip_id", subset, "predicted_earnings")
