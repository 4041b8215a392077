"""Per-fleet tariffs fitted by Huber regression, which is robust to faulty meter readings.

Each pass over the trips computes the exact loss of the current fit and aggregates the trips into
cells by distance and residual. The next fit minimises the loss on the cell means. Because the loss
is convex, that minimum is a lower bound on the loss of any fit to the trips, and a fleet has
converged once its exact loss is close to this bound. This typically takes two or three passes.
Based on Park and Klabjan, "An aggregate and iterative disaggregate algorithm with proven
optimality in machine learning" (2016).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, col, first, greatest, least, lit, struct

from faretally.arguments import require_at_least
from faretally.functions.numbers import clamp, log_bin
from faretally.models.solvers import (
    ConvergenceError,
    fit_huber,
    huber_loss,
    weighted_median,
)
from faretally.models.tariffs import MIN_TRIPS, get_paid_fleet_trips
from faretally.operators.aggregates import row_count
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_all
from faretally.sources.scratch import checkpoint, materialize
from faretally.trips.feed import MEASURES

# The loss is quadratic for residuals up to this magnitude and linear beyond it.
HUBER_THRESHOLD = 1.0

# A fit has converged once its mean loss is provably within either tolerance of the optimum.
RELATIVE_MARGIN = 8e-4
ABSOLUTE_MARGIN = 8e-7

# Bins per factor of e near the centre of the grid. These give 160 * 638 cells, which bounds a
# task's input to about 100,000 rows per fleet.
_DISTANCE_RESOLUTION, _RESIDUAL_RESOLUTION = 8, 32

# Parameters for the first pass: the coefficients, and the centre and scale of the distance bins.
_INITIAL_PARAMS = {"base_fare": 0.0, "rate": 0.0, "middle": 0.0, "width": 0.1}


def robust_tariffs(
    trips: DataFrame, cabs: DataFrame, min_trips: int = MIN_TRIPS, max_passes: int = 50
) -> DataFrame:
    """Fit ``earnings = base_fare + rate * distance`` to each fleet's paid trips.

    Fleets with fewer than ``min_trips`` paid trips or only one distinct distance are excluded.
    Raises ``ConvergenceError`` if any fit is not provably within tolerance after ``max_passes``.
    """
    require_at_least(2, max_passes=max_passes)
    points = materialize(
        get_paid_fleet_trips(trips, cabs).select("fleet_id", *MEASURES)
    )
    initial_points = points.withColumns(
        {name: lit(value) for name, value in _INITIAL_PARAMS.items()}
    )
    unconverged = checkpoint(
        _solve_per_fleet(_aggregate_grid_cells(initial_points), min_trips)
    )

    tolerance = greatest(RELATIVE_MARGIN * col("loss_bound"), lit(ABSOLUTE_MARGIN))
    fits = []
    for _ in range(1, max_passes):
        with_params = join_lookup(
            points, unconverged.select("fleet_id", "next.*"), ["fleet_id"]
        )
        fits.append(
            checkpoint(_solve_per_fleet(_aggregate_grid_cells(with_params), min_trips))
        )
        unconverged = fits[-1].where(col("mean_loss") > col("loss_bound") + tolerance)
        if unconverged.isEmpty():
            break
    else:
        raise ConvergenceError(
            f"some tariffs could not be shown to be optimal in {max_passes} passes"
        )

    best_fit = F.min(struct("mean_loss", "base_fare", "rate")).alias("best")
    return (
        union_all(fits)
        .groupBy("fleet_id", "trip_count")
        .agg(best_fit)
        .select(
            "fleet_id", "trip_count", "best.base_fare", "best.rate", "best.mean_loss"
        )
    )


def _grid_bin(value: Column, resolution: int) -> Column:
    """Apply ``log_bin`` with wider bins in the tails, where the linear loss needs fewer bins."""
    return log_bin(clamp(asinh(value), -24.0, 24.0) / 4, 4 * resolution)


def _aggregate_grid_cells(trips: DataFrame) -> DataFrame:
    """Aggregate trips by distance and residual bin. Rows must include their fleet's current fit."""
    residual = col("earnings") - col("base_fare") - col("rate") * col("distance")
    scaled_distance = (col("distance") - col("middle")) / col("width")
    clipped = least(F.abs(residual), lit(HUBER_THRESHOLD))
    return trips.groupBy(
        "fleet_id",
        _grid_bin(scaled_distance, _DISTANCE_RESOLUTION).alias("distance_bin"),
        _grid_bin(residual * 30, _RESIDUAL_RESOLUTION).alias("residual_bin"),
    ).agg(
        first("base_fare").alias("base_fare"),
        first("rate").alias("rate"),
        row_count("trips"),
        avg("distance").alias("distance"),
        F.min("distance").alias("shortest"),
        F.max("distance").alias("longest"),
        avg(residual).alias("residual"),
        F.sum(clipped * (F.abs(residual) - clipped / 2)).alias("loss"),
    )


def _solve_per_fleet(cells: DataFrame, min_trips: int) -> DataFrame:
    """Return each fleet's current fit and loss, a loss lower bound and the ``next`` parameters."""

    def fit_fleet(fleet_cells: pd.DataFrame) -> pd.DataFrame:
        counts = fleet_cells["trips"].to_numpy()
        bounds = fleet_cells[["shortest", "longest"]].to_numpy()
        if counts.sum() < min_trips or bounds.min() == bounds.max():
            return pd.DataFrame()
        distances, residuals = np.nan_to_num(
            fleet_cells[["distance", "residual"]].to_numpy()
        ).T
        median_distance = weighted_median(distances, counts)
        max_deviations = np.abs(bounds - median_distance).max(axis=1)

        design = np.column_stack(
            [np.ones(len(fleet_cells)), distances - median_distance]
        )
        intercept_delta, slope_delta = fit_huber(
            design, residuals, counts, HUBER_THRESHOLD
        )
        losses = huber_loss(
            residuals - design @ (intercept_delta, slope_delta), HUBER_THRESHOLD
        )
        fit = {
            name: fleet_cells[name].iloc[0]
            for name in ("fleet_id", "base_fare", "rate")
        }
        fit["trip_count"] = counts.sum()
        fit["mean_loss"] = fleet_cells["loss"].sum() / counts.sum()
        fit["loss_bound"] = np.average(losses, weights=counts)
        fit["next"] = {
            "base_fare": fit["base_fare"]
            + intercept_delta
            - slope_delta * median_distance,
            "rate": fit["rate"] + slope_delta,
            "middle": median_distance,
            "width": weighted_median(max_deviations, counts) or max_deviations.max(),
        }
        return pd.DataFrame([fit])

    return cells.groupBy("fleet_id").applyInPandas(
        fit_fleet,
        "fleet_id bigint, base_fare double, rate double, trip_count bigint, mean_loss double,"
        f" loss_bound double, next struct<{', '.join(f'{name} double' for name in _INITIAL_PARAMS)}>",
    )
