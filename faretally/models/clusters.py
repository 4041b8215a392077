"""K-means clustering of trips by log distance and log earnings.

Running k-means directly on the trips takes dozens of passes per initialisation. Instead, one pass
aggregates the points into a grid around each centre, and the restarts run on that grid. The next
pass evaluates the result exactly and refines the grid, so two passes are usually enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    floor,
    get,
    lit,
    log,
    var_pop,
)

from faretally.arguments import require_at_least
from faretally.functions.columns import with_columns_once
from faretally.functions.numbers import clamp
from faretally.models.solvers import (
    ConvergenceError,
    cluster_means,
    fit_centres,
    refine_centres,
)
from faretally.sources.scratch import materialize
from faretally.trips.feed import get_paid_trips

_FEATURE_COLUMNS = ("log_distance", "log_earnings")

# Grid cells per standard deviation near a centre. Cells widen with distance from the centre.
_CELLS_PER_SPREAD = 5

# Grid radius in cells, which bounds a summary to 81 * 81 cells per centre.
_GRID_RADIUS = 40

# Convergence tolerances for a centre's distance to its cluster mean: absolute and relative.
_MAX_SHIFT = 0.01
_MAX_SHIFT_IN_SPREADS = 0.1

# Candidate centres are accepted only if their cost is below this fraction of the current cost.
_MIN_GAIN = 0.98


def cluster_trips(trips: DataFrame, k: int = 5, max_passes: int = 100) -> DataFrame:
    """Assign each paid trip to its nearest centre. Centres are numbered from 1 in ascending order.

    Produces ``k`` non-empty clusters, or one per distinct point if there are fewer than ``k``.
    Raises ``ConvergenceError`` if the centres do not converge within ``max_passes``.
    """
    require_at_least(1, k=k)
    features = [
        log("distance").alias(_FEATURE_COLUMNS[0]),
        log("earnings").alias(_FEATURE_COLUMNS[1]),
    ]
    points = materialize(get_paid_trips(trips).select("trip_id", *features))
    centres = find_centres(points, k, max_passes)
    return _assign_clusters(points, centres).select(
        "trip_id",
        (col("cluster") + 1).alias("cluster_no"),
        *(
            value.alias(f"centre_{feature}")
            for feature, value in zip(_FEATURE_COLUMNS, _assigned_centre(centres))
        ),
    )


def find_centres(points: DataFrame, k: int, max_passes: int) -> np.ndarray:
    """Return the k-means centres of the points in sorted order."""
    count, variance, *mean = points.agg(
        F.count("*"), _total_variance(), *_clamped_mean()
    ).first()
    if count == 0:
        return np.zeros((1, len(_FEATURE_COLUMNS)))
    centres = np.array([mean])
    for _ in range(max_passes):
        labels, weights, cells, within_cell_cost = _summarise_cells(
            points, centres, variance**0.5 or 1.0
        )
        means = cluster_means(cells, weights, labels)
        assigned_means = means[np.unique(labels, return_inverse=True)[1]]
        cost = within_cell_cost + weights @ ((cells - assigned_means) ** 2).sum(axis=1)

        candidates, candidate_cost = fit_centres(cells, weights, k)
        if (
            len(candidates) <= len(means)
            and within_cell_cost + candidate_cost >= _MIN_GAIN * cost
        ):
            tolerance = min(_MAX_SHIFT, _MAX_SHIFT_IN_SPREADS * (cost / count) ** 0.5)
            if (
                means.shape == centres.shape
                and np.hypot(*(means - centres).T).max() <= tolerance
            ):
                return centres
            candidates, candidate_cost = refine_centres(cells, weights, means)
        centres = np.unique(candidates, axis=0)
        variance = (within_cell_cost + candidate_cost) / count
    raise ConvergenceError(f"the centres were still moving after {max_passes} passes")


def _summarise_cells(
    points: DataFrame, centres: np.ndarray, stddev: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return each cell's cluster, count and mean, and the total within-cell sum of squares."""
    bins = [
        floor(asinh((col(feature) - centre) / stddev) * _CELLS_PER_SPREAD)
        for feature, centre in zip(_FEATURE_COLUMNS, _assigned_centre(centres))
    ]
    grid = {
        f"cell_{i}": clamp(index, -_GRID_RADIUS, _GRID_RADIUS)
        for i, index in enumerate(bins)
    }
    summary = (
        _assign_clusters(points, centres)
        .withColumns(grid)
        .groupBy("cluster", *grid)
        .agg(F.count("*"), _total_variance(), *_clamped_mean())
    )
    labels, _, _, weights, variances, *means = np.array(sorted(summary.collect())).T
    return labels, weights, np.column_stack(means), float(weights @ variances)


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest centre as ``cluster``."""

    def squared_distance(centre: list[float]) -> Column:
        dx, dy = (
            col(feature) - value for feature, value in zip(_FEATURE_COLUMNS, centre)
        )
        return dx * dx + dy * dy

    distances = array(*map(squared_distance, centres.tolist()))
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    return with_columns_once(
        points.withColumn("distances", distances), {"cluster": nearest}
    )


def _assigned_centre(centres: np.ndarray) -> list[Column]:
    return [get(lit(values), "cluster") for values in centres.T.tolist()]


def _clamped_mean() -> list[Column]:
    """Return feature means clamped to [min, max], so the mean of identical points is exact."""
    return [
        clamp(avg(feature), F.min(feature), F.max(feature))
        for feature in _FEATURE_COLUMNS
    ]


def _total_variance() -> Column:
    return var_pop(_FEATURE_COLUMNS[0]) + var_pop(_FEATURE_COLUMNS[1])
