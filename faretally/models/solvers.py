"""Numerical solvers for weighted summaries of a few thousand cells."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value, so executors need only numpy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_STEPS = 500
_RESTARTS = 12


class ConvergenceError(ArithmeticError):
    """Raised when a model does not converge within the maximum number of passes."""


def huber_loss(residuals: np.ndarray, threshold: float) -> np.ndarray:
    """Return the Huber loss of each residual: quadratic up to the threshold, linear beyond it."""
    abs_residuals = np.abs(residuals)
    clipped = np.minimum(abs_residuals, threshold)
    return clipped * (abs_residuals - clipped / 2)


def fit_huber(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the coefficients that minimise the weighted Huber loss.

    Iteratively reweighted least squares (IRLS) gives the step direction. It undershoots when most
    residuals exceed the threshold, so a line search doubles the step while the loss decreases.
    """
    scale = np.abs(design).max(axis=0)
    scale[scale == 0] = 1.0
    design = design / scale
    norm_weights = weights / weights.sum()

    def compute_loss(coefficients: np.ndarray) -> float:
        return float(
            np.sum(norm_weights * huber_loss(target - design @ coefficients, threshold))
        )

    best_coefficients = np.zeros(design.shape[1])
    best_loss = compute_loss(best_coefficients)
    for _ in range(_MAX_STEPS):
        residuals = target - design @ best_coefficients
        sqrt_weights = np.sqrt(norm_weights / np.maximum(np.abs(residuals), threshold))
        step = np.linalg.lstsq(
            design * sqrt_weights[:, None], residuals * sqrt_weights, rcond=None
        )[0]
        prev_coefficients = best_coefficients
        prev_loss = best_loss
        while (trial_loss := compute_loss(prev_coefficients + step)) < best_loss:
            best_coefficients = prev_coefficients + step
            best_loss = trial_loss
            step = 2 * step
        if not best_loss < prev_loss * (1 - 1e-13):
            break
    return best_coefficients / scale


def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    """Return the smallest value whose cumulative weight is at least half of the total."""
    order = np.argsort(values)
    return float(
        values[order][np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    )


def fit_centres(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, float]:
    """Return up to ``k`` centres and their cost, from the best of several k-means++ restarts."""
    rng = np.random.default_rng(0)
    inits = [_init_centres(points, weights, k, rng) for _ in range(_RESTARTS)]
    return min(
        (refine_centres(points, weights, init) for init in inits),
        key=lambda fit: fit[1],
    )


def refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run Lloyd's algorithm from ``centres`` and return the final centres and their cost."""
    for _ in range(_MAX_STEPS):
        updated = cluster_means(
            points, weights, _squared_distances(points, centres).argmin(axis=1)
        )
        if np.array_equal(updated, centres):
            break
        centres = updated
    return centres, float(weights @ _squared_distances(points, centres).min(axis=1))


def cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the weighted mean for each distinct label. It is exact for a single-point cluster."""
    means = []
    for label in np.unique(labels):
        mask = labels == label
        origin = points[mask][0]
        means.append(
            origin + np.average(points[mask] - origin, axis=0, weights=weights[mask])
        )
    return np.array(means)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centres[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def _init_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centre_indices, sampling_weights = [], weights
    while len(centre_indices) < k and sampling_weights.sum() > 0:
        centre_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centre_indices]
        ).min(axis=1)
    return points[centre_indices]
