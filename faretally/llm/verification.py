"""Exact Jaccard similarity verification for the shingle sets in one candidate block."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faretally.llm.shingles import ShingleSets


class _SetDeltas(NamedTuple):
    """Each set's symmetric difference from the core, the shingles in most of the block's sets.

    Two sets have the same symmetric difference as their deltas, and near-duplicates have small
    deltas. ``owners`` and ``tokens`` store the deltas as parallel arrays of set and token IDs,
    excluding shingles that occur in only one set.
    """

    owners: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    n_shared: np.ndarray


def find_spanning_links(
    sets: ShingleSets, threshold_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield similar pairs that form a spanning forest. Already connected sets are not compared."""
    sizes = sets.sizes
    set_ids, tokens, delta_sizes, n_shared = _compute_set_deltas(sets)
    tokens_by_set = np.split(tokens, np.searchsorted(set_ids, np.arange(1, len(sizes))))
    in_current_delta = np.zeros(len(sets.hashes), bool)

    # Prune sets with too few shared shingles to reach the threshold even against the smallest set.
    unvisited = (100 + threshold_percent) * n_shared >= threshold_percent * (
        sizes + sizes.min()
    )
    unvisited &= 100 * n_shared >= threshold_percent * np.maximum(sizes, 1)
    stack: list[int] = []
    while unvisited.any():
        current = stack.pop() if stack else int(unvisited.argmax())
        unvisited[current] = False
        is_candidate = unvisited[set_ids]
        set_ids = set_ids[is_candidate]
        tokens = tokens[is_candidate]
        in_current_delta[tokens_by_set[current]] = True
        delta_overlap = np.bincount(
            set_ids[in_current_delta[tokens]], minlength=len(sizes)
        )
        in_current_delta[tokens_by_set[current]] = False

        n_symmetric_diff = delta_sizes + delta_sizes[current] - 2 * delta_overlap
        n_intersection = (sizes + sizes[current] - n_symmetric_diff) // 2
        is_similar = 100 * n_intersection >= threshold_percent * (
            n_intersection + n_symmetric_diff
        )
        neighbours = np.flatnonzero(unvisited & is_similar).tolist()
        unvisited[neighbours] = False
        stack += neighbours
        yield from ((current, neighbour) for neighbour in neighbours)


def _compute_set_deltas(sets: ShingleSets) -> _SetDeltas:
    n_sets, set_ids = len(sets.sizes), sets.owners()
    _, tokens, frequency = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    core = np.flatnonzero(2 * frequency > n_sets)
    in_core = 2 * frequency[tokens] > n_sets
    is_shared = frequency[tokens] > 1
    is_missing = np.ones((n_sets, len(core)), bool)
    is_missing[set_ids[in_core], np.searchsorted(core, tokens[in_core])] = False
    delta_sizes = np.bincount(set_ids[~in_core], minlength=n_sets) + is_missing.sum(
        axis=1
    )
    n_shared = np.bincount(set_ids[is_shared], minlength=n_sets)

    missing_set_ids, missing_core_indices = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[is_shared & ~in_core], missing_set_ids])
    tokens = np.concatenate([tokens[is_shared & ~in_core], core[missing_core_indices]])
    order = np.argsort(set_ids)
    return _SetDeltas(set_ids[order], tokens[order], delta_sizes, n_shared)
