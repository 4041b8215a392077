"""SuperMinHash signatures (Ertl, 2017) and LSH band keys."""

from __future__ import annotations

import numpy as np

from faretally.llm.arrays import hash_to_range, mix_hash
from faretally.llm.shingles import ShingleSets

_EMPTY = np.iinfo(np.uint64).max
_FRACTION_MASK = np.uint64(0xFFFFFFFF)


def compute_signatures(shingle_sets: ShingleSets, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each set.

    The fraction of matching slots in two signatures estimates their Jaccard similarity.

    Each element ranks the slots by its own permutation, and its candidate value for a slot is that
    rank plus a random fraction. Each slot keeps the minimum. An element can rank only one slot
    first, which spreads the minima across elements and gives lower variance than MinHash.

    Permutations are generated by Fisher-Yates, one rank at a time for all elements. A set stops
    early once all its slots are filled, since later ranks cannot lower a minimum. Large sets stop
    after the first rank.
    """
    signatures = np.full((len(shingle_sets.sizes), n_slots), _EMPTY)

    def draw_candidates(hashes: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
        random_bits = mix_hash(hashes, rank)
        return (
            rank + hash_to_range(random_bits, n_slots - rank),
            np.uint64(rank << 32) | random_bits & _FRACTION_MASK,
        )

    def update_slots(
        set_idx: np.ndarray, slot_idx: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Update slot minima and return a mask of elements whose sets still have empty slots."""
        np.minimum.at(signatures.reshape(-1), set_idx * n_slots + slot_idx, values)
        return (signatures.max(axis=1) == _EMPTY)[set_idx]

    set_idx = shingle_sets.owners()
    swap_idx, values = draw_candidates(shingle_sets.hashes, 0)
    is_active = update_slots(set_idx, swap_idx, values)
    hashes, set_idx = shingle_sets.hashes[is_active], set_idx[is_active]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(hashes)
    )
    starts = np.arange(len(hashes)) * n_slots
    permutations[starts + swap_idx[is_active]] = 0

    for rank in range(1, n_slots):
        if not len(hashes):
            break
        swap_idx, values = draw_candidates(hashes, rank)
        is_active = update_slots(set_idx, permutations[starts + swap_idx], values)
        permutations[starts + swap_idx] = permutations[starts + rank]
        hashes, set_idx, starts = (
            hashes[is_active],
            set_idx[is_active],
            starts[is_active],
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into equal-sized LSH bands and hash each band with its index."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix_hash(np.arange(n_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix_hash(keys + bands[:, :, row])
    return keys.view(np.int64)
