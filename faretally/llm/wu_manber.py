"""Multi-pattern search with block shift tables (Wu and Manber, 1994)."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faretally.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_to_range,
    common_prefixes,
    mix_hash,
    run_start_mask,
)

# A table's shortest pattern limits its shifts, so patterns are split at these length boundaries.
_LENGTH_CLASSES = (8, 16, 32)

_MAX_WINDOW = 255
_MAX_SHIFT_ENTRIES = 1 << 25

# The scan is vectorised over many cursors, each covering this many bytes of the text.
_LANE_BYTES = 512


class ShiftTable(NamedTuple):
    """Search tables for patterns of similar length, built from their first ``window`` bytes.

    ``shifts`` maps the hash of the window's last ``block`` bytes to how far the window can advance
    without skipping a match. ``keys`` holds the hash of each pattern's last block concatenated
    with that of its first. It is sorted, so a bucket is a contiguous range. ``patterns`` holds the
    pattern IDs, ordered by pattern bytes within each bucket. ``shorter`` maps each entry to the
    nearest preceding entry that is a prefix of it, or to -1 if there is none.
    """

    window: int
    block: int
    shifts: np.ndarray
    keys: np.ndarray
    patterns: np.ndarray
    shorter: np.ndarray


def build_tables(
    source: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[ShiftTable]:
    """Build tables for the patterns at ``starts`` in the ``uint64_windows`` of a source text."""
    length_classes = np.searchsorted(_LENGTH_CLASSES, lengths, "right")
    data = source.astype(np.uint8).tobytes()
    tables = []
    for length_class in np.unique(length_classes):
        pattern_ids = np.flatnonzero(length_classes == length_class)
        window = min(int(lengths[pattern_ids].min()), _MAX_WINDOW)
        block = min(8, (window + 1) // 2)
        n_entries = min(8 * window * len(pattern_ids) + 1024, _MAX_SHIFT_ENTRIES)
        shifts = np.full(n_entries, window - block + 1, np.uint8)
        for offset in range(window - block + 1):
            hashes = _block_hashes(source, starts[pattern_ids] + offset, block)
            shifts[hash_to_range(hashes, n_entries)] = window - block - offset
        keys = _bucket_keys(source, starts[pattern_ids], window, block)
        order = np.argsort(keys)
        prefix_links = np.full(len(keys), -1, np.int32)
        tables.append(
            ShiftTable(
                window, block, shifts, keys[order], pattern_ids[order], prefix_links
            )
        )
        _sort_buckets(tables[-1], data, starts, starts + lengths)
    return tables


def search(
    text: np.ndarray,
    table: ShiftTable,
    source: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all matches in a text's ``uint64_windows``, as batches of positions and pattern IDs.

    Patterns with a common prefix collide in one bucket, so each bucket is binary searched for the
    last pattern that does not sort after the text. Only that pattern and its prefixes can match.
    """
    positions = _zero_shift_positions(text, table)
    keys = _bucket_keys(text, positions, table.window, table.block)
    low, high = (np.searchsorted(table.keys, keys, side) for side in ("left", "right"))
    entry = np.full_like(low, -1)
    matched_length = np.zeros_like(low)
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        offset = positions[active]
        pattern_id = table.patterns[mid]
        remaining = len(text) - 1 - offset
        start = starts[pattern_id]
        length = lengths[pattern_id]
        lcp = common_prefixes(
            text, offset, source, start, np.minimum(length, remaining)
        )
        is_smaller = source[start + lcp].astype(np.uint8) < text[offset + lcp].astype(
            np.uint8
        )
        go_right = (lcp == length) | ((lcp < remaining) & is_smaller)
        entry[active[go_right]], matched_length[active[go_right]] = (
            mid[go_right],
            lcp[go_right],
        )
        low[active[go_right]], high[active[~go_right]] = (
            mid[go_right] + 1,
            mid[~go_right],
        )

    while (active := entry >= 0).any():
        positions = positions[active]
        entry = entry[active]
        matched_length = matched_length[active]
        pattern_id = table.patterns[entry]
        is_match = lengths[pattern_id] <= matched_length
        yield positions[is_match], pattern_id[is_match]
        entry = table.shorter[entry]


def _sort_buckets(
    table: ShiftTable, data: bytes, starts: np.ndarray, stops: np.ndarray
) -> None:
    """Sort ``patterns`` in place within each multi-pattern bucket, and populate ``shorter``."""
    boundaries = np.append(np.flatnonzero(run_start_mask(table.keys)), len(table.keys))
    for bucket in np.flatnonzero(np.diff(boundaries) > 1):
        start, end = boundaries[bucket : bucket + 2]
        sorted_patterns = sorted(
            (data[starts[i] : stops[i]], i) for i in table.patterns[start:end]
        )
        prefix_stack = [(b"", -1)]
        for entry, (pattern, pattern_id) in enumerate(sorted_patterns, start):
            while not pattern.startswith(prefix_stack[-1][0]):
                prefix_stack.pop()
            table.patterns[entry], table.shorter[entry] = (
                pattern_id,
                prefix_stack[-1][1],
            )
            prefix_stack.append((pattern, entry))


def _zero_shift_positions(text: np.ndarray, table: ShiftTable) -> np.ndarray:
    """Return the candidate window positions, where the shift is 0."""
    n_positions = len(text) - table.window
    cursors = np.arange(0, n_positions, _LANE_BYTES)
    limits = np.minimum(cursors + _LANE_BYTES, n_positions)
    candidates = [cursors[:0]]
    while len(cursors):
        hashes = _block_hashes(
            text, cursors + (table.window - table.block), table.block
        )
        shift = table.shifts[hash_to_range(hashes, len(table.shifts))]
        candidates.append(cursors[shift == 0])
        cursors = cursors + np.maximum(shift, 1)
        active = cursors < limits
        cursors, limits = cursors[active], limits[active]
    return np.concatenate(candidates)


def _block_hashes(text: np.ndarray, positions: np.ndarray, block: int) -> np.ndarray:
    return (text[positions] & np.uint64((1 << 8 * block) - 1)) * GOLDEN_RATIO_64


def _bucket_keys(
    text: np.ndarray, positions: np.ndarray, window: int, block: int
) -> np.ndarray:
    suffix, prefix = (
        mix_hash(_block_hashes(text, positions + offset, block))
        for offset in (window - block, 0)
    )
    return suffix << np.uint64(32) | prefix >> np.uint64(32)
