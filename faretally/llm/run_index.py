"""Run-length index and streaming matching statistics for a block of passages.

Implements the r-index of Gagie, Navarro and Prezza (2020): a run-length encoded Burrows-Wheeler
transform (BWT), with the suffix array sampled only at run ends. Its size is proportional to the
number of runs, which is small for repetitive passages.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from faretally.llm.arrays import common_prefixes, uint64_windows, run_start_mask


class Passages(NamedTuple):
    """Concatenated passages, each followed by a terminator whose position is stored in ``ends``.

    In ``symbols``, the terminator of passage ``j`` is ``j``, and bytes sort after all terminators.
    Matches therefore cannot cross passage boundaries, and suffix array row ``j`` is terminator ``j``.
    """

    data: bytes
    symbols: np.ndarray
    lengths: np.ndarray
    ends: np.ndarray


class RunLengthIndex(NamedTuple):
    """The symbol, length and last-row suffix array sample of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    samples: np.ndarray


def join_passages(passages: Sequence[bytes]) -> Passages:
    """Concatenate one or more passages, appending a terminator to each."""
    data = b"\0".join([*passages, b""])
    lengths = np.array([len(passage) for passage in passages])
    ends = np.cumsum(lengths + 1) - 1
    symbols = np.frombuffer(data, np.uint8).astype(np.int32) + len(passages)
    symbols[ends] = np.arange(len(passages))
    return Passages(data, symbols, lengths, ends)


def build_index(passages: Passages) -> RunLengthIndex:
    """Build the suffix array and keep only the BWT runs and their samples."""
    suffixes = suffix_array(passages.symbols)
    bwt = passages.symbols[suffixes - 1]
    run_starts = np.flatnonzero(run_start_mask(bwt))
    run_lengths = np.diff(run_starts, append=len(bwt))
    return RunLengthIndex(
        bwt[run_starts], run_lengths, suffixes[run_starts + run_lengths - 1]
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a string whose last symbol is unique.

    Uses prefix doubling, packing as many ranks as fit into each sort key. Only ties are re-sorted.
    """
    rank = symbols.astype(np.int64)
    suffixes = np.arange(len(symbols))
    rows = suffixes.copy()
    tied_suffixes = suffixes.copy()
    prefix_length = 1
    while len(tied_suffixes):
        rank_bits = max(int(rank.max()).bit_length(), 1)
        keys = rank[tied_suffixes]
        for step in range(1, 63 // rank_bits):
            keys <<= rank_bits
            keys |= rank.take(tied_suffixes + step * prefix_length, mode="clip")
        prefix_length *= 63 // rank_bits
        order = np.argsort(keys)
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[tied_suffixes] = np.maximum.accumulate(rows * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        rows = rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
    return suffixes


def matching_statistics(
    index: RunLengthIndex, passages: Passages, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a pointer to each position's longest match and its length, capped at ``limit``.

    To exclude self-matches, only lexicographically smaller suffixes are considered. All occurrences
    of a string therefore form a single chain, with each pointing to the next.
    """
    pointers = _stream_pointers(index, passages)

    # A match that extends the one to its right shares its end, so only the others are compared.
    is_new_match = passages.symbols != passages.symbols[pointers]
    is_new_match[:-1] |= pointers[:-1] + 1 != pointers[1:]
    starts = np.flatnonzero(is_new_match)
    positions = np.arange(len(pointers))
    max_lengths = np.minimum(
        np.repeat(passages.ends, passages.lengths + 1) - positions, limit
    )
    words = uint64_windows(passages.data)
    targets = pointers[starts]
    lcp = common_prefixes(
        words,
        starts,
        words,
        targets,
        np.minimum(max_lengths[starts], max_lengths[targets]),
    )
    match_ends = np.repeat(starts + lcp, np.diff(starts, prepend=-1))
    return pointers, np.minimum(match_ends - positions, limit)


def _stream_pointers(index: RunLengthIndex, passages: Passages) -> np.ndarray:
    """Compute match pointers by scanning all passages backwards in lockstep.

    Each byte takes one last-to-first (LF) mapping step. Within a run, the match is preceded by the
    same byte and is extended. At the start of a run the preceding byte differs, so the pointer
    falls back to the sample at the end of that byte's previous run.
    """
    run_starts = np.cumsum(index.lengths) - index.lengths
    by_symbol = np.argsort(index.symbols, kind="stable")
    lf_starts = np.empty_like(run_starts)
    fallbacks = np.empty_like(run_starts)
    lf_starts[by_symbol] = (
        np.cumsum(index.lengths[by_symbol]) - index.lengths[by_symbol]
    )
    fallbacks[by_symbol] = (np.roll(index.samples[by_symbol], 1) - 1) % len(
        passages.symbols
    )

    rows = np.argsort(-passages.lengths)
    ends = passages.ends[rows]
    pointer = passages.ends[rows - 1]
    active_counts = len(rows) - np.cumsum(np.bincount(passages.lengths))[:-1]
    pointers = np.zeros(len(passages.symbols), np.int64)
    for step, n_active in enumerate(active_counts.tolist(), 1):
        run_idx = np.searchsorted(run_starts, rows[:n_active], "right") - 1
        offset = rows[:n_active] - run_starts[run_idx]
        pointer = np.where(offset, pointer[:n_active] - 1, fallbacks[run_idx])
        pointers[ends[:n_active] - step] = pointer
        rows = lf_starts[run_idx] + offset
    return pointers
