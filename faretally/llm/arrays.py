"""Vectorized helpers for processing batches of texts as flat NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Approximate amount of text processed at a time, which bounds a task's memory usage.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield ``(slice, texts)`` chunks of whole texts from a binary array. Nulls become empty."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop), [
            text or b"" for text in texts[start:stop].to_pylist()
        ]


def map_texts(
    func: Callable[[list[bytes]], Iterable], text: Column, return_type: str
) -> Column:
    """Apply ``func`` to chunks of UTF-8 texts as an Arrow UDF, producing one value per text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_chunks(texts: pa.Array) -> pa.Array:
        values = [
            pa.array(list(func(chunk)), arrow_type) for _, chunk in iter_chunks(texts)
        ]
        return pa.chunked_array(values, arrow_type).combine_chunks()

    return arrow_udf(map_chunks, data_type)(text.cast("binary"))


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64. Each seed gives an unrelated bijection."""
    values = values + np.uint64(int(GOLDEN_RATIO_64) * (seed + 1) % (1 << 64))
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def hash_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    """Map the upper 32 bits of hashes to uniformly distributed integers in ``[0, limit)``."""
    return ((hashes >> np.uint64(32)) * np.uint64(limit) >> np.uint64(32)).view(
        np.int64
    )


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's list index and position in that list, given list lengths."""
    list_ids = np.repeat(np.arange(len(lengths)), lengths)
    return list_ids, np.arange(len(list_ids)) - (np.cumsum(lengths) - lengths)[list_ids]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte sliding window at each offset as a little-endian uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def common_prefixes(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of starts, up to ``max_lengths``.

    ``left`` and ``right`` are arrays returned by ``uint64_windows``.
    """
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active):
        diff_bits = (
            left[left_starts[active] + offset] ^ right[right_starts[active] + offset]
        )
        lengths[active] += (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        )
        offset += 8
        active = active[(diff_bits == 0) & (max_lengths[active] > offset)]
    return np.minimum(lengths, max_lengths)
