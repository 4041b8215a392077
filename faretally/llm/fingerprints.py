"""Document fingerprints using one-permutation MinHash.

Each shingle is hashed once and assigned to a bin, which keeps its minimum hash. Empty bins are
filled by optimal densification (Shrivastava, 2017). Only the lowest bits of each bin are stored
(Li and König, 2010), and the similarity estimate corrects for random collisions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    conv,
    greatest,
    lit,
    sequence,
    shiftright,
    transform,
    when,
)

from faretally.arguments import require_at_least
from faretally.functions.columns import ColumnOrName, as_column
from faretally.llm.arrays import hash_to_range, map_texts, mix_hash
from faretally.llm.shingles import ShingleSets, build_shingle_sets

_EMPTY = np.iinfo(np.uint64).max

# Word size in bits used when comparing fingerprints.
_WORD_BITS = 32

# When few empty bins remain, batch multiple probes per bin, up to about this many in total.
_PROBE_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SketchConfig:
    """MinHash sketch parameters. Fingerprints are comparable only if built with the same config.

    The default sketch takes 128 bytes and has a standard error of at most 0.034.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        require_at_least(1, shingle_words=self.shingle_words, bins=self.bins)
        if self.bits not in (1, 2, 4, 8) or self.bins * self.bits % _WORD_BITS:
            raise ValueError(
                f"bits must be 1, 2, 4 or 8, and fill words of {_WORD_BITS} bits"
            )


def with_fingerprints(
    docs: DataFrame,
    sketch: SketchConfig = SketchConfig(),
    text: str = "text",
    name: str = "fingerprint",
) -> DataFrame:
    """Add a hex-encoded fingerprint of each document's full text.

    The fingerprint depends only on the shingle set, so identical texts and duplicate rows get the
    same value. Text that is null or has no words gets all zeros. Empty input returns no rows. An
    existing ``name`` column is overwritten; others pass through.
    """
    shingle_words = sketch.shingle_words
    bins = sketch.bins
    bits = sketch.bits

    def compute_fingerprints(texts: list[bytes]) -> list[str]:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        # Salt with the bin index so that values copied by densification collide independently.
        hashes = mix_hash(
            densify(bin_minima(shingle_sets, bins)) + np.arange(bins, dtype=np.uint64)
        )
        low_bits = hashes.astype(np.uint8) & np.uint8((1 << bits) - 1)
        low_bits[shingle_sets.sizes == 0] = 0
        shifted = low_bits.reshape(len(texts), -1, 8 // bits) << np.arange(
            0, 8, bits, dtype=np.uint8
        )
        return [row.tobytes().hex() for row in shifted.sum(axis=2, dtype=np.uint8)]

    return docs.withColumn(name, map_texts(compute_fingerprints, col(text), "string"))


def estimate_jaccard(
    left: ColumnOrName, right: ColumnOrName, sketch: SketchConfig = SketchConfig()
) -> Column:
    """Estimate Jaccard similarity (0 to 1) from two fingerprints; null if either is null."""
    left, right = as_column(left), as_column(right)
    low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, sketch.bits))
    hex_digits = _WORD_BITS // 4

    def xor_words(start: Column) -> Column:
        words = (
            side.cast("binary").substr(start, lit(hex_digits)) for side in (left, right)
        )
        left_word, right_word = (
            conv(word.cast("string"), 16, 10).cast("bigint") for word in words
        )
        return left_word.bitwiseXOR(right_word)

    def add_mismatches(acc: Column, word: Column) -> Column:
        mismatch_bits = word
        for shift in range(1, sketch.bits):
            mismatch_bits = mismatch_bits.bitwiseOR(shiftright(word, shift))
        return acc + bit_count(mismatch_bits.bitwiseAND(low_bit_mask))

    starts = sequence(lit(1), lit(sketch.bins * sketch.bits // 4), lit(hex_digits))
    mismatches = aggregate(transform(starts, xor_words), lit(0), add_mismatches)
    # Expected number of mismatched bins for unrelated texts.
    expected_mismatches = sketch.bins * (1 - 0.5**sketch.bits)
    both_not_null = left.isNotNull() & right.isNotNull()
    return when(both_not_null, greatest(1 - mismatches / expected_mismatches, lit(0.0)))


def bin_minima(sets: ShingleSets, bins: int) -> np.ndarray:
    """Return the minimum hash in each of ``bins`` equal ranges, with one row per shingle set."""
    minima = np.full((len(sets.sizes), bins), _EMPTY)
    np.minimum.at(
        minima.reshape(-1),
        sets.owners() * bins + hash_to_range(sets.hashes, bins),
        sets.hashes,
    )
    return minima


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first non-empty bin in its probe sequence.

    The sequence depends on the bin index, not the set, so filled bins have the same collision
    probability as any other bin. Rows for empty sets are unchanged.
    """
    is_empty, dense = minima == _EMPTY, minima.copy()
    rows, bins = np.nonzero(is_empty & ~is_empty.all(axis=1, keepdims=True))
    num_attempts = 0
    while len(rows):
        attempts = num_attempts + np.arange(max(_PROBE_BATCH_SIZE // len(rows), 1))
        probes = hash_to_range(
            mix_hash((bins[:, None] << 32 | attempts).view(np.uint64)), minima.shape[1]
        )
        candidates = minima[rows[:, None], probes]
        fill_values = candidates[
            np.arange(len(rows)), (candidates != _EMPTY).argmax(axis=1)
        ]
        dense[rows, bins] = fill_values
        rows = rows[fill_values == _EMPTY]
        bins = bins[fill_values == _EMPTY]
        num_attempts += len(attempts)
    return dense
