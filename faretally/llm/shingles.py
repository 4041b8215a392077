"""Convert texts to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from faretally.llm.arrays import (
    GOLDEN_RATIO_64,
    mix_hash,
    uint64_windows,
    run_start_mask,
    ragged_indices,
)

_WHITE_SPACE_AS_BLANK = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class ShingleSets(NamedTuple):
    """The sorted shingle sets of several texts, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def split(self) -> list[np.ndarray]:
        """Split the hashes into one array per text."""
        return np.split(self.hashes, np.cumsum(self.sizes)[:-1])


def build_shingle_sets(texts: Sequence[bytes], width: int) -> ShingleSets:
    """Return each text's distinct shingles of ``width`` words as 64-bit hashes.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)

    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    pad_offsets = np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[np.arange(len(word_hashes)) + np.repeat(pad_offsets, word_counts)] = (
        word_hashes
    )
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    shingles = mix_hash(rolling_hashes)

    starts = np.cumsum(word_counts) - word_counts + pad_offsets
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    sets = [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]
    return ShingleSets(np.concatenate(sets), np.array([len(hashes) for hashes in sets]))


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and the word count of each text."""
    data = b" ".join([b"", *texts, b""]).lower().translate(_WHITE_SPACE_AS_BLANK)
    boundaries = np.flatnonzero(
        run_start_mask(np.frombuffer(data, np.uint8) == ord(" "))
    )
    starts = boundaries[1::2]
    lengths = boundaries[2::2] - boundaries[1::2]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)

    # Read each word in 8-byte chunks, hashing each chunk with the number of bytes remaining.
    chunk_counts = (lengths + 7) >> 3
    word_idx, chunk_idx = ragged_indices(chunk_counts)
    remaining_bytes = lengths[word_idx] - 8 * chunk_idx
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    chunks = uint64_windows(data)[starts[word_idx] + 8 * chunk_idx] << excess_bits
    chunk_hashes = mix_hash(mix_hash(chunks) + remaining_bytes.view(np.uint64))
    return (
        np.add.reduceat(chunk_hashes, np.cumsum(chunk_counts) - chunk_counts),
        word_counts,
    )
