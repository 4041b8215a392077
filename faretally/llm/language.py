"""Language identification with error-correcting output codes.

Each language has a codeword. One naive Bayes classifier over hashed byte n-grams predicts each
bit. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a codeword is the
sum of the classifier losses, each weighted by that classifier's training accuracy on the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    greatest,
    isnotnull,
    lit,
)

from faretally.arguments import require_at_least
from faretally.llm.arrays import iter_chunks, map_texts
from faretally.llm.frames import save, uniform, with_fields

UNDETERMINED = "und"

# The model stores one weight per bucket and bit, so these two limits cap its size at 64 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 16

# Up to this many languages, use an exhaustive code: one classifier per binary split.
_EXHAUSTIVE_LANGUAGES = 6

# Fraction of each language's n-gram probability mass spread uniformly over all buckets.
_SMOOTHING = 0.02

# Confidence grows with text length up to this many n-grams. The cap keeps a long bilingual text
# ambiguous instead of assigning it to the language with a slight majority.
_FULL_EVIDENCE_NGRAMS = 100

_SLICE_BYTES = 1 << 14
_LETTER_BYTES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)

# Masks for the first one to four bytes of an integer, and Knuth's multiplicative hash constant.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_MULTIPLIER = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    """Trained language identification model.

    ``codewords`` and ``trust`` (classifier reliability) have one row per language. ``weights`` has
    one row per n-gram bucket.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, per_language: int = 5000
) -> LanguageModel:
    """Train a model on the full ``text`` of about ``per_language`` rows per ``lang`` label.

    Rows are sampled by text hash and deduplicated. Rows with a null label or no letters are
    ignored. If no rows remain, the model has no languages.
    """
    require_at_least(1, per_language=per_language)
    valid_docs = labelled_docs.select(col("lang").cast("string"), "text").filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    draws = valid_docs.select("lang", uniform(col("text")).alias("draw")).distinct()
    # Always include the smallest draw so that every language has at least one sample.
    cutoff = greatest(per_language / count("*"), F.min("draw"))
    cutoffs = dict(sorted(draws.groupBy("lang").agg(cutoff).take(MAX_LANGUAGES + 1)))
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(cutoffs)
    codebook = codewords(len(cutoffs))
    if len(languages) < 2:
        return LanguageModel(
            languages, codebook, np.zeros((1 << _BUCKET_BITS, 0), np.float32), codebook
        )

    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample = save(
        valid_docs.filter(
            uniform(col("text")) <= get(lit(list(cutoffs.values())), label)
        )
        .select(label.alias("label"), col("text").cast("binary"))
        .distinct()
    )
    counts = sample.mapInArrow(_count_ngrams, "label int, column int, value double")
    weights = _bit_weights(
        _build_row_normalized_matrix(counts, (len(languages), 1 << _BUCKET_BITS)),
        codebook,
    )
    return LanguageModel(
        languages, codebook, weights, _classifier_reliability(sample, weights, codebook)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``ambiguous`` and ``rejected``, using only the full ``text``.

    Scores sum to 1 across languages. A text is ambiguous if its top two scores differ by less than
    ``min_score_gap``; ties are broken alphabetically. A text that is null or has no letters is
    labelled ``und`` with score 0. Both cases are rejected. A model with no languages also predicts
    ``und``, but does not reject texts that contain letters.

    Duplicate rows are preserved, and empty input gives empty output. Existing columns with these
    names are overwritten; other columns pass through.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batch(texts: list[bytes]) -> Iterator[tuple]:
        model = LanguageModel(*broadcast_model.value)
        for text in texts:
            normalized = _normalize_text(text)
            if not (normalized and model.languages):
                yield UNDETERMINED, 0.0, False, not normalized
                continue
            scores = decode(
                _classifier_margins(normalized, model.weights), model
            ).tolist()
            second_best, best = sorted([0.0, *scores])[-2:]
            is_ambiguous = best - second_best < min_score_gap
            yield model.languages[scores.index(best)], best, is_ambiguous, is_ambiguous

    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return with_fields(docs, map_texts(predict_batch, col("text"), schema))


def codewords(n_languages: int) -> np.ndarray:
    """Return Hadamard codewords as rows of +1 and -1. Any two differ in over half their bits."""
    rows = np.arange(n_languages)
    if n_languages <= _EXHAUSTIVE_LANGUAGES:
        rows = (1 << rows) >> 1
    columns = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return 1.0 - 2 * (np.bitwise_count(rows[:, None] & columns) & 1)


def decode(margins: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Score each language by its codeword's weighted logistic loss; lower loss scores higher."""
    losses = (model.trust * np.logaddexp(0, -model.codewords * margins)).sum(axis=1)
    # Scale by 2: codewords differ in about half their bits, which all use the same evidence.
    raw_scores = np.exp(2 * (losses.min() - losses))
    return raw_scores / raw_scores.sum()


def _normalize_text(text: bytes) -> bytes:
    """Return lowercase words separated and padded by spaces, or empty bytes if no letters occur."""
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return b""
    return b" ".join(
        [b"", *decoded.lower().encode().translate(_LETTER_BYTES).split(), b""]
    )


def _ngram_buckets(normalized: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 1- to 4-byte n-grams, one slice of the text at a time."""
    windows = np.ndarray(
        max(len(normalized) - 1, 0), "<u4", normalized + b"   ", strides=(1,)
    )
    for start in range(0, len(windows), _SLICE_BYTES):
        ngrams = windows[start : start + _SLICE_BYTES].copy() & _NGRAM_MASKS
        yield (ngrams * _MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)).reshape(-1)


def _classifier_margins(normalized: bytes, weights: np.ndarray) -> np.ndarray:
    """Return each classifier's mean log odds times the square root of the capped n-gram count."""
    log_odds = np.zeros(weights.shape[1])
    ngram_count = 0
    for buckets in _ngram_buckets(normalized):
        log_odds += np.einsum("gb->b", weights.take(buckets, axis=0))
        ngram_count += len(buckets)
    return (
        log_odds / max(ngram_count, 1) * min(ngram_count, _FULL_EVIDENCE_NGRAMS) ** 0.5
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS))
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"]):
            for label, text in zip(batch["label"][row_slice].to_pylist(), texts):
                for buckets in _ngram_buckets(_normalize_text(text)):
                    np.add.at(counts[label], buckets, 1.0)
    for label, row in counts.items():
        nonzero = np.flatnonzero(row).astype(np.int32)
        labels = np.full_like(nonzero, label)
        yield pa.record_batch(
            {"label": labels, "column": nonzero, "value": row[nonzero]}
        )


def _build_row_normalized_matrix(
    entries: DataFrame, shape: tuple[int, int], prior: float = 1e-9
) -> np.ndarray:
    """Sum ``value`` by ``label`` and ``column`` into a matrix with rows normalized to sum to 1."""
    sums = entries.groupBy("label", "column").sum("value").toArrow()
    label, column, value = (field.to_numpy() for field in sums.columns)
    matrix = np.full(shape, prior)
    matrix[label, column] += value
    return matrix / matrix.sum(axis=1, keepdims=True)


def _bit_weights(frequencies: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Compute log odds per bucket and bit, weighting the languages in each class equally."""
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING / frequencies.shape[1]
    positive, negative = (
        smoothed.T @ (mask / mask.sum(axis=0)) for mask in (codebook > 0, codebook < 0)
    )
    return np.log(positive / negative).astype(np.float32)


def _classifier_reliability(
    sample: DataFrame, weights: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Return each classifier's training accuracy, normalized to sum to 1 per language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        correct = np.zeros(codebook.shape)
        for batch in batches:
            for row_slice, texts in iter_chunks(batch["text"]):
                for label, text in zip(batch["label"][row_slice].to_pylist(), texts):
                    correct[label] += (
                        _classifier_margins(
                            _normalize_text(text), broadcast_weights.value
                        )
                        * codebook[label]
                        > 0
                    )
        label, bit = np.array(np.nonzero(correct), np.int32)
        yield pa.record_batch(
            {"label": label, "column": bit, "value": correct[label, bit]}
        )

    entries = sample.mapInArrow(
        count_correct_bits, "label int, column int, value double"
    )
    return _build_row_normalized_matrix(entries, codebook.shape, prior=1.0)
