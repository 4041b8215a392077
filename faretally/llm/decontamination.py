"""Detect benchmark contamination in training documents using Wu-Manber search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    isnotnull,
    length,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from faretally.arguments import require_at_least
from faretally.llm.arrays import (
    map_texts,
    uint64_windows,
    run_start_mask,
    ragged_indices,
)
from faretally.llm.frames import collect_in_batches, private, save
from faretally.llm.wu_manber import ShiftTable, build_tables, search
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_all

# Maximum benchmark text per broadcast. Its search tables are about ten times this size.
MAX_BENCHMARK_BYTES = 8 * 1024 * 1024

# Broadcast overhead per item, in addition to its text.
_BYTES_PER_ITEM = 16

# Digits, letters and non-ASCII bytes are word characters. All other bytes map to a space.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

_FOUND, _EARLIER, _TEXT_KEY = map(private, ("found", "earlier", "text_key"))
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to each document.

    Searches for n-grams of ``window_words`` words from each benchmark item's ``text``; shorter
    items are matched in full. ASCII case and punctuation are ignored. ``hit_words`` holds the
    zero-based positions of words covered by any match, including overlapping matches.
    ``item_ids`` holds the ids of the matched items, as sorted strings.

    The benchmark is broadcast and the documents are not shuffled. A benchmark larger than
    ``benchmark_bytes`` is searched in batches of that size, one scan each, with the same result.

    Texts are not truncated, and duplicate rows are preserved. Null or empty text in either table
    has no words. Duplicate ids are listed once, and items with a null id contribute to
    ``hit_words`` but not ``item_ids``. An empty benchmark matches nothing, and empty ``docs``
    returns no rows. Output columns overwrite columns of the same name; others pass through.
    """
    require_at_least(1, window_words=window_words, benchmark_bytes=benchmark_bytes)
    items = benchmark.filter(isnotnull("text")).select(
        col("item_id").cast("string"), col("text").cast("binary")
    )
    item_size = length("text") + zeroifnull(octet_length("item_id")) + _BYTES_PER_ITEM
    keyed_df = docs.withColumn(_TEXT_KEY, sha2(col("text").cast("binary"), 256))

    previous_hits = []
    for batch, is_last in collect_in_batches(items, item_size, benchmark_bytes):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_index(batch, window_words))
        )
        annotated_df = keyed_df.withColumn(_FOUND, _find_hits(broadcast_index))
        if not is_last:
            hits = annotated_df.select(_TEXT_KEY, f"{_FOUND}.*").filter(
                size("hit_words") > 0
            )
            previous_hits.append(save(hits))
            broadcast_index.destroy()

    hit_columns = {name: col(_FOUND)[name] for name in _HIT_COLUMNS}
    if previous_hits:
        merged_hits = struct(
            *(flatten(collect_set(name)).alias(name) for name in _HIT_COLUMNS)
        )
        hits_by_text = save(
            union_all(previous_hits).groupBy(_TEXT_KEY).agg(merged_hits.alias(_EARLIER))
        )
        annotated_df = join_lookup(annotated_df, hits_by_text, [_TEXT_KEY], "left")
        hit_columns = {
            name: sort_array(
                array_union(last_hits, coalesce(col(_EARLIER)[name], last_hits))
            )
            for name, last_hits in hit_columns.items()
        }
    is_contaminated = size(hit_columns["hit_words"]) > 0
    output_columns = {
        "n_words": col(_FOUND)["n_words"],
        **hit_columns,
        "contaminated": is_contaminated,
    }
    return annotated_df.withColumns(output_columns).drop(_FOUND, _EARLIER, _TEXT_KEY)


class _TokenizedTexts(NamedTuple):
    """Concatenated texts, with word ``i`` between offsets ``blanks[i]`` and ``blanks[i + 1]``."""

    data: bytes
    blanks: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


class _BenchmarkIndex(NamedTuple):
    """Distinct benchmark n-grams, stored as spans of ``source`` including surrounding spaces.

    The items containing n-gram ``i`` are ``items[item_borders[i] : item_borders[i + 1]]``.
    """

    source: bytes
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_borders: np.ndarray
    item_ids: list[str | None]
    tables: list[tuple]


def _split_words(texts: Sequence[bytes]) -> _TokenizedTexts:
    """Tokenize texts into a single buffer, separated by NUL sentinel tokens.

    Words cannot contain NUL, so matches never cross text boundaries.
    """
    joined = b" \0 ".join([b"", *(text.translate(_WORD_BYTES) for text in texts), b""])
    data = np.frombuffer(joined, np.uint8)
    in_word = data != ord(" ")
    data = data[in_word | np.concatenate(([True], in_word[:-1]))]
    space_offsets = np.flatnonzero(data == ord(" "))
    boundaries = np.flatnonzero(data[space_offsets[:-1] + 1] == 0)
    return _TokenizedTexts(
        data.tobytes(), space_offsets, boundaries[:-1] + 1, np.diff(boundaries) - 1
    )


def _build_index(items: Sequence[Row], window_words: int) -> _BenchmarkIndex:
    words = _split_words([item["text"] for item in items])
    item_indices, word_offsets = ragged_indices(
        np.maximum(words.counts - window_words + 1, words.counts > 0)
    )
    start_words = words.firsts[item_indices] + word_offsets
    starts = words.blanks[start_words]
    stops = (
        words.blanks[start_words + np.minimum(words.counts, window_words)[item_indices]]
        + 1
    )

    # Thousands of items may share a template, so deduplicate n-grams before searching.
    ngram_to_id: dict[bytes, int] = {}
    ngram_ids = np.array(
        [
            ngram_to_id.setdefault(words.data[a:b], len(ngram_to_id))
            for a, b in zip(starts, stops)
        ]
    )
    order = np.argsort(ngram_ids)
    run_starts = np.flatnonzero(run_start_mask(ngram_ids[order]))
    starts, lengths = starts[order[run_starts]], (stops - starts)[order[run_starts]]
    tables = [
        tuple(table)
        for table in build_tables(uint64_windows(words.data), starts, lengths)
    ]
    item_offsets = np.append(run_starts, len(order))
    item_ids = [row["item_id"] for row in items]
    return _BenchmarkIndex(
        words.data, starts, lengths, item_indices[order], item_offsets, item_ids, tables
    )


def _find_hits(index: Broadcast) -> Column:
    schema = "n_words bigint, hit_words array<int>, item_ids array<string>"
    return map_texts(
        lambda texts: _search(texts, _BenchmarkIndex(*index.value)), col("text"), schema
    )


def _search(texts: Sequence[bytes], index: _BenchmarkIndex) -> Iterator[tuple]:
    words = _split_words(texts)
    text = uint64_windows(words.data)
    source = uint64_windows(index.source)
    coverage_deltas = np.zeros(len(words.blanks), np.int64)
    ngrams_by_doc = [set() for _ in texts]
    for table in index.tables:
        for match_offsets, ngram_ids in search(
            text, ShiftTable(*table), source, index.starts, index.lengths
        ):
            start_word = np.searchsorted(words.blanks, match_offsets)
            stop_word = np.searchsorted(
                words.blanks, match_offsets + index.lengths[ngram_ids] - 1
            )
            np.add.at(coverage_deltas, start_word, 1)
            np.add.at(coverage_deltas, stop_word, -1)
            doc_indices = np.searchsorted(words.firsts, start_word, "right") - 1
            for doc_index, ngram_id in zip(doc_indices.tolist(), ngram_ids.tolist()):
                ngrams_by_doc[doc_index].add(ngram_id)

    hit_positions = np.flatnonzero(np.cumsum(coverage_deltas))
    hit_words = np.split(
        hit_positions, np.searchsorted(hit_positions, words.firsts[1:])
    )
    for count, start_word, positions, matched_ngrams in zip(
        words.counts, words.firsts, hit_words, ngrams_by_doc
    ):
        yield count, (positions - start_word).tolist(), _get_item_ids(
            matched_ngrams, index
        )


def _get_item_ids(ngram_ids: set[int], index: _BenchmarkIndex) -> list[str]:
    item_indices, offsets = set(), index.item_borders
    for ngram_id in ngram_ids:
        item_indices.update(
            index.items[offsets[ngram_id] : offsets[ngram_id + 1]].tolist()
        )
    return sorted({index.item_ids[item_index] for item_index in item_indices} - {None})
