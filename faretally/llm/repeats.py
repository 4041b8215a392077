"""Exact substring deduplication of a corpus using run-length indexes.

A window is a substring of ``min_bytes`` bytes, and its anchor (minimizer) is the smallest hash of
its fixed-length substrings. Identical windows share an anchor, so Spark can partition windows into
blocks by anchor without separating duplicates, and can skip windows whose anchor occurs only once.
Anchors are only used for partitioning: each block's index detects duplicates on the actual bytes.

Skewed anchors that are too frequent for one block are split across several. The first occurrences
from those blocks are then compared in another pass, using longer anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from faretally.arguments import require_at_least
from faretally.llm.arrays import (
    GOLDEN_RATIO_64,
    iter_chunks,
    mix_hash,
    uint64_windows,
    run_start_mask,
    ragged_indices,
)
from faretally.llm.frames import private, save
from faretally.llm.run_index import build_index, join_passages, matching_statistics
from faretally.operators.joins import join_lookup
from faretally.operators.rows import union_all

# Approximate maximum amount of text per index.
BLOCK_BYTES = 1 << 20

# Maximum number of windows per overlapping text piece and per indexed passage.
_PIECE_WINDOWS = 1 << 16
_PASSAGE_WINDOWS = 512

# Hashing uses eight bytes per input byte; this chunk size keeps the hashes in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 15
_POSITION_MASK = (1 << 31) - 1

# Approximate number of adjacent anchors from one text that are partitioned together.
_GROUP_ANCHORS = 64

_MAX_ID = (1 << 63) - 1
_SPAN = "struct<start: bigint, end: bigint>"
_SPANS = f"array<{_SPAN}>"
_ID, _TEXT_KEY, _MARKS, _CUT = map(private, ("id", "text_key", "marks", "cut"))


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``removed_spans``, ``kept_bytes`` and ``kept_text`` to each document.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes`` substring that also starts
    earlier: in a smaller ``doc_id``, or at a lower offset in the same text, including overlaps.
    Spans are the maximal removed byte ranges, with exclusive ends. In ``kept_text``, a partially
    removed character becomes U+FFFD. ``block_bytes`` does not affect the result.

    Texts are processed in full, and null is treated as empty. Rows with the same id and text count
    as one document and get the same result. Null ids sort last, and different texts with the same
    id are ordered by hash. Empty input gives empty output. The added columns overwrite existing
    columns of the same name; all others pass through.
    """
    require_at_least(8, min_bytes=min_bytes)
    # At this block size, a pass with full-window anchors at least halves the remaining data.
    require_at_least(4 * _GROUP_ANCHORS * min_bytes, block_bytes=block_bytes)
    data = coalesce(col("text").cast("binary"), lit(b""))
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    texts = docs.select(doc_id.alias("doc_id"), data.alias("data"))
    by_content = texts.filter(F.length("data") >= min_bytes).groupBy("data")
    pieces = save(
        _split_into_pieces(by_content.agg(F.min("doc_id").alias("doc_id")), min_bytes)
    )

    # Give every searched text a span list, even if it has no duplicates.
    null_span = lit(None).cast(_SPAN).alias("span")
    span_dfs = [
        pieces.filter(col("start") == 0).select("doc_id", "text_key", null_span)
    ]
    for anchor_bytes in chain([min_bytes // 3, min_bytes * 5 // 6], repeat(min_bytes)):
        if pieces.isEmpty():
            break
        blocks = _partition_into_blocks(
            pieces, min_bytes, max(anchor_bytes, 8), block_bytes
        )
        schema = "doc_id bigint, text_key bigint, start bigint, end bigint, data binary"
        results = save(
            blocks.groupBy("block").applyInArrow(
                _make_block_searcher(min_bytes), schema
            )
        )
        span = struct("start", "end").alias("span")
        span_dfs.append(
            results.filter(isnull("data")).select("doc_id", "text_key", span)
        )
        pieces = results.filter(isnotnull("data")).drop("end")

    spans_by_text = (
        union_all(span_dfs).groupBy("doc_id", "text_key").agg(collect_list("span"))
    )
    keyed_docs = docs.withColumns({_ID: doc_id, _TEXT_KEY: xxhash64(data)})
    span_lookup = save(spans_by_text.toDF(_ID, _TEXT_KEY, _MARKS))
    joined = join_lookup(keyed_docs, span_lookup, [_ID, _TEXT_KEY], "left")

    # A long enough text that was not searched is an exact duplicate of an earlier one.
    full_span = array(struct(lit(0), F.length(data))).cast(_SPANS)
    spans = coalesce(
        _MARKS, when(F.length(data) >= min_bytes, full_span), array().cast(_SPANS)
    )
    kept_bytes = coalesce(col(_CUT)["kept"], data)
    output_columns = {
        "removed_spans": col(_CUT)["spans"],
        "kept_bytes": kept_bytes,
        "kept_text": make_valid_utf8(kept_bytes.cast("string")),
    }
    deduplicated = joined.withColumn(
        _CUT, _remove_spans(when(size(spans) > 0, data), sort_array(spans))
    )
    return deduplicated.withColumns(output_columns).drop(_ID, _TEXT_KEY, _MARKS, _CUT)


def _split_into_pieces(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded length, with each window in exactly one."""
    starts = sequence(lit(0), F.length("data") - min_bytes, lit(_PIECE_WINDOWS))
    piece = substring("data", col("start") + 1, _PIECE_WINDOWS + min_bytes - 1)
    return (
        texts.withColumn("text_key", xxhash64("data"))
        .withColumn("start", explode(starts))
        .select("doc_id", "text_key", col("start").cast("bigint"), piece.alias("data"))
    )


def _partition_into_blocks(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the passages with repeated anchors, each with its ``block`` and ``is_shared`` flag.

    An anchor run is a sequence of consecutive windows with the same anchor. Anchors are grouped by
    their first position in a fixed ordering of the pieces, so the runs of a long duplicate are
    merged again in one block. ``is_shared`` marks groups that are split across several blocks.
    """
    pieces = pieces.withColumn("piece", xxhash64("doc_id", "text_key", "start"))
    find_runs = partial(
        _find_anchor_runs, min_bytes=min_bytes, anchor_bytes=anchor_bytes
    )
    schema = "anchor bigint, piece bigint, offset int, windows int, occurrences int"
    anchor_runs = save(pieces.select("piece", "data").mapInArrow(find_runs, schema))

    windows_per_bucket = _GROUP_ANCHORS * (min_bytes - anchor_bytes + 1)
    position_bucket = shiftright("piece", 1) + floor(col("offset") / windows_per_bucket)
    repeated_anchors = save(
        anchor_runs.groupBy("anchor")
        .agg(
            F.min(position_bucket).alias("group"),
            F.sum(col("windows") + (min_bytes - 1)).alias("bytes"),
            F.sum("occurrences").alias("occurrences"),
        )
        .filter(col("occurrences") > 1)
        .withColumn("group_bytes", F.sum("bytes").over(Window.partitionBy("group")))
    )

    # Pack small groups together; each split of a larger group gets its own block.
    is_small = col("group_bytes") <= block_bytes // 4
    n_packed_blocks = (
        repeated_anchors.filter(is_small).agg(F.sum("bytes")).first()[0] or 0
    ) // block_bytes + 1
    n_splits = ceil(col("group_bytes") / block_bytes)
    salted_key = xxhash64("group", pmod(xxhash64(position_bucket), n_splits))
    block = when(is_small, pmod(salted_key, lit(n_packed_blocks))).otherwise(salted_key)
    route = struct(
        "offset", "windows", block.alias("block"), (n_splits > 1).alias("is_shared")
    )
    routes = save(
        anchor_runs.join(repeated_anchors, "anchor")
        .select("piece", route.alias("route"))
        .repartition("piece")
        .groupBy("piece")
        .agg(sort_array(collect_list("route")).alias("routes"))
    )
    schema = "doc_id bigint, text_key bigint, start bigint, data binary, block bigint, is_shared boolean"
    extract_passages = partial(_extract_passages, min_bytes=min_bytes)
    return pieces.join(routes, "piece").mapInArrow(extract_passages, schema)


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_ids = batch["piece"].to_numpy()
        chunk_runs = []
        for chunk_slice, texts in iter_chunks(batch["data"], _HASH_CHUNK_BYTES):
            hashes = _substring_hashes(b"".join(texts), anchor_bytes)
            anchor_positions = _sliding_argmin(hashes, min_bytes - anchor_bytes + 1)
            lengths = np.array([len(text) for text in texts])
            piece_starts = np.cumsum(lengths) - lengths
            window_counts = lengths - min_bytes + 1
            is_boundary = np.append(run_start_mask(anchor_positions), True)
            is_boundary[piece_starts] = is_boundary[piece_starts + window_counts] = True
            boundaries = np.flatnonzero(is_boundary)
            starts = boundaries[:-1]
            piece_idx = np.searchsorted(piece_starts, starts, "right") - 1
            anchors = hashes[anchor_positions[starts]]
            offsets = starts - piece_starts[piece_idx]
            columns = (
                anchors,
                piece_ids[chunk_slice][piece_idx],
                offsets,
                np.diff(boundaries),
            )
            chunk_runs.append(np.stack(columns)[:, offsets < window_counts[piece_idx]])

        # Merge consecutive occurrences of the same anchor, which arise in periodic text.
        anchors, piece_idx, offsets, window_counts = np.concatenate(chunk_runs, axis=1)
        run_starts = np.flatnonzero(run_start_mask(anchors) | (offsets == 0))
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts],
                "piece": piece_idx[run_starts],
                "offset": offsets[run_starts].astype(np.int32),
                "windows": np.add.reduceat(window_counts, run_starts).astype(np.int32),
                "occurrences": np.diff(run_starts, append=len(anchors)).astype(
                    np.int32
                ),
            }
        )


def _substring_hashes(data: bytes, length: int) -> np.ndarray:
    word_hashes = mix_hash(uint64_windows(data))
    hashes = word_hashes[length - 8 : len(data) - 7].copy()
    for offset in range(0, length - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes.view(np.int64)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes.

    The low bits of each hash are replaced with its position before comparison.
    """
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes))
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & _POSITION_MASK


def _extract_passages(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent anchor runs routed to the same block and slice their bytes from the pieces."""
    for batch in batches:
        for chunk_slice, texts in iter_chunks(batch["data"]):
            chunk = batch[chunk_slice]
            piece_idx, _ = ragged_indices(
                pc.list_value_length(chunk["routes"]).to_numpy()
            )
            fields = chunk["routes"].flatten().flatten()
            offset, window_counts, block, is_shared = (
                np.asarray(field) for field in fields
            )
            gaps = offset - (np.cumsum(window_counts) - window_counts)
            run_starts = np.flatnonzero(
                run_start_mask(piece_idx) | run_start_mask(block) | run_start_mask(gaps)
            )
            run_lengths = np.add.reduceat(window_counts, run_starts)
            run_idx, passage_idx = ragged_indices(-(-run_lengths // _PASSAGE_WINDOWS))
            route_idx = run_starts[run_idx]
            run_offset = passage_idx * _PASSAGE_WINDOWS
            starts = offset[route_idx] + run_offset
            stops = (
                starts
                + np.minimum(run_lengths[run_idx] - run_offset, _PASSAGE_WINDOWS)
                + min_bytes
                - 1
            )
            byte_ranges = zip(
                piece_idx[route_idx].tolist(), starts.tolist(), stops.tolist()
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(piece_idx[route_idx]),
                    "text_key": chunk["text_key"].take(piece_idx[route_idx]),
                    "start": chunk["start"].to_numpy()[piece_idx[route_idx]] + starts,
                    "data": pa.array(
                        [texts[i][start:stop] for i, start, stop in byte_ranges]
                    ),
                    "block": block[route_idx],
                    "is_shared": is_shared[route_idx],
                }
            )


def _make_block_searcher(min_bytes: int) -> Callable[[pa.Table], pa.Table]:
    """Build a function that returns a block's duplicate spans and unresolved spans.

    Only unresolved spans include their bytes, which are needed for the next pass.
    """

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
        doc_id, text_key, start = (
            block[c].to_numpy() for c in ("doc_id", "text_key", "start")
        )
        passages = join_passages(block["data"].to_pylist())
        pointers, match_lengths = matching_statistics(
            build_index(passages), passages, min_bytes
        )

        passage_idx, offset = ragged_indices(passages.lengths + 1)
        text_rank = np.cumsum(run_start_mask(doc_id) | run_start_mask(text_key))
        sort_keys = ((text_rank << 32) + start)[passage_idx] + offset
        is_duplicate = sort_keys > _chain_minimum(
            pointers, match_lengths == min_bytes, sort_keys
        )
        is_window_start = offset <= passages.lengths[passage_idx] - min_bytes
        should_emit = is_window_start if block["is_shared"][0].as_py() else is_duplicate

        boundaries = np.flatnonzero(
            run_start_mask(is_duplicate) | run_start_mask(should_emit)
        )
        runs = np.flatnonzero(should_emit[boundaries])
        span_starts = boundaries[runs]
        span_ends = boundaries[runs + 1] + min_bytes - 1
        row_idx = passage_idx[span_starts]
        spans = zip(
            is_duplicate[span_starts].tolist(), span_starts.tolist(), span_ends.tolist()
        )
        unresolved_data = [
            None if resolved else passages.data[a:b] for resolved, a, b in spans
        ]
        return pa.table(
            {
                "doc_id": doc_id[row_idx],
                "text_key": text_key[row_idx],
                "start": start[row_idx] + offset[span_starts],
                "end": start[row_idx] + offset[span_ends],
                "data": pa.array(unresolved_data, pa.binary()),
            }
        )

    return search_block


def _chain_minimum(
    pointers: np.ndarray, is_linked: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the minimum value in the pointer chain that contains each position."""
    roots = np.where(is_linked, pointers, np.arange(len(pointers)))
    active = np.flatnonzero(is_linked[roots])
    while len(active):
        roots[active] = roots[roots[active]]
        active = active[is_linked[roots[active]]]
    minima = values.copy()
    np.minimum.at(minima, roots, values)
    return minima[roots]


def _remove_spans(data: Column, sorted_spans: Column) -> Column:
    """Return a struct of the merged spans and the bytes outside them (null if ``data`` is null)."""
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])

    def remove_from_text(text: bytes | None, spans: list[dict]) -> tuple:
        merged_spans, kept_segments, position = [], [], 0
        for span in spans:
            if not merged_spans or span["start"] > position:
                kept_segments.append(text[position : span["start"]])
                merged_spans.append(span)
            merged_spans[-1]["end"] = position = max(position, span["end"])
        return merged_spans, text and b"".join([*kept_segments, text[position:]])

    def remove_from_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = [
            remove_from_text(text.as_py(), spans.as_py())
            for text, spans in zip(texts, span_lists)
        ]
        return pa.array(results, result_type)

    return arrow_udf(remove_from_batch, f"spans {_SPANS}, kept binary")(
        data, sorted_spans
    )
