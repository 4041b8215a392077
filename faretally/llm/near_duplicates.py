"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

Candidate pairs are never materialized. Each band bucket is identified by its smallest member, the
pivot, and buckets with the same pivot form a group. A task receives a group's texts and returns
only the verified links needed to span its components. A group too large for one task is split into
partitions, and any links missed as a result are recovered by an exact search with prefix filtering.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from faretally.arguments import require_at_least
from faretally.llm.arrays import map_texts, ragged_indices
from faretally.llm.components import connected_components
from faretally.llm.frames import private, save
from faretally.llm.shingles import build_shingle_sets
from faretally.llm.superminhash import compute_band_keys, compute_signatures
from faretally.llm.verification import find_spanning_links
from faretally.operators.joins import broadcast_if_small, join_by_key, join_lookup

# Per-document overhead added to the shingle count, which limits the number of short texts per block.
_DOCUMENT_WEIGHT = 200


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH settings for candidate generation.

    A pair with Jaccard similarity ``s`` shares no band with probability about
    ``(1 - s ** band_rows) ** bands``. With the defaults that is one in eight million at 0.8.
    ``block_shingles`` controls the workload per task and does not affect which pairs are linked.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 40
    band_rows: int = 5
    block_shingles: int = 400_000


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Documents are linked if the Jaccard similarity of their shingle sets is at or above the
    threshold. Each component is identified by its smallest ``doc_id``, and that document is kept.

    Texts are not truncated. A text that is null or has no words has no shingles or links. Rows
    sharing a ``doc_id`` are treated as one document with the links of all its texts. A row with a
    null id has no links or component and is kept. Other columns are ignored. Empty input gives
    empty output.
    """
    require_at_least(1, **similarity._asdict())
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    sketches = save(
        texts.select("doc_id", _compute_sketch(similarity).alias("s")).select(
            "doc_id", "s.*"
        )
    )

    # Deduplicate identical shingle sets before searching, using the smallest id as representative.
    valid_sketches = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    unique_sketches = save(
        valid_sketches.groupBy("set_key", "n_shingles", "bands").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    canonical_ids = unique_sketches.select("set_key", col("doc_id").alias("original"))
    duplicates = join_by_key(valid_sketches, canonical_ids, ["set_key"]).filter(
        col("doc_id") != col("original")
    )

    members = _group_members(_band_buckets(unique_sketches))
    similarity_links = _find_similar_links(
        members, _candidate_texts(texts, sketches, members), similarity
    )
    links = similarity_links.union(duplicates.select("doc_id", "original"))
    clustered = _with_components(
        sketches.select("doc_id", "n_shingles"), connected_components(links)
    )
    return clustered.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns unchanged.

    Rows sharing a ``doc_id`` are deduplicated to one row, chosen by content hash.
    """
    duplicate_ids = save(
        find_near_duplicate_groups(docs, similarity)
        .filter(isnotnull("doc_id"))
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    unique_docs = join_lookup(docs, duplicate_ids.select("doc_id"), ["doc_id"], "anti")
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    hash_col = private("content")
    row_number_col = private("place")
    repeated_docs = join_lookup(docs, repeated_ids, ["doc_id"], "semi")
    ranked = repeated_docs.select(
        "*", xxhash64(struct("*").cast("string")).alias(hash_col)
    )
    ranked = ranked.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(hash_col)),
    )
    return unique_docs.union(
        ranked.filter(col(row_number_col) == 1).drop(hash_col, row_number_col)
    )


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: list[bytes]) -> Iterator[tuple]:
        sets = build_shingle_sets(texts, similarity.shingle_words)
        signatures = compute_signatures(sets, similarity.bands * similarity.band_rows)
        set_keys = (
            hashlib.blake2b(hashes, digest_size=16).digest() for hashes in sets.split()
        )
        return zip(
            sets.sizes, set_keys, compute_band_keys(signatures, similarity.bands)
        )

    schema = "n_shingles bigint, set_key binary, bands array<bigint>"
    return map_texts(sketch_batch, col("text"), schema)


def _band_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared band, with each document in its own component.

    Most buckets hold a single document. Counting them first shuffles only their keys.
    """
    entries = sketches.select(explode("bands").alias("bucket"), "doc_id", "n_shingles")
    shared_buckets = save(entries.groupBy("bucket").count().filter(col("count") > 1))
    entries = save(join_lookup(entries, shared_buckets, ["bucket"], "semi"))
    return entries.withColumn("component_id", col("doc_id"))


def _candidate_texts(
    texts: DataFrame, sketches: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the members' distinct texts. Deduplication needs a shuffle only if ids repeat."""
    id_counts = save(sketches.groupBy("doc_id").count().join(members, "doc_id", "semi"))
    texts = join_lookup(texts.dropna(), id_counts.select("doc_id"), ["doc_id"], "semi")
    return save(
        texts if id_counts.filter(col("count") > 1).isEmpty() else texts.distinct()
    )


def _find_similar_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links that connect every pair of similar documents within a group."""
    # Replicate the pivot to every partition of its group so its near-duplicates connect through it.
    partition_counts = members.groupBy("group").agg(
        _partition_count(lit(True), similarity).alias("parts")
    )
    members = save(join_by_key(members, partition_counts, ["group"]))
    all_partitions = sequence(lit(0), col("parts") - 1)
    partitions = when(col("is_pivot"), all_partitions).otherwise(
        array(_partition_id("parts"))
    )
    links = _verified_links(
        members.withColumn("block", explode(partitions)), texts, similarity
    )

    split_members = members.filter(col("parts") > 1).select("group", "parts", "doc_id")
    if split_members.isEmpty():
        return links
    roots = connected_components(links)
    split_members = _with_components(split_members, roots)
    unresolved_groups = (
        split_members.groupBy("group")
        .agg(_spans_multiple_components().alias("is_mixed"))
        .filter("is_mixed")
    )
    # Assign each document to just one of its partitions, co-located with similar texts.
    unresolved_docs = save(
        join_by_key(split_members, unresolved_groups, ["group"])
        .groupBy("doc_id", "component_id")
        .agg(min_by(xxhash64("group", _partition_id("parts")), "group").alias("block"))
    )
    prefix_buckets = _prefix_filter_buckets(
        save(join_lookup(texts, unresolved_docs, ["doc_id"])), similarity
    )
    blocks = save(_build_comparison_blocks(_group_members(prefix_buckets), similarity))
    return roots.union(_verified_links(blocks, texts, similarity))


def _group_members(entries: DataFrame) -> DataFrame:
    """Merge buckets with the same pivot, skipping those contained in a single component."""
    rank = shiftleft("n_shingles", 32) + shiftrightunsigned(xxhash64("doc_id"), 32)
    buckets = entries.groupBy("bucket").agg(
        F.min(rank).alias("group"), _spans_multiple_components().alias("mixed")
    )
    members = join_lookup(
        entries, save(buckets.filter("mixed").drop("mixed")), ["bucket"]
    )
    members = members.select("group", "doc_id", "n_shingles", "component_id").distinct()
    return save(members.withColumn("is_pivot", rank == col("group")))


def _prefix_filter_buckets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build single-shingle buckets such that any two similar documents share at least one.

    With shingles ordered by ascending frequency, the overlap of two sets is bounded by either set's
    suffix length (``rest``) from their first common shingle. A shingle is pruned if its suffix is
    too short to match even the smallest set in its bucket. Boilerplate sorts last, so it is pruned.
    """
    prefixes = save(_prefixes(docs, _shared_shingles(docs, similarity), similarity))
    threshold = similarity.threshold_percent
    size = col("n_shingles")
    suffix_length = col("rest")
    min_sizes = prefixes.groupBy("bucket").agg(F.min(size).alias("smallest"))
    can_link = (100 + threshold) * suffix_length >= threshold * (size + col("smallest"))
    return join_by_key(prefixes, min_sizes, ["bucket"]).filter(can_link)


def _shared_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each block's shingles that occur in multiple texts, with their global ``count``.

    Each shingle appears once per block, regardless of how many near-duplicates contain it.
    """

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block["text"].to_pylist(), similarity.shingle_words)
        hashes, counts = np.unique(sets.hashes.view(np.int64), return_counts=True)
        block_ids = pa.repeat(block["block"][0], len(hashes))
        return pa.table({"block": block_ids, "bucket": hashes, "held": counts})

    schema = "block bigint, bucket bigint, held bigint"
    block_counts = save(
        docs.select("block", "text")
        .groupBy("block")
        .applyInArrow(count_shingles, schema)
    )
    shared_shingles = (
        block_counts.groupBy("bucket")
        .agg(F.sum("held").alias("count"))
        .filter(col("count") > 1)
    )
    return join_by_key(block_counts.drop("held"), shared_shingles, ["bucket"])


def _prefixes(
    docs: DataFrame, shared_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's shared shingles with suffix length (``rest``) >= threshold * set size."""

    def extract_prefixes(block: pa.Table, counts: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block["text"].to_pylist(), similarity.shingle_words)
        by_frequency = counts.sort_by(
            [("count", "descending"), ("bucket", "ascending")]
        )["bucket"]
        ranks = (
            pc.index_in(sets.hashes.view(np.int64), by_frequency)
            .fill_null(-1)
            .to_numpy()
        )
        doc_indices = sets.owners()[ranks >= 0]
        ranks = ranks[ranks >= 0]
        ranks = ranks[np.lexsort((ranks, doc_indices))]
        suffix_lengths = ragged_indices(np.bincount(doc_indices))[1] + 1
        in_prefix = (
            100 * suffix_lengths
            >= similarity.threshold_percent * sets.sizes[doc_indices]
        )
        doc_indices = doc_indices[in_prefix]
        return pa.table(
            {
                "bucket": by_frequency.take(ranks[in_prefix]),
                "doc_id": block["doc_id"].take(doc_indices),
                "component_id": block["component_id"].take(doc_indices),
                "n_shingles": sets.sizes[doc_indices],
                "rest": suffix_lengths[in_prefix],
            }
        )

    schema = "bucket bigint, doc_id bigint, component_id bigint, n_shingles bigint, rest bigint"
    return (
        docs.groupBy("block")
        .cogroup(shared_shingles.groupBy("block"))
        .applyInArrow(extract_prefixes, schema)
    )


def _build_comparison_blocks(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each group's partitions into blocks so that all unconnected members are compared.

    The partitions of a group's largest component are numbered first. They need no comparison with
    each other, so the cost is only linear in the size of that component.
    """
    counts = members.groupBy("group", "component_id").count()
    largest = F.max(struct("count", "component_id"))["component_id"].alias("largest")
    members = join_by_key(members, counts.groupBy("group").agg(largest), ["group"])
    in_largest = col("component_id") == col("largest")
    partition_counts = members.groupBy("group").agg(
        _partition_count(in_largest, similarity).alias("inside"),
        _partition_count(~in_largest, similarity).alias("outside"),
    )
    partition = when(in_largest, _partition_id("inside")).otherwise(
        col("inside") + _partition_id("outside")
    )
    first_paired = when(in_largest, col("inside")).otherwise(0)
    paired_partitions = sequence(first_paired, col("inside") + col("outside") - 1)
    return (
        join_by_key(members, partition_counts, ["group"])
        .withColumn("other", explode(paired_partitions))
        .filter(col("other") != partition)
        .withColumn(
            "block", array(least(partition, "other"), greatest(partition, "other"))
        )
    )


def _verified_links(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_block(block: pa.Table) -> pa.Table:
        sets = build_shingle_sets(block["text"].to_pylist(), similarity.shingle_words)
        pairs = np.array(
            list(find_spanning_links(sets, similarity.threshold_percent)), np.int64
        )
        left, right = block["doc_id"].to_numpy()[pairs.reshape(-1, 2).T]
        return pa.table({"left": left, "right": right})

    blocks = texts.join(
        broadcast_if_small(members.select("group", "block", "doc_id")), "doc_id"
    )
    return blocks.groupBy("group", "block").applyInArrow(
        verify_block, "left bigint, right bigint"
    )


def _with_components(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = join_by_key(docs, roots.toDF("doc_id", "root"), ["doc_id"], "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")


def _spans_multiple_components() -> Column:
    return F.min("component_id") != F.max("component_id")


def _partition_count(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of partitions needed for the group members matching ``condition``."""
    weight = F.sum(when(condition, col("n_shingles") + _DOCUMENT_WEIGHT))
    return ceil(weight / similarity.block_shingles)


def _partition_id(partition_count_col: str) -> Column:
    return pmod(xxhash64("group", "doc_id"), col(partition_count_col))
