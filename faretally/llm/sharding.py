"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring, and a key maps to the first node clockwise
from its hash. If that shard is full, the key overflows to the next node with spare capacity. All
keys in an arc share a probe sequence, so allocation runs once per arc on row counts, and each row
looks up its allocation by its rank within the arc. Arcs grow with the table, so they are ranked in
hash ranges of bounded size, called stretches.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, count, product
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    create_map,
    lit,
    raise_error,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from faretally.arguments import require_at_least
from faretally.llm.frames import count_below, literal_table, private, save
from faretally.operators.joins import broadcast_if_small
from faretally.operators.ordering import sort_by_key, with_position
from faretally.sources.sinks import write_table

_POINT, _ARC, _TIE, _RANK, _LOT = map(private, ("point", "arc", "tie", "rank", "lot"))
_STRETCH, _BEFORE = map(private, ("stretch", "before"))

# Skew threshold: only duplicate keys can fill a hash range to factor * mean + this many rows.
_CROWDED_FACTOR, _CROWDED_ROWS = 32, 1000

_ALLOCATION_FIELDS = (
    "arc: int, first_rank: bigint, size: bigint, shard: int, first_slot: bigint,"
    " load: bigint, stride: bigint"
)


class ShardAllocation(NamedTuple):
    """A contiguous range of an arc's keys assigned to one shard."""

    arc: int
    first_rank: int
    size: int
    shard: int
    first_slot: int


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
    stretch_rows: int = 100_000,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within the shard, numbered consecutively from 0.

    No shard gets more than ``1 + slack`` times the mean row count, rounded up. With zero slack,
    row counts differ by at most one. More slack reduces data movement when a shard is added.
    ``stretch_rows`` sizes the hash ranges that a single task ranks and does not affect the result.

    Ring position depends only on ``key``, so texts may be null, empty, long or duplicated. Null is
    a valid key. Rows with the same key get separate slots, with a content hash as the tiebreaker.
    Empty input gives empty output. Existing ``shard`` and ``slot`` columns are overwritten; all
    others pass through. ``rows`` is scanned for a count, for its keys, and in full.
    """
    require_at_least(
        1, shards=shards, virtual_nodes=virtual_nodes, stretch_rows=stretch_rows
    )
    require_at_least(0, slack=slack)
    node_hashes, node_shards = build_hash_ring(shards, virtual_nodes)
    content_hash = xxhash64(struct("*").cast("string"))
    hashed = rows.select("*", xxhash64(key).alias(_POINT), content_hash.alias(_TIE))
    # Hashes are uniform, so their leading bits split the ring into evenly loaded ranges.
    prefix_bits = max((rows.count() // stretch_rows).bit_length(), 1)
    hashed = hashed.withColumn(
        _ARC, count_below(node_hashes, col(_POINT)) % len(node_hashes)
    )
    hashed = hashed.withColumn(_STRETCH, shiftright(_POINT, 64 - prefix_bits))
    range_counts = save(hashed.groupBy(_ARC, _STRETCH).count())

    # Collects at most one row per virtual node, regardless of table size.
    arc_stats = sorted(
        range_counts.groupBy(_ARC).agg(F.sum("count"), F.max("count")).collect()
    )
    arc_sizes = {arc: size for arc, size, _ in arc_stats}
    n_rows = sum(arc_sizes.values())
    allocations, loads = allocate_arcs_to_shards(
        arc_sizes, node_shards, compute_shard_capacities(n_rows, shards, slack)
    )

    skew_threshold = (
        _CROWDED_FACTOR * min(n_rows / len(node_hashes), stretch_rows) + _CROWDED_ROWS
    )
    skewed_arcs = {
        arc: size for arc, size, max_count in arc_stats if max_count > skew_threshold
    }
    strides = [_stride(load) for load in loads]
    records = [
        {**a._asdict(), "load": loads[a.shard], "stride": strides[a.shard]}
        for a in allocations
    ]
    plan = literal_table(rows.sparkSession, records, _ALLOCATION_FIELDS).select(
        struct("*").alias(_LOT)
    )

    allocation = col(_LOT)
    offset = col(_RANK) - allocation["first_rank"]
    join_condition = (
        (col(_ARC) == allocation["arc"]) & (offset >= 0) & (offset < allocation["size"])
    )
    unmatched_error = raise_error(lit("the table changed while it was being sharded"))
    sequential_slot = (allocation["first_slot"] + offset).cast("decimal(19, 0)")
    output_columns = {
        "shard": coalesce(allocation["shard"], unmatched_error),
        "slot": (sequential_slot * allocation["stride"] % allocation["load"]).cast(
            "bigint"
        ),
    }
    joined = _rank_within_arcs(hashed, range_counts, skewed_arcs).join(
        broadcast(plan), join_condition, "left"
    )
    return joined.withColumns(output_columns).drop(
        _POINT, _ARC, _STRETCH, _TIE, _RANK, _LOT
    )


def write_shards(assigned: DataFrame, path: str) -> DataFrame:
    """Write one ``shard=N`` partition per shard, sorted by slot across files in filename order."""
    return write_table(
        sort_by_key(assigned, ["shard", "slot"]), path, partition_by=["shard"]
    )


def build_hash_ring(
    shards: int, virtual_nodes: int
) -> tuple[Sequence[int], Sequence[int]]:
    """Return the virtual node hashes in clockwise order and the shard that owns each node."""

    def hash_node(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big", signed=True)

    nodes = product(range(shards), range(virtual_nodes))
    node_hashes, node_shards = zip(
        *sorted((hash_node(shard, node), shard) for shard, node in nodes)
    )
    return node_hashes, node_shards


def compute_shard_capacities(n_rows: int, shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / shards)] * shards
    return [n_rows // shards + (shard < n_rows % shards) for shard in range(shards)]


def allocate_arcs_to_shards(
    arc_sizes: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> tuple[list[ShardAllocation], list[int]]:
    """Distribute each arc's keys across shards and return the allocations and shard loads.

    All keys try their primary node first, so an overflowing key never displaces a key from its
    primary node. Each allocation exhausts an arc or fills a shard, which bounds their number.
    """
    allocations, loads, pending = [], [0] * len(capacities), dict(arc_sizes)
    for step in range(len(node_shards)):
        for arc, remaining in pending.items():
            shard = node_shards[(arc + step) % len(node_shards)]
            if size := min(remaining, capacities[shard] - loads[shard]):
                allocations.append(
                    ShardAllocation(
                        arc, arc_sizes[arc] - remaining, size, shard, loads[shard]
                    )
                )
                loads[shard] += size
                pending[arc] -= size
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
    return allocations, loads


def _stride(load: int) -> int:
    """Return a coprime stride that visits every slot once and spreads out rows with equal keys."""
    golden_section = round(load * (math.sqrt(5) - 1) / 2)
    return next(step for step in count(golden_section) if math.gcd(step, load) == 1)


def _rank_within_arcs(
    hashed: DataFrame, range_counts: DataFrame, skewed_arcs: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based rank within each arc, using a distributed sort for skewed arcs."""
    if not skewed_arcs:
        return _rank_by_key_range(hashed, range_counts)
    is_skewed = col(_ARC).isin(list(skewed_arcs))
    skewed_rows = hashed.filter(is_skewed).select(
        struct("*").alias("row"), spark_partition_id().alias("origin")
    )
    numbered = with_position(
        skewed_rows, [f"row.{_ARC}", f"row.{_POINT}", f"row.{_TIE}", "origin"]
    )
    arc_starts = zip(skewed_arcs, accumulate(skewed_arcs.values(), initial=1))
    start_by_arc = create_map(*(lit(value) for pair in arc_starts for value in pair))
    ranked_skewed = numbered.select(
        "row.*", col("pos") - start_by_arc[col(f"row.{_ARC}")]
    )
    return _rank_by_key_range(hashed.filter(~is_skewed), range_counts).union(
        ranked_skewed
    )


def _rank_by_key_range(hashed: DataFrame, range_counts: DataFrame) -> DataFrame:
    """Rank rows within each hash range, offset by the row count of the arc's preceding ranges."""
    running_total = F.sum("count").over(Window.partitionBy(_ARC).orderBy(_STRETCH))
    offsets = range_counts.select(
        _ARC, _STRETCH, (running_total - col("count")).alias(_BEFORE)
    )
    range_window = Window.partitionBy(_ARC, _STRETCH).orderBy(_POINT, _TIE)
    rank = col(_BEFORE) + row_number().over(range_window) - 1
    # If the offsets are too large to broadcast, the join and the window share one shuffle.
    joined = hashed.join(broadcast_if_small(offsets), [_ARC, _STRETCH], "left")
    return joined.withColumn(_RANK, rank).select(hashed["*"], _RANK)
