"""Connected components using union-find within partitions and pointer jumping across them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from faretally.llm.frames import save
from faretally.operators.joins import join_by_key

# A task flushes its union-find forest and starts a new one on reaching this many nodes.
MAX_UNION_FIND_NODES = 500_000

_EDGE_SCHEMA = "node bigint, root bigint, moved boolean"


def connected_components(
    input_edges: DataFrame, forest_nodes: int = MAX_UNION_FIND_NODES
) -> DataFrame:
    """Map each node to the smallest id in its component, as ``node, root`` rows.

    ``input_edges`` has two columns of non-null ids. Nodes that are their own root are omitted.
    Each task processes about ``forest_nodes`` edges, so a component need not fit in one task.
    Iterates until every component is a star graph. Duplicate clusters of any size converge in a
    few iterations; long chains take more.
    """
    input_edges = save(input_edges.toDF("node", "root"))
    num_partitions = input_edges.count() // forest_nodes + 1

    def contract(edges: DataFrame) -> DataFrame:
        contract_partition = partial(_contract_to_stars, forest_nodes=forest_nodes)
        return save(
            edges.coalesce(num_partitions).mapInArrow(contract_partition, _EDGE_SCHEMA)
        )

    # If all edges fit in one forest, a single pass converges.
    edges = contract(input_edges.withColumn("moved", lit(num_partitions > 1)))
    while not edges.filter("moved").isEmpty():
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        # If a node has multiple roots, link the others to the smallest one.
        root_edges = (
            join_by_key(edges, parents, ["node"])
            .filter(col("root") != col("parent"))
            .select("root", "parent", lit(True))
        )
        grandparents = join_by_key(
            parents, parents.toDF("parent", "higher"), ["parent"], "left"
        )
        shortcut_edges = grandparents.select(
            "node", coalesce("higher", "parent"), isnotnull("higher")
        )
        edges = contract(root_edges.union(shortcut_edges).toDF(*edges.columns))
    return edges.select("node", "root")


class _UnionFind:
    """Union-find with path compression. Each tree is rooted at its smallest id."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}
        self.moved = False

    def find(self, node: int) -> int:
        path = []
        while node in self.parents:
            path.append(node)
            node = self.parents[node]
        self.parents.update(dict.fromkeys(path, node))
        return node

    def union(self, left: int, right: int) -> None:
        root, other_root = sorted((self.find(left), self.find(right)))
        if root != other_root:
            self.parents[other_root] = root

    def stars(self) -> pa.RecordBatch:
        nodes = list(self.parents)
        return pa.record_batch(
            {
                "node": pa.array(nodes, pa.int64()),
                "root": pa.array([self.find(node) for node in nodes], pa.int64()),
                "moved": pa.array([self.moved] * len(nodes), pa.bool_()),
            }
        )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], forest_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs, preserving connectivity.

    A forest's output is flagged ``moved`` if any of its input edges was.
    """
    forest = _UnionFind()
    for batch in batches:
        for node, root, moved in zip(*batch.to_pydict().values()):
            forest.union(node, root)
            forest.moved |= moved
            if len(forest.parents) >= forest_nodes:
                yield forest.stars()
                forest = _UnionFind()
    yield forest.stars()
