"""Compute connected components with union-find within tasks and pointer jumping across them."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from cubemill.cluster import truncate_lineage
from cubemill.llm.frames import Batches, map_batches
from cubemill.operators.joins import sort_merge_join

EDGE_SCHEMA = "node long, parent long"
_MAX_NODES_IN_MEMORY = 500_000


class UnionFind:
    """Disjoint sets of integers, each rooted at its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        """Return the root of a node's set, applying path halving."""
        parents = self.parents
        while node in parents:
            parent = parents[node]
            parents[node] = node = parents.get(parent, parent)
        return node

    def union(self, node_a: int, node_b: int) -> None:
        """Merge the sets of two nodes."""
        min_root, max_root = sorted((self.find(node_a), self.find(node_b)))
        if min_root != max_root:
            self.parents[max_root] = min_root

    def links(self) -> pa.RecordBatch:
        """Return an edge from every non-root node to its root."""
        nodes = list(self.parents)
        columns = {"node": nodes, "parent": [self.find(node) for node in nodes]}
        return pa.record_batch(
            {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each node in a ``(node, parent)`` edge list to the smallest node in its component.

    Root nodes get no output row. Edges are partitioned by their larger endpoint, which avoids skew
    at the root of a large component. Each iteration roughly halves the longest path.
    """
    forest_df = _contract_edges(edges_df)
    while not _is_star_forest(forest_df):
        grandparents_df = truncate_lineage(
            forest_df.groupBy(col("node").alias("parent")).agg(
                F.min("parent").alias("grandparent")
            )
        )
        joined_df = sort_merge_join(forest_df, grandparents_df, ["parent"], "left")
        forest_df = _contract_edges(
            joined_df.withColumn("parent", coalesce("grandparent", "parent"))
        )
    return forest_df


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("node", "parent")
    oriented_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    )
    # Map-side union-find leaves each node one edge per task before the shuffle, regardless of its
    # degree. Sorting keeps the output deterministic across task retries.
    contracted_df = map_batches(
        oriented_df.sortWithinPartitions(*endpoints), _union_edges, EDGE_SCHEMA
    )
    partitioned_df = contracted_df.repartition("node").sortWithinPartitions(*endpoints)
    return truncate_lineage(map_batches(partitioned_df, _union_edges, EDGE_SCHEMA))


def _union_edges(batches: Batches) -> Batches:
    union_find = UnionFind()
    for batch in batches:
        for node, parent in zip(batch["node"].to_pylist(), batch["parent"].to_pylist()):
            union_find.union(node, parent)
        if len(union_find.parents) > _MAX_NODES_IN_MEMORY:
            yield union_find.links()
            union_find = UnionFind()
    yield union_find.links()


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and every parent is a root."""
    roles = expr(
        "stack(2, node, 1, false, parent, 0, true) AS (id, parents, is_parent)"
    )
    return (
        forest_df.select(roles)
        .groupBy("id")
        .agg(expr("sum(parents) + int(any(is_parent)) AS roles"))
        .filter("roles > 1")
        .isEmpty()
    )
