"""Distributed connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node min aggregation and a join, so a high-degree node's edges are never collected in one task. The
edge count never grows, and even a long chain converges in a logarithmic number of iterations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from holdfast.llm.frames import lookup, with_aggregates
from holdfast.sources.scratch import materialize_parquet


class UnionFind:
    """Track connected rows within a task so that it can emit a spanning forest instead of every edge."""

    def __init__(self, rows: int):
        self.tree = np.arange(rows)
        self._members = {row: [row] for row in range(rows)}

    def apart(self, row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[self.tree[candidates] != self.tree[row]]

    def connect(self, row: int, neighbours: np.ndarray) -> np.ndarray:
        """Union `row` with `neighbours` in other components; return the indices of those that add a spanning edge."""
        roots, edge_indices = np.unique(self.tree[neighbours], return_index=True)
        # Union by size: the largest component keeps its id, so a row is relabelled only if its own at least doubles.
        *smaller_roots, largest_root = sorted(
            [self.tree[row], *roots], key=lambda root: len(self._members[root])
        )
        moved_rows = [
            member for root in smaller_roots for member in self._members.pop(root)
        ]
        self.tree[moved_rows] = largest_root
        self._members[largest_root] += moved_rows
        return edge_indices


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's smallest neighbour, if that is smaller than the parent."""
    min_parent_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("lowest"))
        .withColumnRenamed("node", "parent")
    )
    return lookup(edges_df, min_parent_df, ["parent"]).select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = with_aggregates(edges_df, ["node"], F.min("parent").alias("lowest"))
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees_df.filter("is_child = 1 AND links > 1").count() == 0


def with_components(rows: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`: the smallest id reachable from the row's `id` over the edges `(a, b)`, including itself."""
    directed_df = edges_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    parents_df = materialize_parquet(directed_df.filter("node != parent").distinct())
    while not _is_star_forest(parents_df):
        parents_df = materialize_parquet(_small_star(_large_star(parents_df)))
    labelled_df = lookup(rows, parents_df.toDF("id", "component_id"), ["id"])
    return labelled_df.withColumn("component_id", coalesce("component_id", "id"))
