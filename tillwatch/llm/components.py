"""Connected components over an edge list of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.frames import join_lookup, store, with_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, return each connected ``node`` and its ``component``, the smallest reachable id.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star centred on its
    smallest id. This takes a logarithmic number of iterations even on chains, and never collects an adjacency list.
    """
    edges = store(edges.select("a", "b").filter(F.col("a") != F.col("b")), "links")
    while True:
        undirected = edges.union(edges.select("b", "a"))
        nodes = store(
            undirected.groupBy("a").agg(
                F.min("b").alias("lowest"), F.max("b").alias("highest")
            ),
            "nodes",
        )
        min_ids = nodes.select("a", F.least("a", "lowest").alias("least"))
        if nodes.filter("lowest < a AND lowest < highest").isEmpty():
            return min_ids.toDF("node", "component")

        # Large-star: connect each node's larger neighbours to the minimum id in its neighbourhood, itself included.
        joined = join_lookup(
            undirected.filter("a < b"),
            min_ids,
            {"a": F.col("a")},
            lambda match: match.dropFields("a"),
        )
        large_star = joined.select(F.col("b").alias("a"), F.col("least").alias("b"))

        # Small-star: connect each node and its smaller neighbours to the minimum id among them.
        small_star = with_group_aggregates(large_star, "a", least=F.min("b")).select(
            F.explode(F.array("a", "b")), "least"
        )
        edges = store(small_star.toDF("a", "b").filter("a != b").distinct(), "links")


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply new edges to a task-local union-find, updating ``roots`` in place to each component's smallest node."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
