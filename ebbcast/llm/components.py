"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbcast.operators.joins import LookupTable
from ebbcast.sources.scratch import stage


def component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration links nodes to their smallest neighbour and contracts the resulting trees, at least halving the
    node count every two iterations. Intermediate tables are staged to limit recomputation after an executor is lost.
    """
    edges = stage(_downward(edges))
    forest = edges.selectExpr("node", "other as root").limit(0)
    while not edges.isEmpty():
        roots = _compress_paths(edges.groupBy("node").agg(F.min("other").alias("root")))
        forest = forest.unionByName(roots.table)
        for _ in ("node", "other"):
            edges = roots.join(edges, "left").selectExpr(
                "other as node", "coalesce(root, node) as other"
            )
        edges = stage(_downward(edges))
    return _compress_paths(forest).table


def _downward(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where("node != other")
    return non_loop_edges.selectExpr(
        "greatest(node, other) as node", "least(node, other) as other"
    ).distinct()


def _compress_paths(forest: DataFrame) -> LookupTable:
    """Apply pointer jumping until every node points directly to the root of its tree."""
    while True:
        parents = LookupTable.of(forest, ["node"])
        grandparents = parents.join(
            parents.table.selectExpr("node as child", "root as node"), "left"
        )
        if grandparents.where("root is not null").isEmpty():
            return parents
        forest = grandparents.selectExpr(
            "child as node", "coalesce(root, node) as root"
        )
