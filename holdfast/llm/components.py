"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from holdfast.llm.groups import with_group_totals
from holdfast.sources.workspace import ScratchSpace


def connected_components(node_pairs: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node id in its component.

    `node_pairs` holds undirected edges as two columns of node ids. The number of iterations grows
    logarithmically with component size. Each iteration is materialized to avoid recomputation.
    """
    node_cols = node_pairs.columns
    edges = node_pairs.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    )
    while True:
        edges = scratch.table(edges.where("node != other").distinct(), "edges")
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = _with_min_neighbour(edges.union(edges.select("other", "node")))
    return symmetric_edges.where("other > node").selectExpr(
        "other AS node", "least(node, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _with_min_neighbour(edges).selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, "node", "other", F.min("other").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_larger)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(is_larger) AND count(*) > 1 AS is_inner")
    )
    return nodes.where("is_inner").count() == 0
