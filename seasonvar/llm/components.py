"""Connected components over a graph of documents.

Implements the large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). Every pass is checkpointed, and no pass collects all of a node's
neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from seasonvar.llm.groups import with_group_aggregates
from seasonvar.workspace import pinned


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, id, root, root, id) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    with_min_df = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", least=(F.min, "neighbour")
    )
    new_edges = with_min_df.filter("neighbour > node").selectExpr(
        "neighbour AS id", "least(least, node) AS root"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min_df = with_group_aggregates(edges, "id", "root", least=(F.min, "root"))
    return with_min_df.selectExpr(
        "if(root = least, id, root) AS id", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("n"), F.min("neighbour"))
    )
    return degrees.filter("n > 1 AND `min(neighbour)` < node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``id``, ``root``) edges, map each ``id`` to its component's minimum node, ``root``.

    The minimum node itself has no output row. Self-loops and duplicate edges are ignored.
    """
    oriented_edges = edges.selectExpr(
        "greatest(id, root) AS id", "least(id, root) AS root"
    )
    edges = pinned(oriented_edges.filter("id > root").distinct())
    while not _is_star_forest(edges):
        edges = pinned(_small_star(pinned(_large_star(edges))))
    return edges
