"""Connected components of town codes.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (SoCC 2014). The number of iterations is logarithmic in the length of the
longest chain, and no iteration collects a node's full adjacency list in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from seasonvar.operators.joins import lookup_join
from seasonvar.workspace import pinned


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with its smallest lower neighbour, if it has one."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges), {"node": col("low")}, "left"
    )
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of those neighbours."""
    joined = lookup_join(edges, _find_min_neighbours(edges), {"node": col("high")})
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    lower_degree = count_if(col("end") == "high")
    degrees = endpoints.agg(count("*").alias("edges"), lower_degree.alias("down"))
    return degrees.filter("down > 0 AND edges > 1").isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``high > low``. Root nodes do not get a row of their own.
    """
    edges = pinned(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = pinned(_small_star(pinned(_large_star(edges))))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def build_identity_groups(links: DataFrame) -> DataFrame:
    """Group codes that are transitively connected by ``entity``-``code`` links.

    Returns each ``code`` with its ``group_code`` (the smallest code in the group) and the group's
    distinct code and name counts. ``links`` is read several times and should be pinned.
    """
    links = links.select("entity", "code").distinct()
    names = links.groupBy("entity").agg(
        F.min("code").alias("low"), count("*").alias("codes")
    )
    shared_names = names.filter(col("codes") > 1).drop("codes")
    edges = lookup_join(links, shared_names, ["entity"]).withColumnRenamed(
        "code", "high"
    )
    roots = find_connected_components(edges.filter(col("high") > col("low")))

    # Count each name against its smallest code, so that it is counted once per group.
    name_counts = (
        links.select("code", lit(0).alias("names"))
        .union(names.select("low", lit(1)))
        .groupBy("code")
        .agg(F.sum("names").alias("names"))
    )
    grouped_codes = pinned(
        name_counts.join(roots, col("code") == col("node"), "left").select(
            "code", coalesce("root", "code").alias("group_code"), "names"
        )
    )
    group_sizes = grouped_codes.groupBy("group_code").agg(
        count("*").alias("group_codes"), F.sum("names").alias("group_names")
    )
    return lookup_join(grouped_codes.drop("names"), group_sizes, ["group_code"])
