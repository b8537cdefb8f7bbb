"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b`` longs); the root is the smallest node reachable.

    Alternates two steps that turn each component into a star around its
    smallest node.  Every step links nodes to the smallest neighbour of a node
    they share, so the number of rounds grows with the logarithm of the graph.
    Each smallest-neighbour table is stored before it is joined: both sides of
    the join then come straight from a shuffle, and a node with very many
    neighbours can be split over tasks.
    """
    edges = stored(edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    before = None
    while True:
        # Larger neighbours of each node move to its smallest neighbour.
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v"))
        edges = larger.join(least, "a").selectExpr("v AS a", "m AS b").filter("a != b").distinct()
        # Smaller neighbours of each node, and the node itself, do so too.
        edges = stored(edges)
        least = stored(edges.groupBy("a").agg(F.min("b").alias("m")))
        moved = edges.join(least, "a").selectExpr("b AS a", "m AS b").filter("a != b")
        edges = stored(moved.union(least.selectExpr("a", "m AS b")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return edges.selectExpr("a AS node", "b AS root").union(edges.selectExpr("b AS node", "b AS root").distinct())
