"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import written


def _minimum_of_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node that has an edge.

    ``edges`` has two long columns ``u, v``; direction and repeats do not
    matter, rows with a null are ignored. Alternates two steps until nothing
    changes: link every node's larger neighbours to its smallest neighbour,
    then link its smaller neighbours to the smallest one. Both need only a
    minimum per node and a join, so a node with very many neighbours is never
    gathered in one place, and the number of rounds grows with the logarithm
    of the longest path.
    """
    edges = written(edges.select("u", "v").where("u <> v").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = _minimum_of_neighbours(both).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.where("u <> v").distinct()
        least = _minimum_of_neighbours(edges)
        linked = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(linked.union(least).toDF("u", "v").distinct(), "components")
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(edges.select("v", "v")).distinct()
