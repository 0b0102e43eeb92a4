"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuremill.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
    return (both.join(least, "node").where("other > node").select(F.col("other").alias("high"),
                                                                  F.col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least.select("high", "least")).toDF("high", "low")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of the undirected `edges`, two columns of ids.

    The component is the smallest id that links reach.  Only nodes whose component is
    another id are returned; every other node is the smallest of its own component.  Each pass hangs nodes on smaller
    neighbours, which takes a number of passes that grows with the logarithm of the
    longest path.  Edges stay distributed; only a count and a checksum reach the caller.
    Edges with a null end and edges of a node to itself are left out.
    """
    a, b = edges.columns[:2]
    edges = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges, last = stored(edges.distinct(), "links"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == last or not mark[0]:
            return edges.toDF("node", "component")
        last = mark
        edges = stored(_small_star(_large_star(edges).distinct()).distinct(), "links")
