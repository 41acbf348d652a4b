"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.sources.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node with an edge.

    ``edges`` has long columns a and b. Large and small stars alternate: each node hands its
    neighbours on to the smallest node it knows, until every node is linked to the smallest of
    its component alone. Neighbours are never gathered, so a node may have any number of them.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = state
        # Large star: the larger neighbours of a node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.filter("a != b").distinct()
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = moved.groupBy("a").agg(F.min("b").alias("m"))
        joined = moved.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(joined.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "edges")
