"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Each step hangs every node's larger neighbours, then its
    smaller ones, below the smallest node it knows, which at least halves
    long chains; only the number of edges still moving reaches the driver.
    All steps are aggregations and equi-joins, so a node with very many
    neighbours is summed up before it is shuffled.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select(
            "node", F.least("node", "m").alias("low"))
        # large star: larger neighbours of a node go below the node's smallest
        large = (both.where("b > a").join(low, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stored(large, "components")
        # small star: a node's smaller neighbours and itself go below the smallest of them
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = stored(large.join(least, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(least.select("node", "low")).distinct(), "components")
        moved = small.join(edges, ["a", "b"], "left_anti").limit(1).count() + edges.join(small, ["a", "b"], "left_anti").limit(1).count()
        edges = small
        if not moved:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
