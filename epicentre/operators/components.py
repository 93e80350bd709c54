"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epicentre.session import stored


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; component = smallest node.

    Alternates two steps until nothing changes.  First every node links its
    larger neighbours to its smallest neighbour, then every node links its
    smaller neighbours to the smallest of them.  Each step is an aggregate
    (reduced inside every task) and a join whose other side has one row per
    node, so a node with a great many links is no single task's work.  The
    number of steps grows with the logarithm of the longest path.  Links with
    a null end and links of a node to itself are ignored.
    """
    edges = stored(links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)).alias("n"),
                          F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
        if state["n"] == 0 or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        outward = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                       .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(lowest, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("m").alias("v"))
        edges = stored(inward.distinct(), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
