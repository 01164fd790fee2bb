"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.frames import settled


def _point_to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (larger: those above it; else those below and the node itself) to the least of them."""
    both = links if not larger else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("_node")).agg(F.min("b").alias("_least")).withColumn("_least", F.least("_node", "_least"))
    if larger:
        return both.join(least, F.col("a") == F.col("_node")).where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    moved = both.join(least, F.col("a") == F.col("_node")).where("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionByName(least.where("_least < _node").select(F.col("_node").alias("a"), F.col("_least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """node, component: the least node that each linked node can reach. `links` has columns a and b, a above b.

    Large-star and small-star steps alternate until every node points straight at its component. Rows of a
    node with very many links are joined, never gathered. Nodes without links are not listed.
    """
    edges, before = settled(links.select("a", "b").where("a > b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = settled(_point_to_least(_point_to_least(edges, larger=True).distinct(), larger=False).distinct())
