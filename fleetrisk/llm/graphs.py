"""Connected components of graphs that don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetrisk.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every node of ``links`` (``a``, ``b``); the root is the smallest id of its component.

    Every round points each node, and what it points to, at the smallest node next to it
    (alternately among all and among smaller neighbours), until each component is a star.
    Rows stay as many as the links, also around a node with very many neighbours.
    """
    both = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = saved(both, "links")
    while True:
        ways = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = ways.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges_large = larger.where(F.col("u") != F.col("v")).distinct()
        smallest = edges_large.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges_large.join(smallest, "u")
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smallest.select("u", F.col("m").alias("v")))
        after = saved(moved.where(F.col("u") != F.col("v")).distinct(), "links")
        # A star forest: no node both points somewhere and is pointed at, and each points once.
        ends = after.select(F.col("v").alias("u")).distinct()
        done = after.join(ends, "u", "left_semi").isEmpty() and after.groupBy("u").count().where("count > 1").isEmpty()
        edges = after
        if done:
            roots = edges.select("v").distinct().select(F.col("v").alias("id"), F.col("v").alias("root"))
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root")).unionAll(roots)
