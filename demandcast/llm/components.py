"""Connected components of a graph given as a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours move to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return both.join(least, "node").where("other > node").select("other", "least").toDF("high", "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours move to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select("low", "least")
    return moved.union(least).toDF("high", "low").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node without one: then all components are stars."""
    nodes = links.groupBy("high").agg(F.count("*").alias("n"))
    if not nodes.where("n > 1").isEmpty():
        return False
    return links.join(nodes.select(F.col("high").alias("low")), "low", "left_semi").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (two columns of ids); ``root`` is its component's smallest node.

    Every step is a grouping with partial minima and a join, so no node's neighbours have to fit into a task. Links
    with a null and links of a node to itself count for nothing.
    """
    one, other = (F.col(c) for c in links.columns)
    current = links.select(F.greatest(one, other), F.least(one, other)).toDF("high", "low")
    current = stored(current.where(one.isNotNull() & other.isNotNull() & (one != other)).distinct(), "links")
    while not _settled(current):
        current = stored(_small_star(_large_star(current)), "links")
    return current.union(current.select("low", "low")).toDF("node", "root").distinct()
