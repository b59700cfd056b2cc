"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """`links` (a, b) to `node, component`, the smallest node reachable from each linked node.

    Alternates two steps until only stars are left: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The links turn into stars in a number of
    rounds that grows with the logarithm of the graph, long chains included, and their number never
    grows. Self links and repeated links do no harm; without links the result is empty.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "components")
        if _only_stars(links):
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def _only_stars(links: DataFrame) -> bool:
    """Whether every linked node is either a centre or has one link, to its centre."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1").agg(F.count("*")).first()[0] == 0


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One round over links with a > b."""
    if larger:
        near = links.union(links.select("b", "a")).toDF("u", "v")
        smallest = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = near.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()
