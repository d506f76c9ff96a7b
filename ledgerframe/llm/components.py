"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.texts import stored


def _starred(links: DataFrame, upward: bool) -> DataFrame:
    """Relinks the neighbours of every node to the least among them and the node itself.

    ``upward`` relinks the greater neighbours, otherwise the smaller ones and the node.
    Both leave the components as they are and bring them closer to stars.
    """
    if upward:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.where("b > a") if upward else links.union(links.select("a", "a").distinct())
    return moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's least node.

    Each pass is two joins over the links, and the number of passes grows with the logarithm
    of the component size, also for long chains. No component is gathered in one task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    state = None
    while True:
        links = stored(_starred(_starred(links, upward=True), upward=False))
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
