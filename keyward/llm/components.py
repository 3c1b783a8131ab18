"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyward.functions.storage import stored


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of every node to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if larger else both.where("b < a")
    least = side.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    met = (both.where("b > a") if larger else side).join(least, "a")
    moved = met.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a != b").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link at most, and none has one that others are linked to."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("from")),
                             F.struct(F.col("b").alias("node"), F.lit(0).alias("from")))).alias("end")
    nodes = links.select(ends).groupBy("end.node").agg(F.sum("end.from").alias("links"), F.min("end.from").alias("linked"))
    return nodes.where("links > 1 OR links = 1 AND linked = 0").isEmpty()


def components(links: DataFrame, files: int | None = None) -> DataFrame:
    """The smallest node of each linked node's component: columns node, root.

    ``links`` has two integer columns, a and b. Every pass moves links towards
    the smallest node in reach, first for larger and then for smaller
    neighbours, until each node is linked to its root alone. Each pass is
    written out, in ``files`` files if shuffles have more partitions.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links", files)
    while not _settled(links):
        links = stored(_towards_smallest(_towards_smallest(links, True), False), "links", files)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
