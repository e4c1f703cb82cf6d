"""Connected components of a graph, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pmflow.plans.common import stored


def _stars(edges: DataFrame, small: bool) -> DataFrame:
    """Link every node's neighbours to its smallest neighbour: the larger ones, or the smaller ones and itself."""
    if small:  # a is the larger end of each edge, b the smaller
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _settled(edges: DataFrame) -> bool:
    """Whether the edges are separate stars: all larger ends have one link, and are no other link's smaller end."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    links = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return links.where("up > 1 or (up = 1 and least = 0)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of the links (``a``, ``b``).

    Links count both ways; links of a node with itself and null ends are ignored.
    Nodes without links don't appear. Each step is written out, and the steps end
    when only stars are left, after about the logarithm of the longest path.
    """
    ends = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    edges = stored(links.where("a <> b").select(*ends).distinct(), "links")
    while not _settled(edges):
        edges = stored(_stars(_stars(edges, small=False), small=True), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", F.col("b").alias("component")).distinct()
    )
