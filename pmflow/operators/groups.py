"""Groups of linked nodes in a graph of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmflow.plans.common import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for every node of the links (``a``, ``b``); linked nodes share a group, named by one of them.

    Each pass gives all nodes a new random rank and merges every node into the
    lowest in rank among its neighbours and itself. Whatever the shape of the
    graph, that removes a constant share of the nodes on average, so long chains
    take few passes too. Ranks are hashes, so reruns agree. Links count both ways;
    those with a null end, or from a node to itself, are ignored. Joins merge both
    sides, as nodes take far more room in memory than in files.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b")
    edges = stored(both.distinct(), "links")
    groups = edges.select(F.col("a").alias("node"), F.col("a").alias("group")).distinct()
    turn = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("node"))
        lowest: Column = F.least(F.min(rank("b")), rank("a"))["node"]
        merged = stored(edges.groupBy("a").agg(lowest.alias("into")), "merged-nodes")
        ends = [merged.select(F.col("a").alias(end), F.col("into").alias(f"new_{end}")) for end in "ab"]
        moved = edges.join(ends[0].hint("merge"), "a").join(ends[1].hint("merge"), "b").where("new_a <> new_b")
        edges = stored(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        into = merged.withColumnRenamed("a", "group")
        groups = stored(groups.join(into.hint("merge"), "group", "left").select("node", F.coalesce("into", "group").alias("group")), "groups")
        turn += 1
    return groups
