"""Mix overlapping sources to target weights.

Documents are summed up by the set of sources they belong to. A small flow
problem over those sums says how many words of each set serve which source:
every further copy of a text costs more than the one before, so repetition
starts only where fresh text runs out. Documents are then picked in a seeded
random order until the words of their set are used up.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmflow.llm.text import count_words
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

#: The seeded order is cut into this many ranges, so that no task orders a whole source.
RANGES = 1 << 16
Sources = tuple[str | None, ...]


def capped_targets(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and the excess goes to the others."""
    targets, open_ = {}, {s for s in sizes}
    while open_:
        unit = (total - sum(targets.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        open_ -= full
    return targets


def cheapest_flow(supply: Mapping[Sources, int], quota: Mapping[str | None, int], copies: int) -> dict[Sources, int]:
    """Words to take from each set of sources to fill the quotas with as little repetition as possible.

    Supply grows one copy at a time. Each time the flow is raised along
    augmenting paths, which may send earlier words to another source but never
    take them back, so cheap copies stay in use: the cost is the least possible.
    """
    sent = {(p, s): 0 for p in supply for s in p}
    used, missing = dict.fromkeys(supply, 0), dict(quota)
    members: dict = {s: [p for p in supply if s in p] for s in quota}
    for copy in range(1, copies + 1):
        for start in supply:
            while (spare := copy * supply[start] - used[start]) > 0:
                came: dict = {(0, start): None}
                queue, goal = deque([(0, start)]), None
                while queue and goal is None:
                    side, x = node = queue.popleft()
                    if side and missing[x] > 0:
                        goal = node
                    for y in members[x] if side else x:
                        if (1 - side, y) not in came and (not side or sent[y, x] > 0):
                            came[1 - side, y] = node
                            queue.append((1 - side, y))
                if goal is None:
                    break
                path = [goal]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                steps = list(zip(path[::-1], path[-2::-1]))
                amount = min([spare, missing[goal[1]], *(sent[b[1], a[1]] for a, b in steps if a[0])])
                for a, b in steps:
                    sent[(b[1], a[1]) if a[0] else (a[1], b[1])] += -amount if a[0] else amount
                used[start] += amount
                missing[goal[1]] -= amount
    return used


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, copies: int = 2, seed: int = 7
) -> DataFrame:
    """Choose how many words the mix takes of every document.

    ``docs`` has ``doc_id``, ``size`` (words) and ``sources``, an array of the
    sources a document belongs to, where null is a source too. Sources in the
    order of their code points, null last, get the ``weights`` in turn. The mix
    has ``share`` times all words, and takes no document more than ``copies``
    times; the last document of a set of sources may be taken in part.

    Returns ``docs`` with ``taken`` (words, repeats counted) and ``source_size``
    and ``target`` of the first source, which replace columns of these names. The
    same seed and rows give the same mix. Only one row per set of sources reaches
    the driver.
    """
    spark = docs.sparkSession
    made = ("source_size", "target", "taken")
    # All columns travel as one, so that none can clash with those used on the way.
    row = F.struct(*[c for c in docs.columns if c.lower() not in made]).alias("row")
    docs = docs.withColumn("sources", F.array_distinct("sources")).select(row).select("row", "row.doc_id", "row.size", "row.sources")
    supply = {tuple(r.sources): r.n for r in docs.groupBy("sources").agg(F.sum("size").alias("n")).collect()}
    names = sorted({s for p in supply for s in p}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for p, n in supply.items() if s in p) for s in names}
    by_weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets = capped_targets(sizes, by_weight, share * sum(supply.values()), copies)
    used = cheapest_flow(supply, {s: round(t) for s, t in targets.items()}, copies)
    rows = [
        (list(p), sizes[p[0]], float(targets[p[0]]), used[p] // n if n else 0, used[p] % n if n else 0)
        for p, n in supply.items()
        if p
    ]
    kinds = [pa.list_(pa.string()), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    # Rows in an Arrow table need no Python workers of their own.
    plan = spark.createDataFrame(pa.table(columns, ["sources", "source_size", "target", "whole", "rest"]))

    key = F.to_json(F.struct("sources"), {"ignoreNullFields": "false"})  # one text for each set, null included
    plan = plan.select(key.alias("set"), "source_size", "target", "whole", "rest")
    order = F.xxhash64("doc_id", F.lit(seed))
    placed = docs.withColumns({"set": key, "order": order, "range": F.pmod(order, F.lit(RANGES))})
    before = Window.partitionBy("set").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        placed.groupBy("set", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(F.broadcast(plan), "set")
    )
    # Ranges are taken whole or not at all, but for one in each set.
    split = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest"))
    placed = placed.join(ranges.withColumn("split", split), ["set", "range"])
    earlier = Window.partitionBy("set", "range").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.where("split").withColumn(
        "extra",
        F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))),
    )
    outside = placed.where("not split").withColumn("extra", F.when(F.col("before") < F.col("rest"), F.col("size")).otherwise(0))
    taken = (F.col("whole") * F.col("size") + F.col("extra")).alias("taken")
    return inside.unionByName(outside).select("row.*", "source_size", "target", taken)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to 150% of their words, sources weighing 3, 1, 2 in turn."""
    docs = read_table(spark, root, "documents")
    sized = stored(docs.select("doc_id", F.array("source").alias("sources"), count_words("text").alias("size")), "sizes")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target", "taken")
