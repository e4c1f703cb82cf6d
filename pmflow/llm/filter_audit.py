"""How text filters interact: what each removes in every order they could run in.

A document's failures are a mask with one bit for each filter. The documents of
each mask are counted, and the counts of a part of the corpus become a decision
diagram: one level for each filter, a branch for texts that pass and one for
texts that fail, and equal remainders shared. The path on which every filter is
passed tells, step by step, what is removed and what is left. Swapping two
neighbouring levels gives the diagram of another order, and a chain of such
swaps leads through all of them, so no order is counted anew.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.llm.exact_copies import with_first_of_group
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

Weight = tuple[int, ...]
WHITE = r"[\x20\x09-\x0D]+"
STEPS = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


class Diagram:
    """Counts by failure mask as a decision diagram.

    ``nodes[i]`` holds level i's distinct nodes as a pair of nodes of the next
    level, for pass and fail; ``totals[i]`` holds what ends below each of them.
    The root is node 0 of level 0, and the last level's totals are the counts.
    """

    def __init__(self, levels: int, counts: dict[int, Weight], width: int):
        """``counts`` has a weight of ``width`` numbers for each mask; the first filter is the mask's highest bit."""
        self.totals: list[list[Weight]] = [[]]
        self.nodes: list[list[tuple[int, int]]] = []
        ends: dict[Weight, int] = {}
        row = [ends.setdefault(counts.get(mask, (0,) * width), len(ends)) for mask in range(1 << levels)]
        self.totals[0] = list(ends)
        for _ in range(levels):
            row = self._level(0, list(zip(row[::2], row[1::2])))

    def _level(self, at: int, pairs: list[tuple[int, int]]) -> list[int]:
        """Insert a level that has the distinct ones of these nodes; returns which one each of them became."""
        shared: dict[tuple[int, int], int] = {}
        row = [shared.setdefault(pair, len(shared)) for pair in pairs]
        below = self.totals[at]
        self.nodes.insert(at, list(shared))
        self.totals.insert(at, [tuple(map(sum, zip(below[a], below[b]))) for a, b in shared])
        return row

    def swap(self, at: int) -> None:
        """Exchange the filters of levels ``at`` and ``at + 1``. All other levels stay as they are."""
        lower = self.nodes.pop(at + 1)
        self.totals.pop(at + 1)
        pairs = []
        for passed, failed in self.nodes[at]:
            pairs += zip(lower[passed], lower[failed])
        row = self._level(at + 1, pairs)
        self.nodes[at] = list(zip(row[::2], row[1::2]))

    def all_pass_path(self) -> list[tuple[Weight, Weight]]:
        """What is left and what is removed at each step."""
        steps, node = [], 0
        for level, below in zip(self.nodes, self.totals[1:]):
            node, failed = level[node]
            steps.append((below[node], below[failed]))
        return steps


def adjacent_swaps(n: int) -> list[int]:
    """Places to swap with the next one, in turn, to pass through every order of ``n`` things once."""
    if n < 2:
        return []
    out, sweep = [], list(range(n - 2, -1, -1))  # carries the last thing to the front
    for inner in adjacent_swaps(n - 1):
        out += [*sweep, inner + (sweep[-1] == 0)]
        sweep.reverse()
    return out + sweep


def steps_of_part(filters: Sequence[str]):
    """A function from one part's counts by mask to its steps in every order."""

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        counts = {r.mask: (r.n, r.good, r.toxic) for r in part.itertuples()}
        diagram, order = Diagram(len(filters), counts, 3), list(filters)
        rows = []
        for at in [None, *adjacent_swaps(len(filters))]:
            if at is not None:
                diagram.swap(at)
                order[at : at + 2] = order[at + 1], order[at]
            for step, (name, (kept, removed)) in enumerate(zip(order, diagram.all_pass_path()), 1):
                rows.append((",".join(order), step, name, kept[0], *removed))
        out = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "good_lost", "toxic_lost"])
        by_filter = out.groupby("filter")["removed"]
        # A filter that runs first meets all its failures, and one that runs last only those no other has.
        out["redundant"] = by_filter.transform("max") - out["removed"]
        out["unique_fails"] = by_filter.transform("min")
        out["shapley"] = by_filter.transform("sum")
        return out.assign(part=part["part"].iloc[0])

    return audit


def audit_filters(judged: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every step of every order of ``filters``, for each part of a corpus.

    ``judged`` has one row per document: ``part``, a boolean column named like
    each filter (true if the document fails it; null counts as passed), and the
    booleans ``good`` and ``toxic`` (null counts as false). Returns for each part,
    ``filter_order`` (the names with commas between) and ``step`` how many documents
    are ``kept`` after it and ``removed`` by it; ``redundant``, failures removed
    earlier; ``unique_fails``, documents that fail this filter alone; ``good_lost``
    and ``toxic_lost`` among those removed; and ``shapley``, what the filter removes
    summed over all orders. A table without rows has no parts and gives none.

    Only counts by part and mask are shuffled. The number of orders is the
    factorial of the number of filters.
    """
    fails = [F.coalesce(F.col(name), F.lit(False)).cast("int") * (1 << i) for i, name in enumerate(reversed(filters))]
    counts = judged.groupBy("part", sum(fails, F.lit(0)).alias("mask")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    return counts.groupBy("part").applyInPandas(steps_of_part(filters), STEPS)


def text_failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source) and which of five filters each text fails.

    ``A``: under 50 words; ``B``: under 65% of the words are distinct; ``C``: over 5%
    of the characters are A-Z; ``D``: holds one of ``#$%&*|``; ``E``: a document
    with a smaller doc_id has the same text. A null text is empty. A row without a
    doc_id comes after all that have one.
    """
    words = F.array_remove(F.split("text", WHITE), "")
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", words).select(
        "doc_id",
        "part",
        F.size("words").alias("n"),
        F.size(F.array_distinct("words")).alias("distinct"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"),
        F.length("text").alias("size"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
        F.sha2("text", 256).alias("digest"),
    )
    n, distinct, capitals, size = (F.col(c).cast("long") for c in ("n", "distinct", "capitals", "size"))
    texts = texts.select("doc_id", "part", "digest", (n < 50).alias("A"), (100 * distinct < 65 * n).alias("B"), (100 * capitals > 5 * size).alias("C"), "D")
    copies = with_first_of_group(stored(texts, "text-failures"), ["digest"])
    earlier = F.coalesce(F.col("keep_id") < F.col("doc_id"), F.col("keep_id").isNotNull())
    return copies.select("doc_id", "part", "A", "B", "C", "D", earlier.alias("E"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """All orders of the five text filters over every source, with the labelled documents they cost."""
    labels = read_table(spark, root, "labels").groupBy("doc_id")
    labels = labels.agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    judged = text_failures(read_table(spark, root, "documents")).join(labels, "doc_id", "left")
    steps = audit_filters(judged, "ABCDE")
    return steps.withColumn("filter_order", F.replace("filter_order", F.lit(","), F.lit(""))).drop("filter")
