"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: words in lower case, and typed placeholders for
numbers, names and units. Windows of five template words are joined by hash, and
windows of plain words too, since names are told by a capital that a copy may lack. A
window with other values counts only if these correspond: a value of the
question stands for the same value in the document as it mostly does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.llm.text import blocks, hashes, runs, shingles
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz pound pounds ton tons ml cl l liter liters "
    "litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years "
    "percent degree degrees c f k v w kw a j n pa hz usd eur gbp dollar dollars euro euros cent cents meter meters metre metres"
).split()
#: Kinds of bytes: 1 digits, 2 letters (with all bytes of non-ASCII characters), 0 the rest.
KINDS = np.array([1 if chr(b) in "0123456789" else 2 if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint8)
SENTENCE_END = np.isin(np.arange(256), list(b".!?:\n"))
NUMBER, NAME, UNIT = np.array([11, 12, 13], np.uint64)
#: Windows of the benchmark are marked in a bitmap of this many bits (2 MB), which every task gets.
FILTER_BITS = 1 << 24
WINDOWS = "id long, at int, window long, slots array<long>, first int, last int"


def hash_words(words: list[str]) -> np.ndarray:
    data = "".join(words).encode()
    ends = np.cumsum([len(w.encode()) for w in words])
    return hashes(np.frombuffer(data, np.uint8), np.concatenate([[0], ends[:-1]]), ends)


def templates(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of plain words and their bounds in each text, their template words, and which of these continue a placeholder."""
    starts, ends, bounds = runs(KINDS[data], offsets)
    values = hashes(data, starts, ends)
    number = KINDS[data[starts]] == 1
    first = np.zeros(len(starts) + 1, bool)
    first[bounds] = True
    first = first[:-1]
    stops = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
    opens = first.copy()  # words that begin a sentence have a capital anyway
    opens[1:] |= stops[starts[1:]] > stops[ends[:-1]]
    lead, second = data[starts], data[np.minimum(starts + 1, max(len(data) - 1, 0))]
    capital = (lead >= 65) & (lead <= 90) | (lead == 0xC3) & (second <= 0x9E)
    after_number = np.zeros(len(starts), bool)
    after_number[1:] = number[:-1] & ~first[1:]
    words = np.where(number, NUMBER, np.where(after_number & np.isin(values, hash_words(UNITS)), UNIT, values))
    words = np.where(capital & ~opens & (words == values), NAME, words)
    more = np.zeros(len(words), bool)  # "3,500" and "New York" are one placeholder
    more[1:] = (words != values)[1:] & (words[1:] == words[:-1]) & ~first[1:]
    return values, bounds, words, more


def windows(k: int, marks: np.ndarray | None = None):
    """Template and plain windows of each text, those in the bitmap ``marks`` only if it is given.

    ``first`` and ``last`` say which plain windows of the text lie in the window.
    Plain windows have no values, and are left out where the template is the same.
    """

    def marked(found: np.ndarray) -> np.ndarray:
        place = found & np.uint64(FILTER_BITS - 1)
        return np.arange(len(found)) if marks is None else np.flatnonzero(marks[place >> np.uint64(3)] >> (place & np.uint64(7)) & 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in blocks(batch["text"]):
                plain, ends, words, more = templates(offsets, data)
                begin = np.append(np.flatnonzero(~more), len(plain))  # where template words begin among the plain ones
                bounds = np.searchsorted(begin, ends)
                values = np.append(np.where(words != plain, plain, 0)[~more], np.uint64(0))
                found, edges = shingles(words[~more], bounds, k)
                hit = marked(found)
                text = np.searchsorted(edges, hit, "right") - 1
                at = hit - edges[text]
                start, end = bounds[text] + at, bounds[text + 1]
                slots = start[:, None] + np.arange(k)
                slots = np.where(slots < end[:, None], values[np.minimum(slots, len(values) - 1)], 0)
                first = begin[start] - ends[text]
                last = np.maximum(begin[np.minimum(start + k, end)] - ends[text] - k, first)
                yield rows(batch["id"], row + text, at, found[hit], slots, first, last)

                found, edges = shingles(plain, ends, k)
                hit = marked(found)
                text = np.searchsorted(edges, hit, "right") - 1
                at = hit - edges[text]
                start = ends[text] + at
                typed = np.concatenate([[0], np.cumsum(words != plain)])
                other = typed[np.minimum(start + k, ends[text + 1])] > typed[start]
                hit, text, at = hit[other], text[other], at[other]
                yield rows(batch["id"], row + text, at, found[hit], np.zeros((len(hit), k), np.uint64), at, at)

    return cut


def rows(ids: pa.Array, row: np.ndarray, at: np.ndarray, found: np.ndarray, slots: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    """Windows as a batch with the columns of ``WINDOWS``."""
    edges = pa.array(np.arange(len(slots) + 1, dtype=np.int32) * np.int32(slots.shape[1]))
    return pa.record_batch(
        [
            ids.take(pa.array(row)),
            pa.array(at.astype(np.int32)),
            pa.array(found.view(np.int64)),
            pa.ListArray.from_arrays(edges, pa.array(slots.astype(np.uint64).view(np.int64).ravel())),
            pa.array(first.astype(np.int32)),
            pa.array(last.astype(np.int32)),
        ],
        ["id", "at", "window", "slots", "first", "last"],
    )


def merged(name: str) -> Column:
    """The arrays of a group as one."""
    return F.flatten(F.collect_list(name)).alias(name)


def but_most_frequent(meanings: str) -> Column:
    """What a value stands for, without the most frequent; everything if several are equally frequent."""
    most = F.array_max(F.col(meanings)["places"])
    tied = F.size(F.filter(meanings, lambda m: m["places"] == most)) > 1
    return F.filter(meanings, lambda m: tied | (m["places"] < most))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, k: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item it contains: ``doc_id``, ``item_id``, ``overlap``.

    ``overlap`` is the part of the item's windows of ``k`` words found in the
    document, ``share`` at least. A window counts if it is there word for word in
    any case, or if it lies in a window of ``k`` template words that is there and
    each value behind a placeholder stands for what it most often stands for in that
    alignment of item and document. Of equally frequent meanings, none counts.
    An item of fewer than ``k`` words matches only a text that is nothing else.
    Null or empty texts, and rows without an id, match nothing.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text")
    items = stored(items.mapInArrow(windows(k), WINDOWS), "benchmark-windows").withColumnsRenamed(
        {"id": "item_id", "at": "item_at", "slots": "item_slots"}
    )
    place = F.col("window").bitwiseAND(FILTER_BITS - 1)
    marked = items.select(place.alias("place")).groupBy((F.col("place") / 8).cast("int").alias("byte"))
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in marked.agg(F.bit_or(F.expr("shiftleft(1, cast(place % 8 as int))")).alias("bits")).toLocalIterator():
        marks[r.byte] = r.bits

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    hits = texts.mapInArrow(windows(k, marks), WINDOWS).drop("first", "last").withColumnRenamed("id", "doc_id").join(items, "window")
    aligned = ["doc_id", "item_id", "shift"]
    typed = F.exists("item_slots", lambda v: v != 0)  # windows without values need no alignment
    matched = (
        hits.withColumns({"shift": F.when(typed, F.col("at") - F.col("item_at")), "part": F.struct("first", "last")})
        .select(*aligned, "item_at", "part", F.posexplode(F.arrays_zip("item_slots", "slots")).alias("i", "slot"))
        .groupBy(*aligned, "slot.item_slots", "slot.slots")
        .agg(F.size(F.collect_set(F.col("item_at") + F.col("i"))).alias("places"), F.collect_set("part").alias("found"))
        .groupBy(*aligned, "item_slots")
        .agg(F.collect_list(F.struct("places", "found")).alias("meanings"), merged("found"))
        .withColumn("wrong", F.flatten(but_most_frequent("meanings")["found"]))
        .groupBy(*aligned)
        .agg(merged("found"), merged("wrong"))
        .withColumn("found", F.array_except("found", "wrong"))
        .groupBy("doc_id", "item_id")
        .agg(merged("found"))
        .withColumn("found", F.flatten(F.transform(F.array_distinct("found"), lambda x: F.sequence(x["first"], x["last"]))))
        .select("doc_id", "item_id", F.size(F.array_distinct("found")).alias("n"))
    )
    lengths = items.groupBy("item_id").agg((F.max("last") + 1).alias("windows"))
    overlap = F.col("n") / F.col("windows")
    return matched.join(lengths, "item_id").where(overlap >= share).select("doc_id", "item_id", overlap.alias("overlap"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
