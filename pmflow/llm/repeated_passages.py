"""Cut passages that occur earlier in the corpus, found with enhanced suffix arrays.

Every 100-byte string contains one 32-byte gram that its own content singles out
(the smallest hash), so equal strings share that anchor. Anchors with all the
text around them that such strings can reach are compared across the corpus:

* where the whole surroundings occurred before, they are a repeat as they are;
* anchors whose surroundings differ go, one copy of each, into a suffix array.
  Stack scans over its common-prefix lengths yield the interval tree; intervals
  that can't be extended to the left are the maximal repeats, each with all of
  its occurrences, and all but the earliest are cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmflow.llm.text import mix
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

LENGTH, GRAM = 100, 32
#: An anchor's surroundings: this many bytes before it, and LENGTH from its start on.
BEFORE = LENGTH - GRAM
AROUND = BEFORE + LENGTH
GAP = b"\xff" * LENGTH  # between texts; no UTF-8 text contains this byte
BLOCK_BYTES = 1 << 20
#: Surroundings that are sorted together; a gram with more of them takes them all.
SORTED = 20_000
ANCHORS = "gram long, around long, doc_id long, at int, copy boolean"


def slide(x: np.ndarray, width: int, f: Callable) -> np.ndarray:
    """``f`` (minimum or maximum) over every ``width`` successive values."""
    size = 1
    while size * 2 <= width:
        x = f(x[:-size], x[size:])
        size *= 2
    return f(x[: len(x) - (width - size)], x[width - size :]) if size < width else x


def find_anchors(texts: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """The anchors of some texts, in the columns of ``ANCHORS``.

    ``copy`` marks those whose gram and surroundings are in an earlier text of the
    list; as they need no further comparison, each gets a gram of its own.
    """
    data = GAP.join([b"", *texts, b""])
    size = np.array([len(t) for t in texts])
    starts = np.cumsum(size + LENGTH) - size
    word = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # the 8 bytes from each position on
    h = ((word * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    h = h[:-8] * np.uint32(0x85EBCA6B) + h[8:]
    h = h[:-16] * np.uint32(0xC2B2AE35) + h[16:]
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    h = (h ^ (h >> np.uint32(13))) | np.uint32(1)
    least = slide(h, BEFORE + 1, np.minimum)  # of the grams in the LENGTH bytes from here on
    end = 0
    for start, n in zip(starts.tolist(), size.tolist()):
        least[end:start] = 0  # such strings would cross texts
        end = start + n - LENGTH + 1
    least[end:] = 0
    chosen = slide(np.concatenate([np.zeros(BEFORE, np.uint32), least]), BEFORE + 1, np.maximum)
    at = np.flatnonzero(chosen == h[: len(chosen)])
    gram, around = np.zeros(len(at), np.uint64), np.zeros(len(at), np.uint64)
    for i in range(0, GRAM, 8):
        gram = mix(gram ^ word[at + i])
    for i in range(0, AROUND, 8):
        around = mix(around * np.uint64(3) ^ word[at - BEFORE + i])
    row = np.searchsorted(starts, at, "right") - 1
    doc, at = ids[row], at - starts[row]

    order = np.lexsort((at, doc, around, gram))
    gram, around, doc, at = gram[order], around[order], doc[order], at[order]
    new = np.ones(len(at), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (around[1:] != around[:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    copy = (doc != doc[first]) | (at != at[first])
    gram[copy] = mix(doc[copy].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at[copy].astype(np.uint64))
    return [gram.view(np.int64), around.view(np.int64), doc, at.astype(np.int32), copy]


def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = batch["doc_id"].to_numpy(zero_copy_only=False), batch["text"].to_pylist()
        row = 0
        while row < len(texts):
            end, size = row, 0
            while end < len(texts) and size < BLOCK_BYTES:
                size += len(texts[end])
                end += 1
            found = find_anchors(texts[row:end], ids[row:end])
            yield pa.record_batch([pa.array(x) for x in found], [x.split()[0] for x in ANCHORS.split(", ")])
            row = end


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The common-prefix interval tree of a sorted list, from the lengths that successive members share.

    Scans the lengths with a stack of open intervals, and yields each interval's
    common length, if ``least`` or more, with its first and last member.
    """
    stack: list[tuple[int, int]] = []
    for i, n in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][0] > n:
            length, first = stack.pop()
            yield length, first, i
        if n >= least and (not stack or stack[-1][0] < n):
            stack.append((n, first))


def shared(parts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How many bytes each row shares with the next from the start; ``size`` of them are text."""
    differ = parts[1:] != parts[:-1]
    return np.minimum(np.where(differ.any(1), differ.argmax(1), parts.shape[1]), np.minimum(size[1:], size[:-1]))


def maximal_repeats(
    texts: list[bytes], at: np.ndarray, gram: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Maximal repeats of LENGTH bytes or more around the anchors of some texts, with all their occurrences.

    ``at`` is where each text's anchor begins, and ``gram`` tells which anchors are
    equal. Yields the bytes shared before the anchor and from it on, and the texts.
    An interval of what precedes the anchors holds texts that can't all be extended
    to the left; those intervals of their suffixes that are long enough are repeats.
    """
    data = np.zeros((len(texts), AROUND), np.uint8)
    for i, (text, n) in enumerate(zip(texts, at.tolist())):
        data[i, BEFORE - n : BEFORE - n + len(text)] = np.frombuffer(text, np.uint8)
    left, right = np.ascontiguousarray(data[:, BEFORE - 1 :: -1]), np.ascontiguousarray(data[:, BEFORE:])
    after = np.array([len(t) for t in texts]) - at
    order = np.lexsort((left.view(f"S{BEFORE}").ravel(), gram))
    rank = np.argsort(np.argsort(right.view(f"S{LENGTH}").ravel(), kind="stable"))
    before = np.where(gram[order[1:]] == gram[order[:-1]], shared(left[order], at[order]), -1)
    following = shared(right[order], after[order]).tolist()
    for n, first, last in intervals(before.tolist(), 0):
        if last == first + 1:
            if n + following[first] >= LENGTH:
                yield n, following[first], order[first : last + 1]
            continue
        members = order[first : last + 1]
        members = members[np.argsort(rank[members])]
        for m, a, b in intervals(shared(right[members], after[members]).tolist(), LENGTH - n):
            yield n, m, members[a : b + 1]


def repeats_of_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to cut, from surroundings that come sorted by gram: all occurrences of a repeat but the earliest."""

    def cut(rows: pa.Table) -> pa.RecordBatch:
        doc, at, before, gram = (rows[c].to_numpy() for c in ("doc_id", "at", "before", "gram"))
        turn = np.empty(len(doc), np.int64)
        turn[np.lexsort((at, doc))] = np.arange(len(doc))
        # All repeats at an anchor overlap there, so their union is one span: the farthest reach on either side.
        start, stop = np.full(len(doc), -1), np.zeros(len(doc), int)
        for n, m, texts in maximal_repeats(rows["bytes"].to_pylist(), before, gram):
            texts = texts[texts != texts[turn[texts].argmin()]]
            start[texts] = np.maximum(start[texts], n)
            stop[texts] = np.maximum(stop[texts], m)
        later = np.flatnonzero(start >= 0)
        return pa.record_batch(
            [pa.array(x[later].astype(np.int64)) for x in (doc, at - start, at + stop)], ["doc_id", "start", "stop"]
        )

    held: pa.Table | None = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        gram = held["gram"].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero(gram[1:] != gram[:-1]) + 1])  # the last gram may go on
        done = 0
        while (end := edges[min(np.searchsorted(edges, done + SORTED), len(edges) - 1)]) > done:
            yield cut(held.slice(done, end - done))
            done = end
        held = held.slice(done)
    if held:
        yield cut(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``doc_id``, ``start``, ``stop``, in bytes) that together cover all later occurrences.

    Spans may overlap, and reach past the ends of their text.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    texts = texts.where(F.length("text") >= LENGTH)
    place = F.struct("doc_id", "at")
    gram, same = Window.partitionBy("gram"), Window.partitionBy("gram", "around")
    found = stored(
        texts.mapInArrow(anchors, ANCHORS)
        .withColumn("first", F.min(place).over(same))
        .withColumns({"mixed": F.min("around").over(gram) != F.max("around").over(gram), "n": F.count("*").over(gram)})
        .where("copy or n > 1")
        .select("gram", "doc_id", "at", (F.col("copy") | (place != F.col("first"))).alias("repeat"), "mixed"),
        "anchors",
    )
    whole = found.where("repeat").select(
        "doc_id", (F.col("at") - BEFORE).cast("long").alias("start"), (F.col("at") + LENGTH).cast("long").alias("stop")
    )
    wanted = found.where("mixed and not repeat").groupBy("doc_id").agg(F.collect_set(F.struct("gram", "at")).alias("anchors"))
    before = lambda a: F.least(a["at"], F.lit(BEFORE))
    pieces = F.transform(
        "anchors",
        lambda a: F.struct(
            a["gram"].alias("gram"),
            a["at"].alias("at"),
            before(a).alias("before"),
            F.substring("text", a["at"] - before(a) + 1, before(a) + LENGTH).alias("bytes"),
        ),
    )
    around = texts.join(wanted, "doc_id").select("doc_id", F.explode(pieces).alias("piece")).select("doc_id", "piece.*")
    partial = around.repartition("gram").sortWithinPartitions("gram").mapInArrow(repeats_of_grams, "doc_id long, start long, stop long")
    return whole.union(partial)


@F.arrow_udf(T.StructType().add("text", "binary").add("n_removed", "long").add("n_spans", "long"))
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The text without the bytes that the spans cover, how many those are, and in how many runs."""
    kept, removed, parts = [], [], []
    for text, cuts in zip(texts.to_pylist(), spans):
        size, out, end, runs = len(text or b""), [], 0, 0
        if cuts.is_valid:
            stop = -1
            pairs = np.stack([cuts.values.field(i).to_numpy() for i in range(2)], 1)
            for a, b in pairs[np.argsort(pairs[:, 0])].clip(0, size).tolist():
                if a > stop:
                    out.append(text[end:a])
                    runs += 1
                stop = end = max(stop, b)
        out.append((text or b"")[end:])
        kept.append(text and b"".join(out))
        removed.append(size - len(kept[-1] or b""))
        parts.append(runs)
    columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(parts, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_removed", "n_spans"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every byte cut from ``text`` that a 100-byte string covers which also starts earlier.

    Earlier means in a smaller doc_id, or before it in the same document. ``text``
    becomes binary, as cuts may split a character; ``n_bytes`` (before),
    ``n_removed`` and ``n_spans`` are added. A null text stays null. Rows that share
    a doc_id are one document; rows without one are left as they are.
    """
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    out = docs.drop("n_bytes", "n_removed", "n_spans", "_spans")
    columns = [F.col("_cut.text") if c == "text" else F.col(c) for c in out.columns]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    joined = out.join(spans, "doc_id", "left").withColumns(
        {"n_bytes": size, "_cut": cut_spans(F.col("text").cast("binary"), "_spans")}
    )
    return joined.select(*columns, "n_bytes", "_cut.n_removed", "_cut.n_spans")


def passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes, how many were cut in how many runs, and the SHA-256 of the rest."""
    docs = without_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    kept = F.sha2(F.coalesce("text", F.lit(b"")), 256).alias("kept_sha256")
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", kept)
