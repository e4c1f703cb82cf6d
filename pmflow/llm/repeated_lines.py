"""Lines that repeat across documents stay only in the first document that has them.

The hashes of lines are ranged over the tasks and sorted by hash, document and
position, so each task streams past first occurrences and marks the rest. A
line found in very many documents may span tasks; the tasks' edges settle it.
What comes back is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmflow.llm.text import WHITE
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

#: Texts that are rewritten at a time.
ROWS = 256
KEYS = "high long, low long, doc_id long, line int"
MARKS = f"{KEYS}, first long, edge boolean, head boolean"


def line_keys(min_chars: int):
    """128-bit hashes of the lines that count, with their document and position."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, at = [], []
            for row, text in enumerate(batch["text"].to_pylist()):
                for i, line in enumerate((text or b"").split(b"\n")):
                    key = line.strip(WHITE).lower()  # of bytes: only A-Z change
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars):
                        found.append(blake2b(key, digest_size=16).digest())
                        at.append((row, i))
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            rows, lines = np.array(at, np.int32).reshape(-1, 2).T
            yield pa.record_batch(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch["doc_id"].take(pa.array(rows)), pa.array(lines)],
                ["high", "low", "doc_id", "line"],
            )

    return keys


def mark_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted keys: pass on those after the first document, and what the neighbouring tasks may change.

    ``edge`` marks rows of the task's first key, which may have begun in an
    earlier task. ``head`` rows give the first document of the first and last key.
    """
    names = [x.split()[0] for x in MARKS.split(", ")]
    last: tuple[int, int, int] | None = None  # the key of the row before, and its first document
    edge = True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, line = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        new[0] = last is None or (high[0], low[0]) != last[:2]
        run = np.cumsum(new)
        firsts = np.concatenate([[last[2] if last else 0], doc[new]])
        first = firsts[run]
        on_edge = (run <= (1 if last is None else 0)) & edge
        head = np.zeros(len(high), bool)
        head[0] = last is None
        keep = (doc != first) | on_edge
        edge = edge and bool(on_edge[-1])
        last = (high[-1], low[-1], first[-1])
        yield pa.record_batch([pa.array(x[keep]) for x in (high, low, doc, line, first, on_edge, head)], names)
    if last is not None:
        yield pa.record_batch([pa.array([x]) for x in (*last[:2], last[2], np.int32(-1), last[2], False, True)], names)


@F.arrow_udf(T.BinaryType())
def keep_bitmap(dropped: pa.Array) -> pa.Array:
    """Dropped line numbers as a compressed bitmap of kept lines; lines past its end are kept."""
    out = []
    for lines in dropped.to_pylist():
        keep = np.ones(max(lines) // 8 * 8 + 8, bool)  # whole bytes
        keep[lines] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(T.BinaryType())
def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """The text without the lines that its bitmap drops; null where one of them is null."""
    out = [pa.array([], pa.binary())]
    for first in range(0, len(texts), ROWS):  # a few texts at a time, so that only those are held twice
        part = []
        for text, bitmap in zip(texts.slice(first, ROWS).to_pylist(), bitmaps.slice(first, ROWS).to_pylist()):
            if bitmap is None or text is None:
                part.append(None)
                continue
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
            part.append(b"\n".join(x for i, x in enumerate(text.split(b"\n")) if i >= len(keep) or keep[i]))
        out.append(pa.array(part, pa.binary()))
    return pa.concat_arrays(out)


def line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Documents that lose lines: ``doc_id``, ``n_dropped`` and ``bitmap``, the compressed bitmap of kept lines.

    Lines are compared without the ASCII white space at their ends and with A-Z
    as a-z. A line of ``min_chars`` characters or more that is in several
    documents stays, as often as it is there, in the smallest doc_id alone.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    keys = stored(texts.mapInArrow(line_keys(min_chars), KEYS), "line-keys")
    order = ["high", "low", "doc_id", "line"]
    marks = stored(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(mark_repeats, MARKS), "line-marks")
    heads = marks.where("head").groupBy("high", "low").agg(F.min("first").alias("start"))  # two rows a task at most
    settled = marks.where("edge").join(F.broadcast(heads), ["high", "low"]).where("doc_id > start")
    drops = marks.where("not edge and line >= 0 and doc_id > first").select("doc_id", "line").union(settled.select("doc_id", "line"))
    return (
        drops.groupBy("doc_id")
        .agg(F.collect_set("line").alias("lines"))
        .select("doc_id", F.size("lines").cast("long").alias("n_dropped"), keep_bitmap("lines").alias("bitmap"))
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with their repeated lines cut from ``text``, and ``n_lines`` (before) and ``n_dropped`` added.

    A null text stays null and counts as one empty line. Rows that share a
    doc_id are one document. A row without a doc_id keeps all its lines.
    """
    bitmaps = line_bitmaps(docs, min_chars)
    text = F.coalesce("text", F.lit(""))
    out = docs.drop("n_lines", "n_dropped", "bitmap").join(bitmaps, "doc_id", "left")
    cut = F.col("bitmap").isNotNull()  # only such texts are sent to Python
    rewritten = kept_lines(F.when(cut, F.col("text").cast("binary")), "bitmap").cast("string")
    return out.withColumns(
        {
            "n_lines": (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
            "n_dropped": F.coalesce("n_dropped", F.lit(0)),
            "text": F.when(cut, rewritten).otherwise(F.col("text")),
        }
    ).drop("bitmap")


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's lines, how many were dropped, and the SHA-256 of what is left."""
    docs = without_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
