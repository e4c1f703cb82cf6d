"""Language identification with string kernels.

Two texts are alike by the byte sequences of length one to three that both
contain, whole texts included: a blended-spectrum presence kernel. A small set
of landmark texts spans the kernel space (Nyström), and one ridge regression
per language is fitted there. Scoring a batch of texts is then one matrix
product of their presence matrix with a fixed weight matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pmflow.llm.text import blocks
from pmflow.sources.tables import read_table

UNDETERMINED = "und"
#: Presence vectors have this many places; sequences are hashed into them.
PLACES = 1 << 15
ROWS = 128
#: Letters in lower case (all bytes of non-ASCII letters count); anything else is a space.
LETTERS = np.array([ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint32)


def presence(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row per text with a 1 for each byte sequence of length one to three in it."""
    n = len(offsets) - 1
    seen = np.zeros((n + 1, PLACES), np.uint8)  # the last row takes sequences that cross texts
    flat = seen.reshape(-1)
    code = LETTERS[data]
    row = np.repeat(np.arange(n) * PLACES, np.diff(offsets))
    gram = np.zeros(len(code), np.uint32)
    for k in range(3):
        if k >= len(code):
            break
        gram = gram[: len(code) - k] * np.uint32(256) + code[k:]
        place = ((gram + np.uint32(k << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(17)
        inside = row[: len(place)] == row[k:]
        flat[np.where(inside, row[: len(place)], n * PLACES) + place] = 1
    return seen[:n]


def presence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed presence vector of each text, 4 KB however long the text is."""
    for batch in batches:
        bits = [np.packbits(x).tobytes() for _, o, d in blocks(batch["text"], ROWS) for x in presence(o, d)]
        yield pa.record_batch([batch["lang"], pa.array(bits, pa.binary())], ["lang", "bits"])


def fit(rows: list[tuple[str, bytes]], landmarks: int, ridge: float) -> tuple[list[str], np.ndarray]:
    """The languages, and a weight for each place and language."""
    langs = sorted({lang for lang, _ in rows})
    if not rows:
        return langs, np.zeros((PLACES, 0), np.float32)

    def unit(bits: list[bytes]) -> np.ndarray:
        x = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1).astype(np.float32)
        return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))

    step = max(1, len(rows) // landmarks)  # rows come by language, so landmarks are spread over all
    marks = unit([bits for _, bits in rows[::step]])
    value, vector = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = value > 1e-6 * value[-1]
    root = vector[:, good] / np.sqrt(value[good])  # the landmarks' kernel to the power of -1/2
    space = np.concatenate([unit([b for _, b in rows[i : i + ROWS]]) @ marks.T for i in range(0, len(rows), ROWS)]) @ root
    wanted = np.array([[lang == x for x in langs] for lang, _ in rows], np.float64)
    balance = 1 / np.sqrt(wanted.sum(0))[wanted.argmax(1)][:, None]  # each language counts alike
    a, b = space * balance, wanted * balance
    weights = np.linalg.solve(a.T @ a + ridge * np.eye(a.shape[1]), a.T @ b)
    return langs, (marks.T @ (root @ weights)).astype(np.float32)


def predict_language(
    docs: DataFrame, labelled: DataFrame, per_language: int = 200, landmarks: int = 160, ridge: float = 1e-3
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, read from ``text`` alone.

    Learns from ``labelled`` (``doc_id``, ``text``, ``lang``), of each language at
    most ``per_language`` texts that hold a letter, the same ones on every run.
    A null text or one without a letter is ``und`` with score 0, as is every text
    if nothing could be learned.
    """
    spark = docs.sparkSession
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = (
        labelled.where("lang is not null and doc_id is not null")
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(pick))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )  # per_language rows a language, so small enough to send to every task
    sample = (
        labelled.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").where(F.col("text").rlike(r"\p{L}")).select("lang", "text")
    )
    rows = sorted((r.lang, bytes(r.bits)) for r in sample.mapInArrow(presence_rows, "lang string, bits binary").collect())
    langs, weights = fit(rows, landmarks, ridge)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predicted(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        known = has_letter.to_numpy(zero_copy_only=False).astype(bool) & bool(langs)
        best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        for first, offsets, data in blocks(texts, ROWS) if langs else ():
            seen = presence(offsets, data).astype(np.float32)
            found = seen @ weights / np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
            best[first : first + len(found)], score[first : first + len(found)] = found.argmax(1), found.max(1)
        names = np.array([*langs, UNDETERMINED], object)[np.where(known, best, len(langs))]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.where(known, score.clip(0, 1), 0.0))], ["lang_pred", "score"]
        )

    out = docs.drop("lang_pred", "score")
    guess = predicted("text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return out.withColumn("_guess", guess).select(*out.columns, "_guess.lang_pred", "_guess.score")


def held_out() -> Column:
    """One in five documents, by the checksum of its id; documents without an id too."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, root, "documents")
    guess = predict_language(docs.select("doc_id", "text"), docs.where(~held_out()))
    return guess.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
