"""A text quality classifier that needs no labels.

Simple heuristics vote good, bad or nothing on each text. They overlap and err,
so expectation-maximisation estimates how reliable each of them is from how
they agree, and gives every combination of votes a probability of being good.
These soft labels train a linear scorer on hashed features of the text, which
also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.llm.text import SOLID, blocks, hashes, runs
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

SILENT, GOOD, BAD = 0, 1, 2
LABELLERS = 8
#: Stands for the votes on a text without words; 0 means that all heuristics are silent.
WORDLESS = -1
PLACES = 1 << 12
#: Letters look alike, as do digits; other characters stand for themselves.
SHAPES = np.array([97 if b > 127 or chr(b).isalpha() else 48 if chr(b).isdigit() else b for b in range(256)], np.uint32)
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*+<=>@[]^_`{|}~\\"))
CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
SHOUTS = np.isin(np.arange(256), list(b"!"))
STOPS = np.isin(np.arange(256), list(b".!?"))
ROWS = "doc_id long, votes int, bits binary"


def vote(value: np.ndarray, good: tuple[float, float], bad: tuple[float, float]) -> np.ndarray:
    """Good or bad where the value lies in that range, both ends included, else silent."""
    return np.select([(value >= good[0]) & (value <= good[1]), (value >= bad[0]) & (value <= bad[1])], [GOOD, BAD], SILENT)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's votes, as a number with one base-3 digit for each labeller, and its hashed features."""
    for batch in batches:
        votes, bits = [], []
        for _, offsets, data in blocks(batch["text"], rows=2048):
            starts, ends, bounds = runs(SOLID[data], offsets)
            words, n = hashes(data, starts, ends), np.diff(bounds)
            count = np.maximum(n, 1)
            distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(bounds, bounds[1:])]) / count
            repeats = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
            echo = (repeats[bounds[1:]] - repeats[np.minimum(bounds[:-1] + 1, bounds[1:])]) / count
            sums = [np.concatenate([[0], np.cumsum(kind[data])]) for kind in (SYMBOLS, STOPS, CAPITALS, SHOUTS)]
            symbols, stops, capitals, shouts = (np.diff(x[offsets]) / count for x in sums)
            marked = np.diff(np.concatenate([[0], np.cumsum(sums[0][ends] > sums[0][starts])])[bounds]) / count
            length = np.diff(offsets) / count
            long = n >= 30
            each = [
                np.where(long, vote(distinct * np.log(count + 1), (1.8, 99), (0, 1.2)), SILENT),
                vote(echo, (0, 0.05), (0.1, 1)),
                vote(symbols, (0, 0.05), (0.2, 1e9)),
                np.where(long, vote(stops, (0.01, 0.4), (0, 0.004)), SILENT),
                vote(length, (3, 15), (25, 1e9)),
                vote(marked, (0, 0.05), (0.15, 1)),
                vote(capitals, (0, 0.5), (1.5, 1e9)),
                vote(shouts, (0, 0.05), (0.15, 1e9)),
            ]
            votes.append(np.where(n > 0, sum(v * 3**i for i, v in enumerate(each)), WORDLESS))
            seen = np.zeros((len(n) + 1, PLACES), np.uint8)
            if len(data) > 2:
                shape = SHAPES[data]
                gram = (shape[:-2] * np.uint32(65536) + shape[1:-1] * np.uint32(256) + shape[2:]) * np.uint32(0x9E3779B1)
                row = np.repeat(np.arange(len(n)), np.diff(offsets))
                seen[np.where(row[2:] == row[:-2], row[:-2], len(n)), gram >> np.uint32(20)] = 1
            for i, x in enumerate((distinct * 10, echo * 10, np.log2(symbols * 64 + 1), stops * 20, length / 2, np.log2(n + 1))):
                seen[np.arange(len(n)), (i * 509 + np.minimum(x, 30).astype(int) * 31 + 7) % PLACES] = 1
            bits += [x.tobytes() for x in np.packbits(seen[:-1], axis=1)]
        votes = np.concatenate(votes or [np.zeros(0)]).astype(np.int32)
        yield pa.record_batch([batch["doc_id"], pa.array(votes), pa.array(bits, pa.binary())], ["doc_id", "votes", "bits"])


def posteriors(counts: Mapping[int, int], steps: int = 100) -> dict[int, float]:
    """The probability of being good for each combination of votes, by expectation-maximisation.

    At first any bad vote makes a text bad; then each labeller gets its own error
    rates on good and on bad texts. Silence says nothing.
    """
    keys = sorted(counts)
    digits = np.array([[k // 3**i % 3 for i in range(LABELLERS)] for k in keys]).reshape(-1, LABELLERS)
    n = np.array([counts[k] for k in keys], float)
    good = 0.05 + 0.9 * ((digits == BAD).sum(1) == 0)
    said = np.stack([digits == v for v in (GOOD, BAD)], 2).astype(float)
    for _ in range(steps):
        chance = []
        for p in (good, 1 - good):
            told = np.einsum("k,klv->lv", n * p, said) + 0.5
            chance.append(np.log((n * p).sum() + 1) + (said * np.log(told / told.sum(1, keepdims=True))).sum((1, 2)))
        good = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
    return dict(zip(keys, good.tolist()))


def fit_scorer(bits: list[bytes], wanted: np.ndarray, steps: int = 300, decay: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression on the features, the constant last. Without rows, all are zero."""
    if not bits:
        return np.zeros(PLACES + 1, np.float32)
    x = np.ones((len(bits), PLACES + 1), np.float32)
    x[:, :-1] = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8).reshape(len(bits), -1), axis=1)
    weights, speed = np.zeros(PLACES + 1, np.float32), np.zeros(PLACES + 1, np.float32)
    rate = 4 / max(float((x * x).sum(1).mean()), 1)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - wanted
        speed = 0.9 * speed - rate * (x.T @ error / len(x) + decay * weights)
        weights = weights + speed
    return weights


def classify_quality(docs: DataFrame, sample: int = 4000, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, good texts near 1) and ``kept`` (``threshold`` or more) for each document.

    Votes are counted over all documents; the scorer learns from ``sample`` of
    them, the same ones on every run, and also judges texts on which all heuristics
    are silent. A null text or one without words scores 0. If the heuristics are
    silent on all texts, nothing is learned and those with words score 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = stored(texts.mapInArrow(describe, ROWS), "described")
    told = described.where("votes > 0")
    counts = {r.votes: r["count"] for r in told.groupBy("votes").count().collect()}  # 3**8 rows at most
    good = posteriors(counts)
    # About twice the sample is left to choose from, so that no task sends a sample of its own.
    share = min(1.0, 2 * sample / max(sum(counts.values()), 1))
    dice = F.xxhash64("doc_id")
    rows = told.where(F.pmod(dice, F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy(dice, "doc_id").limit(sample).collect()
    weights = fit_scorer([bytes(r.bits) for r in rows], np.array([good[r.votes] for r in rows], np.float32))

    @F.arrow_udf("double")
    def score(bits: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for i in range(0, len(bits), 1024):
            part = bits.slice(i, 1024).to_pylist()
            x = np.unpackbits(np.frombuffer(b"".join(part), np.uint8).reshape(len(part), -1), axis=1)
            out.append(1 / (1 + np.exp(-np.clip(x.astype(np.float32) @ weights[:-1] + weights[-1], -30, 30).astype(float))))
        return pa.array(np.concatenate(out))

    scored = described.withColumn("score", F.when(F.col("votes") != WORDLESS, score("bits")).otherwise(0.0))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document."""
    return classify_quality(read_table(spark, root, "documents"))
