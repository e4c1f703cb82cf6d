"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds, in whole numbers, so that every run
gives the same result. The parts of all vectors live in blocks owned by a
codebook position, an entry and a salt, which splits entries that very many
parts share. In each round an owner sums up its members and finds those that
are now nearer to another entry. Only these move to a new owner; the rest stay
in the files where they are. A block is never rewritten: which of its members
have left since it was written follows from the codebooks since then.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

#: A component x is used as the whole number floor(SCALE * x); beyond LARGEST in size it counts as LARGEST.
SCALE, LARGEST = 4096, 4096.0
#: Vectors for each salt: an owner has at most about as many members, even if all vectors are alike.
OWNED = 1 << 16
#: Parts that now belong to ``entry``: how many, their sums, and themselves unless they were there before.
MOVES = "entry int, n long, sums array<long>, members binary"


def usable(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, by row, part and component. Zeros fill up the last part."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = np.floor(np.clip(x, -LARGEST, LARGEST) * SCALE).astype(np.int64)
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts))).reshape(len(x), parts, -1)


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each member's nearest entry, the first of equally near ones, and the squared distance."""
    apart = (entries * entries).sum(1) - 2 * (members @ entries.T)
    best = apart.argmin(1)
    return best, apart[np.arange(len(members)), best] + (members * members).sum(1)


def grouped(members: np.ndarray, entry: np.ndarray, owner: int | None = None) -> Iterator[dict]:
    """Members by the entry they belong to, in the fields of ``MOVES``. Those of the ``owner`` don't move."""
    for e in np.unique(entry).tolist():
        own = members[entry == e]
        moved = None if e == owner else own.astype(np.int32).tobytes()
        yield {"entry": e, "n": len(own), "sums": own.sum(0).tolist(), "members": moved}


def first_owners(codebooks: np.ndarray, salts: int):
    """A function that hands the parts of new vectors to their first owners."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = whole_numbers(batch["vector"], len(codebooks))
                salt = crc32(str(batch["id"][0]).encode()) % salts
                rows = [
                    {"position": p, "salt": salt, **move}
                    for p, entries in enumerate(codebooks)
                    for move in grouped(parts[:, p], nearest(parts[:, p], entries)[0])
                ]
                types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(rows[0], types))))

    return deal


def settle(history: Sequence[np.ndarray]):
    """A function from resident blocks to where their members belong under the last codebooks of ``history``.

    A block's members came with the codebooks number ``born``, and those that a
    later one has already sent elsewhere are passed over.
    """

    @F.arrow_udf(f"array<struct<{MOVES}>>")
    def moves(position: pa.Array, entry: pa.Array, born: pa.Array, members: pa.Array) -> pa.Array:
        out = []
        for p, e, b, data in zip(*(c.to_pylist() for c in (position, entry, born, members))):
            own = np.frombuffer(data, np.int32).reshape(-1, history[0].shape[2]).astype(np.int64)
            for codebooks in history[b + 1 : -1]:
                own = own[nearest(own, codebooks[p])[0] == e]
            out.append(list(grouped(own, nearest(own, history[-1][p])[0], e)))
        kind = pa.struct({"entry": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64()), "members": pa.binary()})
        return pa.array(out, pa.list_(kind))

    return moves("position", "entry", "born", "members")


def moved_entries(codebooks: np.ndarray, moves: DataFrame) -> np.ndarray:
    """Codebooks with every entry at the mean of its members, rounded down; entries without members stay."""
    sums = [F.sum(F.col("sums")[i]).alias(f"sum{i}") for i in range(codebooks.shape[2])]
    out = codebooks.copy()
    for row in moves.groupBy("position", "entry").agg(F.sum("n").alias("n"), *sums).collect():  # one row for each entry
        out[row.position, row.entry] = [total // row.n for total in row[3:]]
    return out


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for the ``parts`` consecutive parts of ``vector``, by part, entry and component.

    They start as the parts of the vectors with the smallest ``id``. All vectors
    must be usable and of one length. Fewer vectors than ``entries`` give as many
    entries as there are vectors.
    """
    start = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(start):
        return np.zeros((parts, 0, 0), np.int64)
    history = [np.ascontiguousarray(whole_numbers(start, parts).transpose(1, 0, 2))]
    salts = 1 + vectors.count() // OWNED
    moves = stored(vectors.mapInArrow(first_owners(history[0], salts), f"position int, salt int, {MOVES}"), "first-owners")
    blocks: list[DataFrame] = []
    for born in range(rounds):
        history.append(moved_entries(history[-1], moves))
        if born < rounds - 1:
            moved = moves.where("members is not null").groupBy("position", "entry", "salt")
            blocks.append(stored(moved.agg(F.listagg("members").alias("members")).withColumn("born", F.lit(born)), "members"))
            residents = reduce(DataFrame.union, blocks)
            moves = stored(residents.select("position", "salt", F.inline(settle(history))), "moves")
    return history[-1]


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, two hex digits for each part's nearest entry, and ``error``, the squared distances summed up."""

    @F.arrow_udf("struct<code string, error long>")
    def encoded(vector: pa.Array) -> pa.Array:
        parts = whole_numbers(vector, len(codebooks))
        found = [nearest(parts[:, p], entries) for p, entries in enumerate(codebooks)]
        codes = np.stack([best for best, _ in found], 1).astype(np.uint8)
        error = pa.array(sum(apart for _, apart in found))
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), error], ["code", "error"])

    return vectors.withColumn("_coded", encoded("vector")).select(*vectors.columns, "_coded.code", "_coded.error")


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``id``, ``vector`` and any other columns), and the codebooks they refer to.

    Rows go whose vector is null or empty, holds a null or a number that isn't
    finite, or has another length than the vector with the smallest id. A length
    that ``parts`` doesn't divide is filled up with zeros. At most 256 entries fit
    a code. Repeated rows and ids count each time.
    """
    vectors = vectors.drop("code", "error").where(usable("vector"))
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").select(F.size("vector")).first()
    vectors = vectors.where(F.size("vector") == (first[0] if first else 0))
    codebooks = learn_codebooks(vectors, parts, entries, rounds)
    return encode_vectors(vectors, codebooks), codebooks


def with_group_sum(rows: DataFrame, key: str, value: str, name: str, slots: int = 64) -> DataFrame:
    """Add the sum of ``value`` over the rows with the same ``key``, nulls together.

    A group is summed up and joined in parts, so that no task reads a whole large group.
    """
    rows = rows.withColumn("_slot", F.pmod(F.xxhash64(*rows.columns), F.lit(slots)))
    sums = rows.groupBy(F.struct(key).alias("_key"), "_slot").agg(F.sum(value).alias("_part"))
    totals = sums.groupBy("_key").agg(F.sum("_part").alias(name))
    return rows.withColumn("_key", F.struct(key)).join(sums.drop("_part").join(totals, "_key"), ["_key", "_slot"]).drop("_key", "_slot")


def document_vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, the error of its label, and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    coded, codebooks = compress_vectors(vectors)
    coded = with_group_sum(stored(coded.drop("vector"), "vector-codes"), "label", "error", "label_error")
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
