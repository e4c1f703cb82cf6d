"""Near copies of documents: MinHash signatures, banding, and a check on whole shingle sets.

Documents with equal shingle sets are one class and take part once. The
smallest values of many universal hash functions over a set form its signature.
Classes that agree in a band of the signature are candidates, but never all
pairs of them: each is paired with a few leaders of its band. Pairs with
similar signatures are compared on their whole sets, and the links become
connected components. Components that still share a band are then searched for
links that are left, so that none is lost in a large group. There, sets are
compared only where they share a shingle that is rare enough in both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pmflow.llm.components import connected_components
from pmflow.llm.exact_copies import with_first_of_group
from pmflow.llm.text import SOLID, blocks, hashes, mix, runs, shingles
from pmflow.plans.common import settings, stored
from pmflow.sources.tables import read_table

#: Bands and values in each. Two sets of similarity 0.8 agree in no band once in 20 million pairs.
BANDS, WIDTH = 32, 4
FUNCTIONS = mix(np.arange(1, 2 * BANDS * WIDTH + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1)
SIGNATURES = "doc_id long, n_shingles long, high long, low long, minima binary"
#: Signatures may agree this much less often than sets of similarity 0.8 (five deviations).
SLACK = 5 * (0.8 * 0.2 / (BANDS * WIDTH)) ** 0.5
#: One bit of each value makes a sketch. At a similarity of 0.8 a tenth of the bits differ; more than these, once in a billion pairs.
MOST_BITS = 36

#: Texts and sets go to Python in batches of about this size. By rows alone, ten thousand pairs of sets would be in memory several times over.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``k`` words, sorted."""
    for _, offsets, data in blocks(texts):
        starts, ends, bounds = runs(SOLID[data], offsets)
        found, edges = shingles(hashes(data, starts, ends), bounds, k)
        for i in range(len(offsets) - 1):
            yield np.unique(found[edges[i] : edges[i + 1]])


def signatures(k: int):
    """Per document the size of its set, 128 bits that stand for the set, and its smallest hash values."""
    factor, shift = FUNCTIONS[0] | np.uint32(1), FUNCTIONS[1]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, high, low, minima = [], [], [], []
            for row in shingle_sets(batch["text"], k):
                x = (row >> np.uint64(32)).astype(np.uint32)
                size.append(len(row))
                high.append(mix(row).sum(dtype=np.uint64))
                low.append(mix(row ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                least = np.full(len(factor), 0xFFFFFFFF, np.uint32)
                for i in range(0, len(x), 2048):  # a piece at a time, so that it stays in the cache
                    np.minimum(least, (factor[:, None] * x[i : i + 2048] + shift[:, None]).min(1), out=least)
                minima.append(least.tobytes())
            whole = [pa.array(np.array(v, np.uint64).view(np.int64)) for v in (size, high, low)]
            yield pa.record_batch([batch["doc_id"], *whole, pa.array(minima, pa.binary())], [x.split()[0] for x in SIGNATURES.split(", ")])

    return sign


@F.arrow_udf(T.DoubleType())
def agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """The share of equal values in two signatures."""
    x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint32).reshape(len(c), -1) for c in (a, b))
    return pa.array((x == y).mean(1) if len(x) else np.zeros(0))


@F.arrow_udf(T.StructType().add("x", "long").add("y", "long"))
def sketch(minima: pa.Array) -> pa.Array:
    """One hashed bit of each value of a signature, in two numbers."""
    values = np.frombuffer(b"".join(minima.to_pylist()), np.uint32).reshape(len(minima), BANDS * WIDTH)
    bits = np.packbits((mix(values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.uint8) & 1, axis=1)
    x, y = bits.view(np.int64).T
    return pa.StructArray.from_arrays([pa.array(x), pa.array(y)], ["x", "y"])


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array, percent: pa.Array) -> pa.Array:
    """Whether two sorted sets share ``percent`` of all their members or more."""
    out = []
    for x, y, p in zip(a.to_pylist(), b.to_pylist(), percent.to_pylist()):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= p * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def band_pairs(bands: DataFrame, rounds: int = 3) -> DataFrame:
    """Pairs (``a`` > ``b``) of a band's members with its leaders: the smallest id, and random ones.

    Bands with the same members have the same leaders, so that a pair which shares
    many bands is compared once. The number of pairs grows with the members, not
    with their pairs.
    """
    dice = [F.min_by("id", F.xxhash64("id", F.lit(i))).alias(f"leader{i}") for i in range(1, rounds)]
    leaders = bands.groupBy("band").agg(F.min("id").alias("leader0"), F.max("id").alias("most"), *dice).where("leader0 < most")
    pairs = bands.join(leaders, "band").select(
        "id", F.explode(F.array_distinct(F.array(*[f"leader{i}" for i in range(rounds)]))).alias("leader")
    )
    return pairs.where("id <> leader").select(F.greatest("id", "leader").alias("a"), F.least("id", "leader").alias("b")).distinct()


def unconnected(bands: DataFrame, components: DataFrame) -> DataFrame:
    """Ids with their component, where a band holds more than one component."""
    bands = bands.join(components, bands.id == components.node, "left")
    bands = bands.select("band", "id", F.coalesce("component", "id").alias("component"))
    mixed = bands.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return bands.join(mixed, "band", "left_semi").select("id", "component").distinct()


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, with their ``place`` in its order from rare to common.

    Sets that share ``percent`` of their members have the first shingle they share among these.
    """
    counts = sets.groupBy("shingle").agg(F.count("*").alias("n"))
    place = F.dense_rank().over(Window.partitionBy("id").orderBy("n", "shingle")) - 1
    ranked = sets.join(counts, "shingle").withColumn("place", place)
    return ranked.where((F.col("n") > 1) & (100 * (F.col("size") - F.col("place")) >= percent * F.col("size"))).drop("n")


def pairs_across(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a rare shingle, early enough in both sets for a link.

    All that two sets share comes at or after the first shingle they share, which
    bounds their similarity. Their sketches must be alike as well. Members of a
    shingle's largest component aren't paired with each other.
    """
    most = (
        rare.groupBy("shingle", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("shingle")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"))
        .where("components > 1")
    )
    rare = rare.join(most.drop("components"), "shingle")
    rest = rare.where("component <> largest").drop("largest")
    rest = rest.withColumnsRenamed({c: f"{c}_b" for c in rest.columns if c != "shingle"})
    shared = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    differ = sum(F.bit_count(F.col(f"sketch.{c}").bitwiseXOR(F.col(f"sketch_b.{c}"))) for c in ("x", "y"))
    pairs = rare.join(rest, "shingle").where(
        F.expr("component <> component_b and (component = largest or id < id_b)")
        & ((100 + percent) * shared >= percent * (F.col("size") + F.col("size_b")))
        & (differ <= MOST_BITS)
    )
    return pairs.select(F.greatest("id", "id_b").alias("a"), F.least("id", "id_b").alias("b")).distinct()


def unconnected_pairs(bands: DataFrame, components: DataFrame, firsts: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Pairs that may be links between components which share a band."""
    apart = stored(unconnected(bands, components), "unconnected")
    sets = texts.join(apart.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    sets = stored(sets.mapInArrow(listed_sets(k), "id long, size long, shingle long"), "shingles")
    marks = firsts.join(apart, "id").select("id", "component", sketch("minima").alias("sketch"))
    return pairs_across(stored(rare_shingles(sets, percent).join(marks, "id"), "rare-shingles"), percent)


def confirmed(pairs: DataFrame, firsts: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Those pairs whose signatures are similar enough and whose whole sets are."""
    for end in ("a", "b"):
        pairs = pairs.join(firsts.withColumnsRenamed({"id": end, "minima": f"minima_{end}"}), end)
    close = stored(pairs.where(agreement("minima_a", "minima_b") >= percent / 100 - SLACK).select("a", "b"), "close-pairs")
    needed = stored(close.select(F.col("a").alias("doc_id")).union(close.select("b")).distinct(), "compared")
    sets = stored(texts.join(needed, "doc_id", "left_semi").mapInArrow(packed_sets(k), "id long, members binary"), "shingle-sets")
    for end in ("a", "b"):
        close = close.join(sets.dropDuplicates(["id"]).withColumnsRenamed({"id": end, "members": f"set_{end}"}), end)
    return close.where(similar("set_a", "set_b", F.lit(percent))).select("a", "b")


def near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id reachable over links, itself included) and ``kept`` (it is that
    document). Words are split at ASCII white space, A-Z count as a-z, and a text
    of fewer than ``k`` words is one shingle. A text without words has none and is
    linked with nothing. Rows that share a doc_id are one node. Rows without a
    doc_id stay on their own, with a null component, and are kept.
    """
    with settings(docs.sparkSession, SMALL_BATCHES):
        texts = docs.select(F.col("doc_id").cast("long"), "text")
        signed = stored(texts.mapInArrow(signatures(k), SIGNATURES), "signatures")
        key = ["n_shingles", "high", "low"]
        filled = signed.where("n_shingles > 0 and doc_id is not null")
        classes = stored(with_first_of_group(filled.drop("minima"), key), "classes").withColumnRenamed("keep_id", "id")
        firsts = filled.join(classes.where("doc_id = id").select("id"), F.col("doc_id") == F.col("id"), "left_semi")
        # All later steps read these rows; joining and sorting the signatures anew in each would take much memory.
        firsts = stored(firsts.dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("id"), "minima"), "firsts")

        band = F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("minima", i * 4 * WIDTH + 1, F.lit(4 * WIDTH)))
        )
        bands = stored(firsts.select("id", F.explode(band).alias("band")), "bands")
        links = stored(confirmed(band_pairs(bands), firsts, texts, k, percent), "links")
        found = connected_components(links)
        more = confirmed(unconnected_pairs(bands, found, firsts, texts, k, percent), firsts, texts, k, percent)
        # Each component stands for its links from here on, so that only the new ones need steps.
        groups = connected_components(found.toDF("a", "b").union(more)).withColumnRenamed("node", "id")

    found = classes.join(groups, "id", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    alone = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_sets(k: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.array([x.tobytes() for x in shingle_sets(batch["text"], k)], pa.binary())
            yield pa.record_batch([batch["doc_id"], members], ["id", "members"])

    return pack


def listed_sets(k: int):
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"], k)):
                yield pa.record_batch([pa.array(np.full(len(x), v)) for v in (i, len(x))] + [pa.array(x.view(np.int64))], ["id", "size", "shingle"])

    return unpack


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies, on shingles of two words."""
    return near_copies(read_table(spark, root, "documents"), k=2)
