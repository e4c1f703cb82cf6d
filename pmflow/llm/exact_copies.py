"""Exact copies of documents, found by comparing recipes of content-defined chunks.

A document's text, with runs of white space made one space, is cut where the
text itself says so (after a sentence end, or at a size limit), so equal texts
are cut alike. Chunks become 64-bit identifiers; the chunk texts are compared
once to prove that no identifier stands for two texts. After that a document is
its recipe, the ordered list of identifiers, and only recipes move between
tasks: eight bytes for two kilobytes of text or more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

#: A chunk: 2,048 characters, then up to the next sentence end, 8,192 in all at most.
CHUNK = r"(?s).{2048}(?:.{0,6142}?[.!?] |.{0,6144})|.+"
#: One group of copies is summed up in this many parts, so that no task reads a whole group.
SLOTS = 64


def exact_copies(
    docs: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Group equal texts and name the document that stays.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest doc_id
    of the group), ``group_size`` (rows in it), ``kept`` and ``text_sha256``, the
    SHA-256 of the text compared. A null text counts as empty, and empty texts
    are copies of each other. Rows that share a doc_id and a text are kept or
    dropped together; a row without a doc_id is kept only if no copy has one.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", single_spaced(F.coalesce("text", F.lit(""))).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    ambiguous = ambiguous_identifiers(texts.select(F.explode(chunks).alias("chunk")), identifier)
    recipe = [F.transform("chunks", lambda c: identifier(c)).alias("recipe")]
    if ambiguous:  # such chunks are compared by their text as well
        recipe.append(F.filter("chunks", lambda c: identifier(c).isin(ambiguous)).alias("spelled"))
    recipes = stored(
        texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"), chunks.alias("chunks")).select(
            "doc_id", "text_sha256", *recipe
        ),
        "recipes",
    )
    return with_first_of_group(recipes, [c for c in recipes.columns if c in ("recipe", "spelled")]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def with_first_of_group(rows: DataFrame, key: list[str]) -> DataFrame:
    """Add ``keep_id``, the smallest doc_id of the rows with the same key (none of it null), and ``group_size``.

    A group is summed up and joined in parts, so that no task reads a whole large group.
    """
    rows = rows.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)))
    parts = rows.groupBy(*key, "slot").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    groups = parts.groupBy(*key).agg(F.min("first").alias("keep_id"), F.sum("n").alias("group_size"))
    return rows.join(parts.join(groups, key).drop("first", "n"), [*key, "slot"]).drop("slot")


def single_spaced(text: Column) -> Column:
    """Each run of ASCII white space as one space; plain replacements do most of it, faster than a pattern."""
    for c in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def ambiguous_identifiers(chunks: DataFrame, identifier: Callable[[Column], Column]) -> list[int]:
    """Identifiers that stand for more than one chunk text.

    Chance makes about one such pair in six billion chunks, so the list is short.
    """
    texts = chunks.select("chunk", identifier(F.col("chunk")).alias("id")).distinct()
    return [r.id for r in texts.groupBy("id").count().where("count > 1").select("id").collect()]


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the first document of the same text."""
    return exact_copies(read_table(spark, root, "documents"))
