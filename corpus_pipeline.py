"""From raw documents to a training mix, in stages that each read what the one before wrote.

Each stage is a function of the session, the documents so far and the folder of
the landed tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.llm import decontamination, language, mixing, near_copies, repeated_lines
from pmflow.llm.text import count_words
from pmflow.plans.common import stored
from pmflow.sources.tables import read_table


#: Texts that score less fit no learned language. Texts of under 20 letters score low in any language.
LEAST_SCORE, LEAST_SCORE_SHORT = 0.45, 0.2


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fit a learned language; if none could be learned, all that have a letter."""
    guess = language.predict_language(docs, docs.where(~language.held_out()))
    least = F.when(F.col("text").rlike(r"(\p{L}\P{L}*+){20}"), LEAST_SCORE).otherwise(LEAST_SCORE_SHORT)
    unlearned = F.col("lang_pred") == language.UNDETERMINED
    return guess.where(F.col("text").rlike(r"\p{L}") & (unlearned | (F.col("score") >= least))).select(*docs.columns)


def with_lines_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document has."""
    kept = repeated_lines.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with a similarity of 0.8 or more on five-word shingles."""
    copies = near_copies.near_copies(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with ``taken``, the words it takes of each, repeats counted."""
    size = F.coalesce(count_words("text"), F.lit(0))  # never null, or Spark counts twice in a task, first to filter nulls
    sized = docs.withColumns({"sources": F.array("source"), "size": size})
    return mixing.mix_sources(sized).where("taken > 0").select(*docs.columns, "size", "source_size", "target", "taken")


STAGES = [
    ("language", with_known_language),
    ("lines", with_lines_once),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark_items),
    ("mix", mixed_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
