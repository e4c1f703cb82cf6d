"""Judge URLs: by given rules for hosts and paths, and elsewhere by mined ones.

FP-growth finds combinations of URL words that go with bad pages, in labelled
URLs. Rules with enough support and confidence are indexed by their rarest word,
so that a URL meets only rules it can match.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.plans.common import stored
from pmflow.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: A rule fits its host with all subdomains where the path begins with the rule's.
SITE_RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))
BAD = "=bad"  # no URL word has an equals sign
#: Words in a URL that tell what its site is about: advertising, adult content, medicine without prescription, gambling.
BAD_TOPICS = "ad ads adserver banner popup adult porn sex xxx escort pills pharma viagra casino poker betting slots".split()


def host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_words(url: Column) -> Column:
    """Distinct words of the URL in lower case, without numbers."""
    words = F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}-]+")
    return F.array_distinct(F.filter(words, lambda w: (F.length(w) > 1) & ~w.rlike(r"^\d+$")))


def longest_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; of two equally long ones, the one that blocks."""
    fits = []
    for verdict, rule in rules:
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        value = F.struct(F.lit(len(rule)).alias("n"), F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fits.append(F.when(fit, value))
    return F.array_max(F.array(*fits))  # nulls don't count


def mined_rules(labelled: DataFrame, support: int, confidence: float) -> DataFrame:
    """Word combinations (``words``) that mark bad URLs, from ``url`` and ``bad``, with the rarest word as ``word``.

    ``support`` bad URLs at least have all the words, and ``confidence`` is the
    least part of bad ones among all URLs that do. Words that are a rule by
    themselves, or have too few bad URLs, are not combined with others: that would
    add nothing. Words found in just the same bad URLs are mined as one item, so
    that copies of a long URL give one rule and not one for each choice of words.
    """
    known = labelled.where("bad is not null").select(F.monotonically_increasing_id().alias("id"), "bad", url_words(F.col("url")).alias("words"))
    known = stored(known, "url-words").select("id", "bad", F.explode("words").alias("word"))
    same = [F.bit_xor(F.when(F.col("bad"), F.xxhash64("id", F.lit(i)))).alias(f"urls{i}") for i in range(2)]  # stand for the set of bad URLs
    words = known.groupBy("word").agg(F.count("*").alias("freq"), F.count_if("bad").alias("n"), *same).where(F.col("n") >= support)
    words = stored(words.withColumn("alone", F.col("n") / F.col("freq") >= confidence), "words")
    items = words.where("not alone").groupBy("urls0", "urls1").agg(F.min("word").alias("item"), F.collect_list("word").alias("words"))
    items = stored(items.select("item", "words"), "url-items")
    baskets = (
        known.join(items.select("item", F.size("words").alias("size"), F.explode("words").alias("word")), "word")
        .groupBy("id", "bad", "item", "size")
        .count()
        .where("count = size")
        .groupBy("id", "bad")
        .agg(F.collect_list("item").alias("items"))
        .select(F.when(F.col("bad"), F.array_append("items", BAD)).otherwise(F.col("items")).alias("items"))
    )
    baskets = stored(baskets, "baskets")
    alone = words.where("alone").select(F.array("word").alias("words"), "word")
    total = baskets.count()
    if total < support:
        return alone
    # Half a URL less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=(support - 0.5) / total, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.array_contains("consequent", BAD)).select(F.col("antecedent").alias("rule"))
    together = (
        rules.select("rule", F.explode("rule").alias("item"))
        .join(items, "item")
        .select("rule", F.explode("words").alias("word"))
        .join(words, "word")
        .groupBy("rule")
        .agg(F.collect_list("word").alias("words"), F.min_by("word", F.struct("freq", "word")).alias("word"))
    )
    return alone.unionByName(together.drop("rule"))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str]] = SITE_RULES,
    support: int = 8,
    confidence: float = 0.8,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``pages`` by their ``url``.

    The longest rule that fits decides. Where none does, ``rule`` is null and the
    URL is blocked if it has all words of a combination mined from ``labelled``
    (``url``, ``bad``), which takes ``support`` bad URLs however many there are. A null URL has an empty host and path and is allowed.
    """
    mined = mined_rules(labelled, support, confidence)
    pages = pages.drop("host", "path", "rule", "verdict").withColumns(
        {"host": host(F.col("url")), "path": path(F.col("url")), "_words": F.array_sort(url_words(F.col("url")))}
    )
    pages = pages.withColumn("_rule", longest_rule(rules, F.col("host"), F.col("path")))
    open_ = pages.where("_rule is null").select("_words").distinct()
    marked = (
        open_.select("_words", F.explode("_words").alias("word"))
        .join(mined, "word")
        .where(F.size(F.array_except("words", "_words")) == 0)
        .select("_words", F.lit(BLOCK).alias("_mined"))
        .distinct()
    )
    verdict = F.coalesce("_rule.verdict", F.when(F.col("_rule").isNull(), F.col("_mined")), F.lit(ALLOW))
    out = pages.join(marked, "_words", "left").withColumns({"rule": F.col("_rule.rule"), "verdict": verdict})
    return out.drop("_words", "_rule", "_mined")


def names_bad_topic(url: Column) -> Column:
    """Whether a word of the URL, or a part of one with hyphens, names a bad topic."""
    return F.arrays_overlap(F.split(F.lower(F.coalesce(url, F.lit(""))), "[^a-z0-9]+"), F.array(*map(F.lit, BAD_TOPICS)))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's verdict. Rules are mined from all pages, labelled by the topics their URLs name."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, pages.select("url", names_bad_topic(F.col("url")).alias("bad"))).select("page_id", "host", "path", "rule", "verdict")
