"""Corpus operators against brute-force versions. All texts are made up for these tests."""

import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pmflow.llm import (
    components,
    decontamination,
    exact_copies,
    language,
    mixing,
    near_copies,
    quality,
    repeated_lines,
    repeated_passages,
    token_counts,
    url_filter,
)

rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(600)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


BASE = [prose(80) for _ in range(12)]
SHARED = prose(30)
TEXTS = (
    BASE
    + [BASE[0], BASE[1].replace(" ", "\n"), BASE[2] + " more", BASE[3][:300] + prose(20), SHARED + "\n" + prose(9), prose(9) + "\n" + SHARED.upper()]
    + [BASE[4] + " " + BASE[4], "x" * 500, "", None, "é" * 9, "word", prose(3000), "\n\n \n"]
)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_dropped string")


def test_exact_copies_also_with_colliding_identifiers(docs):
    groups = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault(re.sub("[ \t-\r]+", " ", t or ""), []).append(i)
    want = {i: (g[0], len(g)) for g in groups.values() for i in g}
    for identifier in (F.xxhash64, lambda c: F.length(c).cast("long") % 7):
        got = exact_copies.exact_copies(docs, identifier).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want


def test_repeated_lines_stay_in_the_first_document(docs):
    got = {r.doc_id: r for r in repeated_lines.without_repeated_lines(docs).collect()}
    assert len(got) == len(TEXTS)
    assert got[12].text == "" and got[12].n_dropped == 1
    assert got[17].text == TEXTS[17].split("\n")[0]
    assert got[21].text is None and got[21].n_lines == 1


def test_near_copies_equal_all_pairs(docs):
    def shingles(t):
        w = (t or "").lower().split()
        return set(zip(*(w[i:] for i in range(5)))) or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in TEXTS]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_near_copies_take_long_texts_in_small_batches(spark, monkeypatch):
    whole = near_copies.signatures(5)

    def checked(k):
        def sign(batches):
            for batch in batches:
                assert batch.nbytes < 8 << 20
                yield from whole(iter([batch]))

        return sign

    monkeypatch.setattr(near_copies, "signatures", checked)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 40, 1, 1).selectExpr("id as doc_id", "concat(id div 2, repeat(' word', 100000)) as text")
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs).collect()} == {i: i - i % 2 for i in range(40)}
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_shingle_sets_need_little_memory_beside_the_texts():
    texts = pa.array([" ".join([prose(10), str(i)] * 40) for i in range(2000)])
    list(near_copies.shingle_sets(texts[:200], 5))  # tables that are kept for later calls aren't counted
    tracemalloc.start()
    try:
        assert sum(1 for _ in near_copies.shingle_sets(texts, 5)) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 12 << 20
    finally:
        tracemalloc.stop()


def test_near_copies_prepare_signatures_once(docs, monkeypatch, capsys):
    plans, whole = [], near_copies.confirmed

    def seen(pairs, firsts, *rest):
        capsys.readouterr()
        firsts.explain()
        plans.append(capsys.readouterr().out)
        return whole(pairs, firsts, *rest)

    monkeypatch.setattr(near_copies, "confirmed", seen)
    near_copies.near_copies(docs)
    assert len(plans) == 2 and all("Scan parquet" in p and "Exchange" not in p for p in plans)


def test_near_copies_lose_no_link_in_a_group_of_edited_copies(spark):
    """Each copy has words replaced at random places, so that similarities lie on both sides of the limit."""
    pick, base, texts = random.Random(8), BASE[0].split() + BASE[1].split(), []
    for i in range(240):
        # a quarter start from an edited copy, and so are linked with it rather than with the rest
        words = list(texts[-1] if i % 4 == 3 else base)
        for at in pick.sample(range(len(words)), 3 if i % 4 == 3 else pick.randint(2, 16)):
            words[at] = pick.choice(WORDS)
        texts.append(words)
    sets = [set(zip(w, w[1:])) for w in texts]
    least = list(range(len(sets)))
    changed = True
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    while changed:
        changed = False
        for i, j in links:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copies(docs, k=2).collect()} == dict(enumerate(least))
    assert 1 < len(set(least)) < len(least)


def test_repeated_passages_equal_a_set_of_strings(docs):
    seen, want = set(), {}
    for i, t in enumerate(TEXTS):
        data = (t or "").encode()
        cut = set()
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                cut.update(range(a, a + 100))
            seen.add(data[a : a + 100])
        want[i] = (len(cut), hashlib.sha256(bytes(b for a, b in enumerate(data) if a not in cut)).hexdigest())
    got = repeated_passages.without_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_removed, hashlib.sha256(r.text or b"").hexdigest()) for r in got} == want


def test_leaks_are_found_with_other_values_if_these_correspond(spark):
    asked = "A train with 40 seats leaves Rome at 8 and drives 200 km to the sea in 5 hours with 40 stops."
    texts = [asked, asked.replace("40", "55").replace("km", "miles"), asked.replace("40 stops", "66 stops").replace("40", "55"), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, asked), (2, None), (3, "")], "item_id long, text string")
    assert {r.doc_id for r in decontamination.benchmark_leaks(docs, items).collect()} == {0, 1}


def test_one_value_that_differs_costs_only_its_windows(spark):
    asked = (
        "Did Smith sell 2 cows at the market in the valley before the rain came over the hills and the river rose "
        "and did Smith keep the old barn for the winter with 2 goats and 2 hens in it"
    )
    texts = ["as asked before " + asked, asked.replace("2 cows", "3 cows").replace("2 goats", "5 goats").replace("2 hens", "3 hens")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, asked)], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1} and all(r.overlap <= 1 for r in got)


def test_leaks_are_found_in_any_case(spark):
    asked = "Yesterday Anna gave Boris, Clara and David the keys that New York sent to Emil in the spring for 1,500 euros"
    docs = spark.createDataFrame([(0, "so " + asked.lower()), (1, asked.upper()), (2, asked.lower().replace("the", "some"))], "doc_id long, text string")
    got = decontamination.benchmark_leaks(docs, spark.createDataFrame([(1, asked)], "item_id long, text string")).collect()
    assert {r.doc_id: r.overlap for r in got} == {0: 1, 1: 1}


def test_flow_repeats_only_where_fresh_text_runs_out():
    used = mixing.cheapest_flow({("a",): 10, ("a", "b"): 10, ("b",): 4}, {"a": 12, "b": 12}, 2)
    assert used == {("a",): 10, ("a", "b"): 10, ("b",): 4}
    assert mixing.capped_targets({"a": 1, "b": 99}, {"a": 3, "b": 1}, 100, 2) == {"a": 2, "b": 98}


def test_mix_meets_targets(docs):
    sized = docs.select("doc_id", F.array("source").alias("sources"), F.length(F.coalesce("text", F.lit(""))).cast("long").alias("size"))
    rows = mixing.mix_sources(sized).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1


def test_mix_leaves_other_columns_alone(spark):
    names = ["order", "range", "words", "set", "before", "rest", "whole", "split", "extra", "target", "row"]
    rows = [(i, 10 + i % 3, ["a"] if i % 2 else ["b", None], *[f"{n}{i}" for n in names]) for i in range(40)]
    docs = spark.createDataFrame(rows, ["doc_id", "size", "sources", *names])
    mixed = {r.doc_id: r.asDict() for r in mixing.mix_sources(docs).collect()}
    assert all(mixed[i][n] == f"{n}{i}" for i in range(40) for n in names if n != "target")
    assert {i: r["taken"] for i, r in mixed.items()} == {r.doc_id: r.taken for r in mixing.mix_sources(docs.drop(*names)).collect()}
    assert mixing.mix_sources(docs.limit(0)).isEmpty()


def test_mix_keeps_rows_without_an_id_or_with_the_same_one(spark):
    rows = [(i, prose(50), "a") for i in (1, 1, 1, 2, None, None)]
    mixed = corpus_pipeline.mixed_to_targets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "").collect()
    assert sorted(r.text for r in mixed) == sorted(text for _, text, _ in rows)
    assert sum(r.taken for r in mixed) == mixed[0].target == 450


def test_mix_hands_texts_to_one_python_worker_a_task(spark, docs, capsys):
    capsys.readouterr()
    corpus_pipeline.mixed_to_targets(spark, docs, "").explain()
    tasks = re.split(r"Exchange|Union|Scan", capsys.readouterr().out)  # what stands between these runs in one task
    assert sum("ArrowEvalPython" in x for x in tasks) >= 2
    assert all(x.count("ArrowEvalPython") <= 1 for x in tasks)


def test_mix_of_no_documents(spark, docs):
    assert corpus_pipeline.mixed_to_targets(spark, docs.limit(0), "").collect() == []


def test_languages_without_letters_or_labels(docs):
    got = {r.doc_id: r.lang_pred for r in language.predict_language(docs, docs).collect()}
    assert {got[20], got[21], got[25]} == {"und"} and got[0] == "en"
    assert {r.lang_pred for r in language.predict_language(docs, docs.limit(0)).collect()} == {"und"}


def test_only_texts_that_fit_no_learned_language_go(spark):
    english = [(i, f"The {x} was in the house when they came home and had {y} with the others.", "en") for i, (x, y) in enumerate(zip(["dog", "cat", "man"] * 20, ["tea", "bread", "soup", "fish"] * 15))]
    other = [(100, "Сегодня хорошая погода, и мы идём гулять в парк с друзьями", None), (101, "12 + 3", None), (102, None, None)]
    rows = spark.createDataFrame(english + other, "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_known_language(spark, rows, "")
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    kept = corpus_pipeline.with_known_language(spark, rows.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r.doc_id for r in kept.collect()} == {*range(60), 100}


def test_quality_without_rows_words_or_votes(docs, spark):
    assert quality.classify_quality(docs.limit(0)).collect() == []
    odd = spark.createDataFrame([(1, None), (2, " "), (3, "")], "doc_id long, text string")
    assert [r.score for r in quality.classify_quality(odd).collect()] == [0, 0, 0]
    none = quality.posteriors({})
    assert none == {} and not quality.fit_scorer([], []).any()


def test_quality_scores_every_row(docs):
    got = {r.doc_id: r for r in quality.classify_quality(docs).collect()}
    assert len(got) == len(TEXTS) and got[21].score == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_shared_prefixes_give_the_best_split():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "▁a": -2.2, "ab": -2.1, "▁ab": -5.5, "bb": -3.0}

    def best(text):
        if not text:
            return 0.0, 0
        return max(((best(text[:i])[0] + scores[text[i:]], best(text[:i])[1] + 1) for i in range(len(text)) if text[i:] in scores), default=(-1e9, 0))

    words = ["a", "ab", "abb", "abab", "b", "bba", "aabb"]
    assert token_counts.count_tokens(words, scores) == {w: best("▁" + w)[1] for w in words}


def test_urls(spark):
    urls = ["http://a.NET/x", "https://www.example.net/en/1?q", "http://example.com/de/", "http://x.net", "no scheme", None, "http://bad-shop.com/en"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    known = spark.createDataFrame([("http://bad-shop.com/fr", True)] * 9 + [("http://fine.com/en", False)] * 9, "url string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, known).collect()}
    assert got == {
        0: ("a.net", "/x", "net/", "block"),
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.com", "/de/", "example.com/de/", "block"),
        3: ("x.net", "", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("bad-shop.com", "/en", None, "block"),
    }


def test_a_bad_site_takes_the_same_evidence_among_few_and_many_urls(spark):
    pages = spark.createDataFrame([(0, "http://bad-shop.com/en"), (1, "http://odd-shop.com/en"), (2, "http://two.org/red/blue")], "page_id long, url string")
    bad = ["http://bad-shop.com/fr"] * 10 + ["http://odd-shop.com/fr"] + ["http://two.org/red/blue/x"] * 10
    mixed = ["http://two.org/red/a", "http://two.org/blue/a"] * 10
    for n in (30, 3000):
        fine = mixed + [f"http://fine{i}.com/en" for i in range(n)]
        known = spark.createDataFrame([(u, True) for u in bad] + [(u, False) for u in fine], "url string, bad boolean")
        got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, known, rules=[("allow", "none/")]).collect()}
        assert got == {0: "block", 1: "allow", 2: "block"}


def test_copies_of_a_long_bad_url_give_one_rule(spark):
    long = "http://odd.org/" + "/".join(f"part{i}" for i in range(40))
    parts = [f"http://odd.org/part{i}" for i in range(40)] * 3  # so that no word is a rule by itself
    known = spark.createDataFrame([(long, True)] * 10 + [(u, False) for u in parts], "url string, bad boolean")
    pages = spark.createDataFrame([(0, long + "/more"), (1, parts[0])], "page_id long, url string")
    assert url_filter.mined_rules(known, 8, 0.8).count() == 1
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, known, rules=[("allow", "none/")]).collect()} == {0: "block", 1: "allow"}


def test_mined_rules_judge_pages_of_bad_topics(spark, tmp_path):
    urls = [f"http://www.cheap-pills.com/en/{i}" for i in range(9)] + [f"http://www.fine.com/en/{i}" for i in range(9)] + [None, "", "https://one-casino.com"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r.verdict for r in url_filter.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: "block" if i < 9 else "allow" for i in range(21)}


def test_components_of_paths_stars_and_rings(spark):
    n = 40
    path = [(i, i + 1) for i in range(n)]
    star = [(100 + i, 150) for i in range(1, n)]
    ring = [(200 + i * 7 % n, 200 + (i + 1) * 7 % n) for i in range(n)]  # n and 7 have no common factor
    links = path + star + ring + [(5, 5), (None, 3), (7, None), (1, 0), (0, 1)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = {i: 0 for i in range(n + 1)} | {i: 101 for i in [*range(101, 100 + n), 150]} | {200 + i: 200 for i in range(n)}
    assert got == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
