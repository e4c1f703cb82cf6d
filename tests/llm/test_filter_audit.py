"""The filter audit against a brute-force run of every order. All texts are made up for these tests."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from pmflow.llm import filter_audit


def test_swaps_pass_through_every_order_once():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for at in filter_audit.adjacent_swaps(n):
            order[at : at + 2] = order[at + 1], order[at]
            seen.add(tuple(order))
        swaps = len(filter_audit.adjacent_swaps(n))
        assert seen == set(permutations(range(n))) and len(seen) == swaps + 1


def brute_force(docs, labels):
    """Rows of the audit from running the five filters one after another in every order."""
    fails, parts, firsts = {}, {}, {}
    for i, text, source in docs:
        text = text or ""
        firsts[text] = min(i, firsts.get(text, i))
        parts.setdefault(source or "", []).append(i)
    for i, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": firsts[text] < i,
        }
    rows, shapley = {}, {}
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left, gone = members, []
            for step, name in enumerate(order, 1):
                removed = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                rows[part, "".join(order), step] = [
                    len(left),
                    len(removed),
                    sum(fails[i][name] for i in gone),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                ]
                gone = gone + removed
                shapley[part, name] = shapley.get((part, name), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_all_orders_equal_running_the_filters(spark, tmp_path):
    pick = random.Random(5)
    words = ["tree", "Tree", "river", "MOON", "sun", "5%", "a|b", "été", "ÀÉ", "stone", "cloud", "wind"] + [f"w{i}" for i in range(60)]
    texts = [" ".join(pick.choices(words[: pick.choice([10, 30, 72])], k=pick.choice([3, 49, 50, 51, 90]))) for _ in range(60)]
    texts += ["", None, "\n\t ", "\x0b\x1cx", "A", "one  two\r\nthree"] + texts[:12] + ["", texts[0]]
    docs = [(i * 3, t, pick.choice(["web", "books", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (pick.choice([0, 1, None]), pick.choice([0, 1])) for i, _, _ in docs[::2]}
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(i, *v) for i, v in labels.items()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = filter_audit.document_filter_audit(spark, str(tmp_path)).collect()
    assert len(got) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == brute_force(docs, labels)


def test_no_rows_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], "part string, good boolean, toxic boolean, long boolean, odd boolean")
    assert filter_audit.audit_filters(empty, ["long", "odd"]).collect() == []
    rows = [("p", None, None, None, True), ("p", True, None, True, True), (None, None, None, None, None)]
    judged = spark.createDataFrame(rows, empty.schema)
    got = {(r.part, r.filter_order, r.step): (r.filter, r.kept, r.removed) for r in filter_audit.audit_filters(judged, ["long", "odd"]).collect()}
    assert got["p", "long,odd", 1] == ("long", 1, 1) and got["p", "odd,long", 1] == ("odd", 0, 2)
    assert got[None, "odd,long", 2] == ("long", 1, 0)
    docs = spark.createDataFrame([(None, "same", None), (None, "same", None), (4, "same", None), (None, "x", None)], "doc_id long, text string, source string")
    fails = filter_audit.text_failures(docs.withColumn("digest", F.lit("clash"))).collect()
    assert sorted((r.doc_id is None, r.E) for r in fails) == [(False, False), (True, False), (True, True), (True, True)]
