"""Vector codes against Lloyd's rounds in plain Python. All vectors are made up for these tests."""

import hashlib
import math
import random

from pmflow.llm import vector_codes


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks from following each part one by one."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:entries]] for p in range(parts)]

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assign(p, part):
        return min(range(len(books[p])), key=lambda e: (apart(part, books[p][e]), e))

    for _ in range(rounds):
        found = {i: [assign(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in cut if found[i][p] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    out = {}
    for i, v in cut.items():
        code = [assign(p, part) for p, part in enumerate(v)]
        out[i] = (bytes(code).hex(), sum(apart(part, books[p][e]) for p, (part, e) in enumerate(zip(v, code))))
    return out, books


def test_codes_equal_plain_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNED", 100)  # several salts
    pick = random.Random(2)
    centres = [[pick.gauss(0, 1) for _ in range(16)] for _ in range(9)]
    rows = [(i * 7, [x + pick.gauss(0, 0.3) for x in pick.choice(centres)], pick.choice([0, 1, None])) for i in range(400)]
    rows += [(3000 + i, centres[0], 5) for i in range(150)]
    odd = [(1, None, 1), (2, [0.0] * 15 + [None], 1), (3, [math.nan] * 16, 1), (4, [math.inf] + [0.0] * 15, 1), (5, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(7)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = {r.vec_id: r.embedding for r in table.collect() if r.vec_id not in range(1, 6)}
    want, books = plain_codes(kept.items(), 8, 16, 6)
    labels = {i: label for i, _, label in rows}
    sums = {}
    for i, (_, error) in want.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    got = vector_codes.document_vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == len(want)
    assert {r.vec_id: tuple(r)[1:] for r in got} == {i: (*v, sums[labels[i]], digest) for i, v in want.items()}


def test_few_odd_and_no_vectors(spark):
    schema = "id long, vector array<double>, code string, salt int"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert coded.collect() == [] and books.shape == (8, 0, 0)
    rows = [(1, [0.5, 1.0, 2.0], "clash", 1), (1, [0.5, 1.0, 2.0], "clash", 1), (None, [1e30, 0.0, -1.0], None, 2), (0, [1.0], None, 3), (2, [3.0], None, 3)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, schema), parts=2)
    assert sorted((r.id, r.code, r.error, r.salt) for r in coded.collect()) == [(0, "0000", 0, 3), (2, "0100", 0, 3)]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows[:3], schema), parts=2)
    assert {(r.id, r.code, r.error) for r in coded.collect()} == {(1, "0000", 0), (None, "0202", 0)}
