"""Token files against the tokenizer itself. All texts are made up for these tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pmflow.llm import token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(MODEL)
    found.encode_special_tokens = True
    return found


def test_packed_ids_come_back():
    pick = np.random.default_rng(1)
    lists = [pick.integers(0, 1 << int(w), 1500, np.uint64, endpoint=True) for w in range(0, 64, 3)]
    lists += [pick.integers(0, 2, n, np.uint64) for n in (0, 1, 59, 60, 61, 511, 512, 513)]
    mixed = pick.integers(0, 50_000, 5000).astype(np.uint64)
    mixed[::97] = (1 << 64) - 1
    for ids in [*lists, mixed, np.concatenate(lists)]:
        words, offsets, escaped = token_files.pack(ids)
        assert (token_files.unpack(words, offsets, escaped, len(ids)) == ids).all()
        assert len(escaped) == (ids >= 1 << 60).sum()
        if len(ids) > 512:  # a block can be read by itself
            end = offsets[1] if len(offsets) > 1 else len(words)
            assert (token_files.unpack(words[:end], offsets[:1], escaped, 512) == ids[:512]).all()
    assert len(token_files.pack(np.full(600, 9000, np.uint64))[0]) == 150


def test_words_have_the_ids_they_have_in_a_text(tokenizer):
    pick, signs = random.Random(4), "ab1é ,.'!? \n\t\r  \x1c\x85\u3000\u2003\u2028…»дst 语<|endoftext|>"
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 30))) for _ in range(4000)] + ["a <|endoftext|> b", "", None]
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, np.uint32).tolist() for x in token_files.tokenize(texts, tokenizer.to_str())] == want


def test_words_in_use_are_encoded_once_and_others_make_room(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 40)
    token_files.known_words.cache_clear()
    known, encoded = token_files.known_words(tokenizer.to_str()), []
    monkeypatch.setattr(known, "encoded", lambda word: encoded.append(word) or type(known).encoded(known, word))
    for i in range(300):
        token_files.tokenize([f"river {chr(97 + i % 26)}{chr(97 + i // 26)}x"], tokenizer.to_str())
        assert len(known) + len(known.older) < 50
    assert encoded.count("river") == 1
    token_files.known_words.cache_clear()


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", 40)
    pick = random.Random(6)
    words = ["stone", " river", "tree,", "Été", "\n", "12", "  "] + [f"w{i}" for i in range(90)]
    rows = [(i * 5 - 50, " ".join(pick.choices(words, k=pick.randint(0, 400)))) for i in range(120)]
    rows += [(7, None), (8, ""), (9, "long " * 60_000), (3, "twice"), (3, "twice"), (3, "other"), (None, "no id"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as tie", "'x' as value").repartition(5)
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(docs, path, tokenizer.to_str(), 2)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    plain = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows)
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in got) == plain


def test_checksums_and_an_empty_table(spark, tokenizer, tmp_path):
    for name, rows in {"some": [(2, "b c"), (1, "a")], "none": []}.items():
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = sorted(map(tuple, token_files.document_token_files(spark, f"{tmp_path}/{name}", MODEL).collect()))
        want, start = [], 0
        for i, text in sorted(rows):
            ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
            want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
            start += len(ids)
        assert got == want


def test_damaged_files_are_noticed():
    data = token_files.segment([1, 2], [b"\1\0\0\0", b"\2\0\0\0"])
    assert len(list(token_files.segments(data + b"SIMPLE8B"))) == 1
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.segments(data + b"SIMPLE7B"))
