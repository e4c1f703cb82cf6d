"""Texts as token ids in binary files, packed with Simple-8b.

Each 64-bit word holds a selector and as many ids as fit beside it: sixty of one
bit, or four of fifteen, and so on. Blocks of ids begin on a word of their own,
and the files hold the blocks' offsets, so a reader decodes all words at once or
starts anywhere. Ids that no selector has room for are set apart, and a word
with the escape selector points at them.

A file is a row of segments, and all of it is little-endian 64-bit numbers:

    documents, ids, words, escaped ids    how many there are of each
    doc_id                                for each document, ascending
    end                                   for each document, of its ids in the segment
    offset                                for each block, of its first word
    word                                  selector in the top 4 bits, first id in the lowest
    escaped id
    SIMPLE8B                              these eight letters
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import attrgetter
from pathlib import Path
from string import punctuation
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.operators.ordered import running_sum
from pmflow.plans.common import stored
from pmflow.sources.storage import work_dir
from pmflow.sources.tables import read_table

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Bits of an id for each selector. A word has room for 60 bits.
WIDTHS = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = len(WIDTHS)
COUNTS = np.array([60 // w for w in WIDTHS] + [1])
BLOCK = 512
MARK = "SIMPLE8B"
#: A segment ends after the document that brings it to this many ids, and a file after this many segments.
SEGMENT_IDS, FILE_SEGMENTS = 1 << 20, 32
#: A document without an id is stored with this one.
NO_ID = np.iinfo(np.int64).min

#: White space as the tokenizers split it. A word takes the white space before it along, and then never depends on its neighbours.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Letters up to the Cyrillic ones are the same in all versions of Unicode in use. A word of them is not split any further.
LETTERS = re.compile(f" ?[{''.join(c for c in map(chr, range(0x530)) if c.isalpha())}]+")
#: The signs of a byte-level vocabulary for the bytes that can't be seen; all others stand for themselves.
SEEN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in SEEN)}
SPACE, ID = chr(BYTE_SIGNS[ord(" ")]), attrgetter("id")
#: Words whose ids a worker keeps for its next texts. Half of them, those not met for longest, go when the store is full.
KNOWN_WORDS = 600_000


def longest_fits(need: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The selector that packs the most ids from each place on, up to the end of its block."""
    fit = np.where(need[at] == ESCAPE, ESCAPE, ESCAPE - 1)
    live, top = np.arange(len(at)), need[at]
    for selector in range(ESCAPE - 2, -1, -1):
        for i in range(COUNTS[selector + 1], COUNTS[selector]):
            top = np.maximum(top, need[np.minimum(at[live] + i, end[live] - 1)])
        fits = top <= selector
        live, top = live[fits], top[fits]
        fit[live] = selector
        if not len(live):
            break
    return fit


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit ids as packed words, the offset of each block's first word, and the escaped ids."""
    ids = ids.astype(np.uint64)
    need = np.zeros(len(ids), np.uint8)
    for width in WIDTHS:
        need += ids >= np.uint64(1 << width)
    at = np.arange(0, len(ids), BLOCK)
    end = np.minimum(at + BLOCK, len(ids))
    places, selectors, ends = [], [], []
    while len(at):  # one word of every block at a time
        fit = longest_fits(need, at, end)
        places.append(at)
        selectors.append(fit)
        ends.append(end)
        at = at + COUNTS[fit]
        at, end = at[at < end], end[at < end]
    if not places:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, selectors, ends = (np.concatenate(x) for x in (places, selectors, ends))
    order = np.argsort(places, kind="stable")
    places, selectors, ends = places[order], selectors[order], ends[order]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, width in enumerate(WIDTHS):
        chosen = np.flatnonzero(selectors == selector)
        if len(chosen):
            for i in range(COUNTS[selector]):
                here = places[chosen] + i
                inside = here < ends[chosen]
                words[chosen[inside]] |= ids[here[inside]] << np.uint64(i * width)
    escaped = np.flatnonzero(selectors == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(places, np.arange(0, len(ids), BLOCK)), ids[places[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` has packed."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selectors])])[:-1]
    block = np.searchsorted(offsets, np.arange(len(words)), "right") - 1
    places = before - before[offsets[block]] + block * BLOCK  # a block's last word may be partly filled
    ends = np.minimum((block + 1) * BLOCK, n)
    out = np.zeros(n, np.uint64)
    for selector, width in enumerate(WIDTHS):
        chosen = selectors == selector
        if chosen.any():
            some, start, end = words[chosen], places[chosen], ends[chosen]
            for i in range(COUNTS[selector]):
                inside = start + i < end
                out[start[inside] + i] = (some[inside] >> np.uint64(i * width)) & np.uint64((1 << width) - 1)
    chosen = selectors == ESCAPE
    out[places[chosen]] = escaped[(words[chosen] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out


def segment(docs: list[int | None], ids: list[bytes]) -> bytes:
    """A segment without its mark, from documents and their ids as 32-bit numbers."""
    words, offsets, escaped = pack(np.frombuffer(b"".join(ids), np.uint32))
    ends = np.cumsum([len(x) // 4 for x in ids])
    sizes = [len(docs), ends[-1], len(words), len(escaped)]
    numbers = [NO_ID if i is None else i for i in docs]
    return b"".join(np.asarray(x).astype("<u8" if x is words or x is escaped else "<i8").tobytes() for x in (sizes, numbers, ends, offsets, words, escaped))


def segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The documents, their ends and the ids of each segment of a file."""
    data, at = np.frombuffer(content, "<i8"), 0
    while at < len(data):
        n_docs, n_ids, n_words, n_escaped = data[at : at + 4].tolist()
        edges = np.cumsum([at + 4, n_docs, n_docs, -(-n_ids // BLOCK), n_words, n_escaped])
        docs, ends, offsets, words, escaped = (data[a:b] for a, b in zip(edges, edges[1:]))
        at = int(edges[-1]) + 1
        if data[at - 1 : at].tobytes() != MARK.encode():
            raise ValueError("a token file is damaged: a segment does not end with its mark")
        yield docs, ends, unpack(words.view("<u8"), offsets, escaped.view("<u8"), n_ids)


class KnownWords(dict):
    """The ids of words as 32-bit numbers. A new word is encoded when it is asked for."""

    def __init__(self, tokenizer: Tokenizer):
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, {}
        split, added = tokenizer.pre_tokenizer, tokenizer.get_added_tokens_decoder().values()
        #: Whether a word of letters can go straight to the model, which takes half as long.
        self.direct = isinstance(split, ByteLevel) and split.use_regex and not tokenizer.normalizer and all(t.special for t in added)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encoded(word)
        self[word] = ids
        return ids

    def encoded(self, word: str) -> bytes:
        if self.direct and LETTERS.fullmatch(word):
            signs = word.replace(" ", SPACE) if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SIGNS)
            return array("I", map(ID, self.model.tokenize(signs))).tobytes()
        if word[0] == "\n" and word[1:2].isalnum():
            return self["\n"] + self[word[1:]]
        stem = word.rstrip(punctuation)
        if len(stem) < len(word) and stem[-1:].isalnum():  # the signs after a word don't change its ids
            return self[stem] + self[word[len(stem) :]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def make_room(self) -> None:
        if len(self) > KNOWN_WORDS // 2:
            self.older = dict(self)
            self.clear()


@lru_cache(1)
def known_words(model: str) -> KnownWords:
    """The words that a worker knows already."""
    from tokenizers import Tokenizer  # here, as nothing else in the package needs it

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True  # a text can't forge a special token
    return KnownWords(tokenizer)


def tokenize(texts: list[str | None], model: str) -> list[bytes]:
    """The ids of each text as 32-bit numbers. Words met before aren't encoded again."""
    known = known_words(model)
    known.make_room()
    return [b"".join(map(known.__getitem__, WORDS.findall(text or ""))) for text in texts]


def packed_segments(model: str, end_id: int):
    """A function from documents in order to segments of their ids."""
    last = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, ids, size = [], [], 0
        for batch in batches:
            for row in range(0, batch.num_rows, 64):
                some = batch.slice(row, 64)
                docs += some["doc_id"].to_pylist()
                ids += [x + last for x in tokenize(some["text"].to_pylist(), model)]
                size = size + sum(map(len, ids[-some.num_rows :]))
                if size >= 4 * SEGMENT_IDS:
                    yield pa.record_batch([pa.array([segment(docs, ids)], pa.binary())], ["value"])
                    docs, ids, size = [], [], 0
        if docs:
            yield pa.record_batch([pa.array([segment(docs, ids)], pa.binary())], ["value"])

    return cut


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int) -> None:
    """Write the token ids of all texts to files below ``path``, which must not exist yet.

    ``model`` is a byte-level tokenizer of the ``tokenizers`` library as JSON; ``end_id``
    follows each document. Documents stand in ascending order of ``doc_id`` from
    file to file, those without one first, and texts of one doc_id in a fixed
    order. A null or empty text has its end id alone. Spark commits the files, so
    those of a lost or repeated task never count.
    """
    order = ["doc_id", "tie"]
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    docs = docs.repartitionByRange(*order).sortWithinPartitions(*order, "text").select("doc_id", "text")
    packed = docs.mapInArrow(packed_segments(model, end_id), "value binary").select(F.col("value").cast("string"))
    packed.write.option("lineSep", MARK).option("maxRecordsPerFile", FILE_SEGMENTS).text(path)


def documents_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for place, content in zip(batch["place"], batch["content"]):
            before = 0
            for docs, ends, ids in segments(content.as_buffer()):
                starts = np.concatenate([[0], ends[:-1]])
                edges = pa.py_buffer(np.append(0, ends * 4).astype(np.int32))
                data = pa.Array.from_buffers(pa.binary(), len(docs), [None, edges, pa.py_buffer(ids.astype("<u4"))])
                columns = [pa.repeat(place, len(docs)), pa.array(docs, mask=docs == NO_ID), pa.array(starts + before), pa.array(ends - starts), data]
                yield pa.record_batch(columns, ["place", "doc_id", "start", "n_tokens", "ids"])
                before += int(ends[-1])


def file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many ids each file holds, from the heads of its segments."""
    for batch in batches:
        sizes = []
        for content in batch["content"]:
            data, at, n = np.frombuffer(content.as_buffer(), "<i8"), 0, 0
            while at < len(data):
                n_docs, n_ids, n_words, n_escaped = data[at : at + 4].tolist()
                at, n = at + 5 + 2 * n_docs - (-n_ids // BLOCK) + n_words + n_escaped, n + n_ids
            sizes.append(n)
        yield pa.record_batch([batch["place"], pa.array(sizes, pa.int64())], ["place", "n"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents in the token files below ``path``.

    ``doc_id``, ``start`` (how many ids stand before it in all files), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit numbers one after another.
    """
    part, piece = (F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", i).cast("long") for i in (1, 2))
    files = spark.read.format("binaryFile").load(path).where("length > 0").select((part * (1 << 24) + piece).alias("place"), "content")
    sizes = stored(files.mapInArrow(file_sizes, "place long, n long"), "token-file-sizes")
    before = running_sum(sizes, "place", "n", "through").select("place", (F.col("through") - F.col("n")).alias("before"))
    found = files.mapInArrow(documents_of_files, "place long, doc_id long, start long, n_tokens long, ids binary")
    return found.join(before, "place").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, root: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents to token files, and read back where each begins, its length and the checksum of its ids.

    The tokenizer is a JSON file, by default one in TOKENIZER_DIR.
    """
    model = Path(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, model, end_id)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
