"""Tokens per document under a unigram model, without tokenizing any word twice.

The distinct words of a block of texts are walked in sorted order, which is a
depth-first walk of their trie: the best score of every prefix is computed once
and reused by all words that share it. Each word's token count is stored at its
end and then looked up for every occurrence.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pmflow.sources.tables import read_table

SPACE = "▁"  # the mark with which pieces begin a word
BLOCK_CHARS = 1 << 21
#: Words whose counts a task keeps for its next texts. The store starts afresh when full.
KNOWN_WORDS = 400_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces by Zipf's law: its files list pieces by falling frequency."""
    from sentencepiece import SentencePieceProcessor  # here, as nothing else in the package needs it

    model = SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ids.sort(key=lambda i: -model.get_score(i))
    total = log(sum(1 / rank for rank in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -log(rank) - total for rank, i in enumerate(ids, 1)}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the most probable split of each word, which begins with a space mark.

    A character in no piece becomes one token for each of its UTF-8 bytes, at a
    score below that of any piece.
    """
    tails = {piece[i:] for piece in scores for i in range(len(piece))}
    unknown = min(scores.values(), default=0.0) - 10
    best, tokens, last, out = [0.0], [0], "", {}
    for word in sorted(words):
        text = SPACE + word
        same = len(os.path.commonprefix((text, last)))
        del best[same + 1 :], tokens[same + 1 :]
        for end in range(same + 1, len(text) + 1):
            size = len(text[end - 1].encode(errors="replace"))
            top, n = best[end - 1] + unknown * size, tokens[end - 1] + size
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if piece not in tails:  # nor does any longer one end a piece
                    break
                score = scores.get(piece)
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(n)
        out[word] = tokens[-1]
        last = text
    return out


def with_token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to ``docs``. Words are split at white space; a null text has none."""

    @F.arrow_udf("struct<n_words long, n_tokens long>")
    def counted(texts: pa.Array) -> pa.Array:
        known: dict[str, int] = {}
        n_words, n_tokens = [], []
        for texts_words in word_blocks(texts):
            new = set().union(*texts_words).difference(known)
            if len(known) + len(new) > KNOWN_WORDS:
                known = {}
                new = set().union(*texts_words)
            known.update(count_tokens(new, scores))
            for words in texts_words:
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    out = docs.drop("n_words", "n_tokens")
    return out.withColumn("_n", counted("text")).select(*out.columns, "_n.n_words", "_n.n_tokens")


def word_blocks(texts: pa.Array) -> Iterator[list[list[str]]]:
    """The words of each text, for a few texts at a time."""
    block, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        block.append(text.split())
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def document_tokens(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Words and tokens of every document. The vocabulary is a SentencePiece file, by default one in TOKENIZER_DIR."""
    scores = unigram_scores(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_token_counts(read_table(spark, root, "documents").select("doc_id", "text"), scores).drop("text")
