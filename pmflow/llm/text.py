"""Words and their hashes for whole batches of UTF-8 texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Texts are worked on in blocks of about this many bytes, and at least one text. The arrays for a block take about twenty times as much.
BLOCK_BYTES = 1 << 18
WHITE = b" \t\n\x0b\x0c\r"
SOLID = ~np.isin(np.arange(256), list(WHITE))
_ODD = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


#: A random value per byte; A-Z count as a-z.
BYTE_VALUES = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) * np.uint64(_ODD) + np.uint64(_ODD))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of an odd number, modulo 2**64. They are kept for the next call."""
    if len(_POWERS.get(base, ())) < n:
        up = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        up[0] = 1
        _POWERS[base] = np.multiply.accumulate(up)
    return _POWERS[base]


def blocks(texts: pa.Array, rows: int = 1 << 20, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an array of texts into blocks: the first row, the texts' offsets, and their bytes. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), row + rows, len(texts))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def runs(kind: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes of one kind but 0, and where each text's runs begin in that list."""
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    solid, change = kind != 0, kind[1:] != kind[:-1]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= change
    end[:-1] &= change
    begin[first], end[last] = solid[first], solid[last]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, the same wherever it stands; A-Z count as a-z."""
    if not len(data):
        return np.zeros(0, np.uint64)
    up, down = powers(_ODD, len(data)), powers(pow(_ODD, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingles(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every k successive words within a text, and the bounds of each text's hashes.

    A text of one to k-1 words has one shingle, the whole sequence.
    """
    n = np.diff(bounds)
    count = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    out = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], count)
    length = np.repeat(np.minimum(n, k), count)
    h = np.zeros(out[-1], np.uint64)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    for i in range(k):
        h = np.where(i < length, mix(h * np.uint64(_ODD) + padded[first + i] + np.uint64(1)), h)
    return h, out


@F.arrow_udf(T.LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """Words of a text: runs of anything but ASCII white space. Null has none."""
    return pa.array(
        np.concatenate([np.diff(runs(SOLID[data], offsets)[2]) for _, offsets, data in blocks(texts)] or [np.zeros(0, int)])
    )
