"""Word splitting and hashing over whole Arrow columns at once.

Text arrives in Python workers as Arrow string columns.  The helpers here work
on the column's bytes with NumPy, so the cost per word is a few nanoseconds and
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Bytes that belong to words.  Bytes from 0x80 up are parts of non-ASCII letters.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
# bytes.translate table: A-Z to a-z, everything that is not alphanumeric to a space.
WORDS_ONLY = bytes(_LOWER[b] if ALPHANUMERIC[b] else 0x20 for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, and a value per byte."""
    inverse = pow(_BASE, -1, 1 << 64)
    ups, downs = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(_CHUNK, b, np.uint64)])
                  for b in (_BASE, inverse))
    return ups, downs, mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]


class Remembered(dict):
    """Results by word, made by ``make``; words not used for long are forgotten.

    At most twice ``limit`` results are held.
    """

    limit = 250_000

    def __init__(self):
        super().__init__()
        self.older: dict = {}

    def __missing__(self, word: str) -> bytes:
        out = self.older.get(word)
        if out is None:
            out = self.make(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = out
        return out


def prepare_session(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of a few megabytes.

    Texts are long, and both sides hold several copies of a batch.  The setting
    applies to what the session runs from then on, as results are computed late.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of ``text``, one row at least.

    The arrays made from a batch are many times its size, so this bounds memory.
    """
    for batch in batches:
        ends = text_bytes(batch["text"])[1]
        row = 0
        while row < len(batch):
            after = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
            yield batch.slice(row, after - row)
            row = after


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the offsets of its rows in them; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, rows: np.ndarray, kind: np.ndarray = SPACED
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each row's first word number."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = kind[data]
    edge = np.diff(inside)
    begins, ends = edge[:-1] == 1, edge[1:] == -1
    cut = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    cut = cut[(inside[cut] == 1) & (inside[cut + 1] == 1)]
    begins[cut] = True
    ends[cut - 1] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, A-Z read as a-z.

    Words are hashed as polynomials over their bytes, taken as differences of
    running sums; a word longer than a running sum's reach is hashed in parts.
    """
    ups, downs, value = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _CHUNK, "right")))
        if ends[i] - low > _CHUNK:
            h = np.zeros(1, np.uint64)
            for at in range(low, ends[i], _CHUNK):
                part = data[at:min(at + _CHUNK, ends[i])]
                h = mix(h + (value[part] * ups[:len(part)]).sum(dtype=np.uint64) + np.uint64(len(part)))
            out[i] = h[0]
        else:
            part = data[low:ends[j - 1]]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(value[part] * ups[:len(part)], out=total[1:])
            a, b = starts[i:j] - low, ends[i:j] - low
            out[i:j] = mix((total[b] - total[a]) * downs[a] + (b - a).astype(np.uint64))
        i = j
    return out
