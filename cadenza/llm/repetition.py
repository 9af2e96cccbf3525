"""Periodic stretches of text, found while the text is still being appended.

A square is a stretch of words followed at once by the same words.  A text is cut at
multiples of every power of two, and each block so completed gets a *catcher*: it
waits for its words to come again at a distance of one to two block lengths.  Every
appended word completes one suffix per block size, so it is compared with one catcher
of each size.  A match is a square in the making; it is followed in both directions
as far as the text repeats, and all squares of one period that touch merge into a run.

The comparisons of all words appended together are made at once with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORTEST = 24     # words in a reported run
TIMES = 3         # periods in a reported run
FIRST_BLOCK = 8   # smallest block; its catchers also watch all shorter distances
STRETCH = 1 << 16  # words appended at a time
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of an odd number modulo 2**64, as many as were needed so far."""

    def __init__(self):
        self.values = np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) <= n:
            more = np.full(2 * n, _BASE, np.uint64)
            self.values = np.multiply.accumulate(np.r_[np.uint64(1), more])
        return self.values


_powers = _Powers()


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many words at the start of two equally long arrays are the same."""
    done, step = 0, 64
    while done < len(left):
        other = np.flatnonzero(left[done:done + step] != right[done:done + step])
        if len(other):
            return done + int(other[0])
        done, step = done + step, 4 * step
    return len(left)


class SquareCatcher:
    """Finds all runs of a growing text of word numbers.

    How the words are divided among calls of ``append`` makes no difference.
    """

    def __init__(self):
        self.words = np.zeros(0, np.int64)
        self.sums = np.zeros(1, np.uint64)       # fingerprints of all prefixes
        self.repeats: list[list[int]] = []       # start, end and period of every square's stretch

    def append(self, new: np.ndarray) -> None:
        old, n = len(self.words), len(self.words) + len(new)
        self.words = words = np.concatenate([self.words, new])
        powers = _powers.upto(n)
        spread = (new.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        spread ^= spread >> np.uint64(32)
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(spread * powers[old:n], dtype=np.uint64)])
        for repeat in self.repeats:
            if repeat[1] == old:  # it may go on
                repeat[1] += _agree(words[old:], words[old - repeat[2]:n - repeat[2]])
        self._compare(FIRST_BLOCK, 0, old)
        block = FIRST_BLOCK
        while 2 * block <= n:
            self._compare(block, 1, old)
            block *= 2

    def _compare(self, block: int, back: int, old: int) -> None:
        """Compare the suffix at each new word with the catcher ``back`` blocks before its own."""
        ends = np.arange(max(old + 1, (1 + back) * block), len(self.words) + 1)
        caught = (ends // block - back) * block
        distance = ends - caught
        suffix = self.sums[ends] - self.sums[ends - block]
        same = (self.sums[caught] - self.sums[caught - block]) * _powers.values[distance] == suffix
        hits = np.flatnonzero(same & (distance > 0))
        if not len(hits):
            return
        begins, ends, distance = caught[hits] - block, ends[hits], distance[hits]
        if self.repeats:  # squares within a known repeat of a shorter period are part of it
            known = np.array(sorted(self.repeats))
            reach = np.r_[0, np.maximum.accumulate(known[:, 1])]
            fresh = reach[np.searchsorted(known[:, 0], begins, "right")] < ends
            begins, ends, distance = begins[fresh], ends[fresh], distance[fresh]
        current: list[list[int]] = []
        for begin, end, period in zip(begins.tolist(), ends.tolist(), distance.tolist()):
            current = [r for r in current if r[1] >= end]
            if any(r[0] <= begin for r in current):
                continue
            w = self.words
            before = _agree(w[period:begin + period][::-1], w[:begin][::-1])
            after = _agree(w[end:], w[end - period:len(w) - period])
            if not np.array_equal(w[begin + period:end], w[begin:end - period]):
                continue  # equal fingerprints of different words
            repeat = [begin - before, end + after, period]
            self.repeats.append(repeat)
            current.append(repeat)

    def runs(self, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of each run of so many words and periods."""
        least: dict[tuple[int, int], int] = {}
        for start, end, period in self.repeats:
            if end - start >= max(shortest, times * period):
                least[start, end - start] = min(period, least.get((start, end - start), period))
        return sorted((start, length, period) for (start, length), period in least.items())


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = out = len(self)
        return out


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of a text's words."""
    numbers = _Numbers()
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    if len(ids) < SHORTEST or len(numbers) > len(ids) - SHORTEST // 2:
        return []  # a run repeats at least two thirds of its words
    catcher = SquareCatcher()
    for k in range(0, len(ids), STRETCH):
        catcher.append(ids[k:k + STRETCH])
    return catcher.runs()


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    drop = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    return [w for w, n in zip(words, np.cumsum(drop).tolist()) if not n]


_FOUND = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repetition(text: Column) -> Column:
    """A text's periodic runs and the text without their repetitions, as a struct.

    Words are runs of anything but ASCII white space.  ``runs`` holds every stretch
    of at least SHORTEST words and TIMES periods that cannot be made longer, by start
    and period, with its smallest period.  ``collapsed`` is the text's words joined by
    single spaces, less those of a run after its first period.  A null, empty or blank
    text has no words, no runs and an empty collapsed text.
    """
    @F.arrow_udf(_FOUND)
    def find(column: pa.Array) -> pa.Array:
        sizes, runs, texts = [], [], []
        for text in column:
            words = (text.as_py() or "").encode().split()
            found = find_runs(words)
            sizes.append(len(words))
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            texts.append(b" ".join(_collapsed(words, found)).decode())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                                          ["n_words", "runs", "collapsed"])
    # So marked, Spark calls it once a row, however many of its fields are used.
    return find.asNondeterministic()(text)


def find_repetition(docs: DataFrame) -> DataFrame:
    """Periodic runs in every document of ``docs`` (doc_id, text): doc_id, n_words, runs, collapsed.

    One row per row of ``docs``, also for null and repeated ones; see ``repetition``.
    Other columns are ignored.
    """
    return docs.select("doc_id", repetition(F.col("text")).alias("found")).select("doc_id", "found.*")


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, its most repeated run, and digests.

    The most repeated run has the greatest length in periods, then the smallest start
    and period; its columns are null where there is none.  ``exponent_milli`` is that
    length in thousandths of a period.
    """
    more = lambda a, b: (F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                         .when(a["length"] * b["period"] < b["length"] * a["period"], 1).otherwise(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The runs come by start and period, and sorting keeps that order among equals.
    top = F.get(F.array_sort("runs", more), 0)
    return (find_repetition(docs).withColumn("top", top)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                    F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
