"""Benchmark passages inside documents, found with Aho-Corasick automata.

Every run of 13 consecutive words of a benchmark item is a pattern.  All patterns
go into one automaton, which reads each document once and finds them all; the
places found are mapped back to offsets in the original text.  The patterns of a
large benchmark are dealt to several automata, and what these find is united.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import WORDS_ONLY

WINDOW = 13
# Of one automaton, which lives in a worker: about 30 bytes per pattern character.
MOST_CHARACTERS = 20_000_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()


def windows(words: list[bytes], size: int = WINDOW) -> set[bytes]:
    """All runs of ``size`` words; of fewer words, the whole text is one."""
    return {b" " + b" ".join(words[i:i + size]) + b" " for i in range(max(1, len(words) - size + 1))} if words else set()


@lru_cache(maxsize=1)
def _automaton(patterns: tuple):
    import ahocorasick
    machine = ahocorasick.Automaton()
    for k, (pattern, _) in enumerate(patterns):
        machine.add_word(pattern.decode("latin-1"), k)
    if patterns:
        machine.make_automaton()
    return machine


def _places(words: list[bytes], patterns: tuple, machine) -> tuple[np.ndarray, set]:
    """Which words lie in a pattern found, and the items of the patterns found."""
    hit, items = np.zeros(len(words) + 1, np.int64), set()
    if words and patterns:
        text = (b" " + b" ".join(words) + b" ").decode("latin-1")
        found = list(machine.iter(text))
        if found:
            gaps = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 0x20)
            for end, k in found:
                last = int(np.searchsorted(gaps, end))
                hit[last - patterns[k][0].count(b" ") + 1] += 1
                hit[last] -= 1
                items.update(patterns[k][1])
    return np.cumsum(hit)[:-1] > 0, items


def _passages(text: str, hit: np.ndarray) -> list[dict]:
    """Runs of hit words as code point offsets in the original text."""
    raw = text.encode("utf-8", "surrogatepass")
    inside = np.frombuffer(raw.translate(WORDS_ONLY), np.uint8) != 0x20
    edge = np.diff(np.r_[0, inside.astype(np.int8), 0])
    point = np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
    starts, ends = point[np.flatnonzero(edge == 1)] - 1, point[np.flatnonzero(edge == -1) - 1]
    runs = np.diff(np.r_[0, hit.astype(np.int8), 0])
    return [{"start": int(starts[a]), "end": int(ends[b - 1])}
            for a, b in zip(np.flatnonzero(runs == 1), np.flatnonzero(runs == -1))]


def share_patterns(benchmark: DataFrame, size: int = WINDOW) -> list[Broadcast]:
    """The patterns of ``benchmark`` (item_id, text) and their items, for all workers.

    They come in parts of about MOST_CHARACTERS, mostly a single one.
    """
    context = benchmark.sparkSession.sparkContext
    parts: list[Broadcast] = []
    found: dict[bytes, set] = {}
    held = 0

    def share() -> None:
        parts.append(context.broadcast(tuple((p, tuple(sorted(i))) for p, i in sorted(found.items()))))

    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        for pattern in windows(_words(text), size):
            if pattern not in found:
                if found and held + len(pattern) > MOST_CHARACTERS:
                    share()
                    found, held = {}, 0
                held += len(pattern)
            found.setdefault(pattern, set()).add(str(item))
    if found or not parts:
        share()
    return parts


def _summary(text: str | None, words: list[bytes], hit: np.ndarray, items: set, least: int) -> dict:
    n = int(hit.sum())
    return {"n_words": len(words), "n_hit": n, "n_items": len(items),
            "items_sha256": hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
            "contaminated": n > 0 and least * n >= len(words), "passages": _passages(text, hit) if n else []}


def _search(text: Column, part: Broadcast) -> Column:
    """The runs of words, first and past the last, and the items that one part finds in a text."""
    def scan(column: pa.Array) -> pa.Array:
        rows, machine = [], _automaton(part.value)
        for text in column:
            hit, items = _places(_words(text.as_py()), part.value, machine)
            edges = np.flatnonzero(np.diff(np.r_[0, hit.astype(np.int8), 0]))
            rows.append({"runs": edges.tolist(), "items": sorted(items)})
        return pa.array(rows, pa.struct([("runs", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]))
    return F.arrow_udf(scan, "runs array<long>, items array<string>")(text)


def contamination(docs: DataFrame, parts: list[Broadcast], minimum_share: float = 0.05) -> DataFrame:
    """What each row of ``docs`` (text) holds of a benchmark: (doc, found).

    ``doc`` is the row itself, and ``found`` is described in ``find_contamination``.
    """
    least = round(1 / minimum_share)

    def scan(column: pa.Array) -> pa.Array:
        rows, machine = [], _automaton(parts[0].value)
        for text in column:
            text = text.as_py()
            words = _words(text)
            rows.append(_summary(text, words, *_places(words, parts[0].value, machine), least))
        return pa.array(rows, _FOUND)

    def unite(column: pa.Array, runs: pa.Array, items: pa.Array) -> pa.Array:
        rows = []
        for text, edges, names in zip(column, runs, items):
            text, edges = text.as_py(), edges.as_py() or []
            words = _words(text)
            hit = np.zeros(len(words), bool)
            for start, end in zip(edges[::2], edges[1::2]):
                hit[start:end] = True
            rows.append(_summary(text, words, hit, set(names.as_py() or []), least))
        return pa.array(rows, _FOUND)

    doc = F.struct("*").alias("doc")
    if len(parts) == 1:
        return docs.select(doc, F.arrow_udf(scan, _FOUND_TYPE)("text").alias("found"))
    # Each task searches for one part, so that a worker holds one automaton at a time.
    rows = docs.select(doc, F.monotonically_increasing_id().alias("row")).checkpoint()
    hits = reduce(DataFrame.union, [rows.select("row", _search(F.col("doc.text"), part).alias("hit")) for part in parts])
    hits = (hits.where(F.size("hit.items") > 0).groupBy("row")
            .agg(F.flatten(F.collect_list("hit.runs")).alias("runs"), F.flatten(F.collect_list("hit.items")).alias("items")))
    return rows.join(hits, "row", "left").select("doc", F.arrow_udf(unite, _FOUND_TYPE)("doc.text", "runs", "items").alias("found"))


_FOUND_TYPE = ("n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
               "passages array<struct<start: long, end: long>>")
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()), ("items_sha256", pa.string()),
                    ("contaminated", pa.bool_()), ("passages", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def find_contamination(docs: DataFrame, benchmark: DataFrame, minimum_share: float = 0.05) -> DataFrame:
    """Benchmark passages in ``docs`` (doc_id, text): one row per document.

    Words are runs of letters and digits, A-Z read as a-z.  Returns doc_id,
    n_words, n_hit (words inside a passage), n_items, items_sha256 (of the item
    ids in string order, comma-joined), contaminated (some words hit, and at
    least ``minimum_share`` of all) and passages (offsets in the original text).
    A null or wordless text has no words and is clean.  Other columns are ignored.
    """
    found = contamination(docs.select("doc_id", "text"), share_patterns(benchmark), minimum_share)
    return found.select("doc.doc_id", "found.*")
