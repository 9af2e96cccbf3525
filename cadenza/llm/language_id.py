"""Language identification by cross-parsing against labelled text.

A suffix automaton of each language's sample text accepts every substring of that
sample.  A document is cut greedily into the longest phrases that occur in the
sample; the language that needs the fewest phrases explains it best.

Each automaton becomes a dense table of next states, in which a missing
transition starts a new phrase, so all documents of a batch advance together, one
letter at a time, with NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import text_bytes

SAMPLE_TEXTS = 128    # texts per language that a model learns from
SAMPLE_LETTERS = 300  # letters of the passage taken from each of them
STRETCH = 256         # letters parsed in one go; longer documents are parsed in stretches
UNKNOWN = "und"

# Letters by byte: A-Z as a-z, bytes of non-ASCII characters as they are, all else a gap.
_FOLD = np.zeros(256, np.uint8)
_FOLD[0x61:0x7B] = _FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def _letters(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes with each run of gaps as one zero, and the rows' offsets in them."""
    folded = _FOLD[data]
    keep = np.r_[False, folded[1:] > 0] | np.r_[True, folded[:-1] > 0] if len(data) else np.zeros(0, bool)
    return folded[keep], np.r_[0, np.cumsum(keep)][rows]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton of all substrings of ``text``."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return moves


def _table(text: bytes, symbol: np.ndarray, width: int) -> np.ndarray:
    """Next states as offsets into the table itself; ``~state`` where a phrase begins.

    The last symbol stands for padding and changes nothing.
    """
    moves = suffix_automaton(text)
    begin = np.zeros(width, np.int64)
    for c, to in moves[0].items():
        begin[symbol[c]] = to * width
    table = np.tile(~begin, (len(moves), 1))
    for state, out in enumerate(moves):
        for c, to in out.items():
            table[state, symbol[c]] = to * width
    table[:, -1] = np.arange(len(moves)) * width
    return table.astype(np.int32).ravel()


def learn_languages(labelled: DataFrame) -> Broadcast:
    """A model from ``labelled`` (doc_id, text, lang), shared with all workers.

    It learns from at most SAMPLE_TEXTS texts per language, spread over all of
    them by a hash of the text.  Each gives a passage of SAMPLE_LETTERS letters from
    any place in it, also by that hash.  Rows without text or language are left out.
    """
    spark = labelled.sparkSession
    spread = F.xxhash64("text")
    reach = 4 * SAMPLE_LETTERS  # characters that hold enough letters in nearly every text
    begin = (1 + F.pmod(F.shiftright(spread, 16), F.greatest(F.length("text") - reach, F.lit(0)) + 1)).cast("int")
    sample = (labelled.where("text is not null and lang is not null")
              .groupBy("lang", F.pmod(spread, F.lit(SAMPLE_TEXTS)).alias("part"))
              .agg(F.min(F.struct(spread.alias("at"), F.substring("text", begin, F.lit(reach)).alias("text"))).alias("one"))
              .select("lang", "part", "one.text").orderBy("lang", "part").toPandas())
    texts = {}
    for lang, rows in sample.groupby("lang", sort=True):
        parts = []
        for text in rows["text"]:
            data, ends = text_bytes(pa.array([text]))
            parts.append(_letters(data, ends)[0][:SAMPLE_LETTERS].tobytes())
        texts[lang] = b"\0".join(parts)
    used = sorted(set(b"".join(texts.values())) | {0})
    symbol = np.full(256, len(used), np.int64)  # letters of no sample share a symbol that never continues a phrase
    symbol[used] = np.arange(len(used))
    width = len(used) + 2
    return spark.sparkContext.broadcast((list(texts), [_table(t, symbol, width) for t in texts.values()],
                                         symbol.astype(np.uint8), width))


def count_phrases(letters: np.ndarray, rows: np.ndarray, model: tuple) -> np.ndarray:
    """Phrases that each row needs in each language (rows x languages)."""
    _, tables, symbol, width = model
    sizes = np.diff(rows)
    pieces = -(-sizes // STRETCH)
    row = np.repeat(np.arange(len(sizes)), pieces)
    at = rows[:-1][row] + STRETCH * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    symbols = np.r_[symbol[letters], np.full(STRETCH, width - 1, np.uint8)]
    out = np.zeros((len(sizes), len(tables)))
    for k in range(0, len(row), 8192):
        begin, own = at[k:k + 8192], row[k:k + 8192]
        place = begin + np.arange(STRETCH)[:, None]
        steps = np.where(place < rows[1:][own], symbols[place], width - 1).astype(np.int32)
        for j, table in enumerate(tables):
            state, phrases = np.zeros(len(begin), np.int32), np.ones(len(begin), np.int32)
            for step in steps:
                state = table[state + step]
                new = state >> 31
                phrases -= new
                state ^= new
            out[:, j] += np.bincount(own, phrases, len(sizes))
    return out


def language(text: Column, model: Broadcast) -> Column:
    """The language of a text as a struct: lang_pred, and score from 0 to 1.

    The score is the share of phrases saved against the second-best language
    (1 if only one is known).  A null text or one without letters is ``und``
    with score 0.  Equal counts go to the language first in order of name.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for k in range(0, len(column), 1000):
            part = column.slice(k, 1000)
            data, rows = text_bytes(part)
            letters, ends = _letters(data, rows)
            plain = np.r_[0, np.cumsum((letters > 0) & (letters < 0x80))]
            known = plain[ends[1:]] > plain[ends[:-1]]
            for i in np.flatnonzero(~known & (np.diff(ends) > 1) | ~known & (np.diff(rows) > 0)):
                known[i] = any(c.isalpha() for c in part[int(i)].as_py())
            counts = count_phrases(letters, ends, model.value)
            if not counts.shape[1]:
                known[:] = False
                counts = np.ones((len(part), 1))
            ranked = np.sort(counts, axis=1)
            best = counts.argmin(1)
            score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1) if counts.shape[1] > 1 else np.ones(len(part))
            names += [model.value[0][b] if ok else UNKNOWN for b, ok in zip(best, known)]
            scores += np.where(known, score, 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])
    # So marked, Spark calls it once a row, however often the result is used.
    return identify.asNondeterministic()(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every document of ``docs`` (doc_id, text), learned from ``labelled``.

    Returns doc_id, lang_pred and score, one row per document; see ``language``.
    """
    return (docs.select("doc_id", language(F.col("text"), learn_languages(labelled)).alias("found"))
            .select("doc_id", "found.lang_pred", "found.score"))
