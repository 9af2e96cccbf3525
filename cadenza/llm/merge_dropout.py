"""Varied subword segmentations by keyed merge-dropout.

A byte-pair vocabulary merges a word's characters pair by pair, best merge first.
Here every merge taken from the agenda may be skipped: a hash of the seed, the
document, the word's place in it and the merge's number decides, so a run can be
repeated exactly.  The same word is cut differently from place to place, and every cut
decodes to the same text.

All words of about one length are merged side by side: one matrix holds their pieces,
another what each neighbouring pair would become, and a step takes the best merge of
every word at once.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.words import mix

LENGTHS = (3, 5, 7, 9, 12, 16, 24, 48)  # characters of the words merged side by side
ROWS = 8192                             # words in one matrix
_SPACE = "\u2581"       # how vocabularies write a space
_LITERAL = "\udc81"     # stands for that character where the source itself holds it
_NONE = np.int32(2 ** 31 - 1)
_PAD = -1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Pieces and their merges.  A piece's symbol is its place in the order of merges."""

    pieces: dict[str, int]     # id of each piece
    of_byte: list[int]         # id of each byte
    symbols: dict[str, int]    # pieces, and then single characters that only occur in longer ones
    ids: np.ndarray            # id of each symbol that is a piece
    characters: np.ndarray     # symbol of each code point; those in no piece count down from -2
    pairs: np.ndarray          # hash table of mergeable pairs of symbols
    merged: np.ndarray         # and the symbols that they become


def _slot(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * _SPREAD) >> np.uint64(40)).astype(np.int64) & (size - 1)


def load_vocabulary(spark: SparkSession, model_file: str) -> Broadcast:
    """A SentencePiece byte-pair model's pieces and merges, shared with all workers."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_file)
    size = range(model.get_piece_size())
    pieces = {model.id_to_piece(i): i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    of_byte = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
    if len(of_byte) < 256 or any("\n" in p or _SPACE in p.lstrip(_SPACE) for p in pieces):
        raise ValueError("the vocabulary must have all bytes, and no piece that spans words or lines")
    ranked = sorted(pieces, key=lambda p: -model.get_score(pieces[p]))
    symbols = {p: k for k, p in enumerate(ranked)}
    for c in sorted(set("".join(ranked)) - symbols.keys()):
        symbols[c] = len(symbols)
    found = [(symbols[p[:i]] << 32 | symbols[p[i:]], k) for k, p in enumerate(ranked) for i in range(1, len(p))
             if p[:i] in symbols and p[i:] in symbols]
    keys, merged = (np.array(x, np.int64) for x in zip(*found))
    table = np.full(1 << (4 * len(keys)).bit_length(), -1)
    becomes = np.full(len(table), _NONE, np.int32)
    at = _slot(keys, len(table))
    while len(keys):  # of those that want one place, all but one go on to the next
        free = table[at] < 0
        table[at[free]] = keys[free]
        won = table[at] == keys
        becomes[at[won]] = merged[won]
        keys, merged, at = keys[~won], merged[~won], (at[~won] + 1) & (len(table) - 1)
    characters = -2 - np.arange(0x110000, dtype=np.int32)
    for c, k in symbols.items():
        if len(c) == 1:
            characters[ord(c)] = k
    return spark.sparkContext.broadcast(Vocabulary(
        pieces, [of_byte[b] for b in range(256)], symbols, np.array([pieces[p] for p in ranked], np.int64), characters, table, becomes))


def segment(word: str, rank, skipped=()) -> tuple[list[str], int]:
    """A word's pieces, and how many merges were decided on; the usual ones if none is ``skipped``.

    ``rank`` gives a piece's place in the order of merges, or None.  The agenda
    holds possible merges as rank and place in one number, smallest first.
    """
    n = len(word)
    parts: list = list(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    agenda = [r << 32 | i for i, r in enumerate(map(rank, map(str.__add__, parts, parts[1:]))) if r is not None]
    heapify(agenda)
    decided = 0
    while agenda:
        merge = heappop(agenda)
        i = merge & 0xFFFFFFFF
        j = after[i]
        if parts[i] is None or j >= n or rank(merged := parts[i] + parts[j]) != merge >> 32:
            continue  # an earlier merge has taken one of its parts
        decided += 1
        if decided - 1 in skipped:
            continue
        parts[i], parts[j] = merged, None
        j = after[i] = after[j]
        if j < n:
            before[j] = i
            if (r := rank(merged + parts[j])) is not None:
                heappush(agenda, r << 32 | i)
        if (j := before[i]) >= 0 and (r := rank(parts[j] + merged)) is not None:
            heappush(agenda, r << 32 | j)
    return [p for p in parts if p is not None], decided


def _pairs(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The symbols that neighbouring symbols merge into; _NONE where they do not."""
    keys = left.astype(np.int64) << 32 | right.astype(np.int64)
    keys[(left < 0) | (right < 0)] = -2
    at = _slot(keys, len(vocabulary.pairs))
    there = vocabulary.pairs[at]
    out = np.where(there == keys, vocabulary.merged[at], _NONE)
    open_ = np.flatnonzero((there != keys) & (there >= 0) & (keys >= 0))
    while len(open_):
        at[open_] = (at[open_] + 1) & (len(vocabulary.pairs) - 1)
        there, wanted = vocabulary.pairs[at[open_]], keys[open_]
        out[open_] = np.where(there == wanted, vocabulary.merged[at[open_]], _NONE)
        open_ = open_[(there != wanted) & (there >= 0)]
    return out


def _skips(places: np.ndarray, decisions: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the words at ``places`` skip their merges of these numbers."""
    return (mix(places + decisions * _SPREAD) >> np.uint64(11)).astype(np.float64) < dropout * 2.0 ** 53


def _merge(parts: np.ndarray, places: np.ndarray, vocabulary: Vocabulary, dropout: float) -> np.ndarray:
    """The final symbols of words given as columns of symbols; _PAD where there is none.

    A merged pair stays at its first place, and every place knows the next and the
    last one in use.  The row behind all others stands for no place.
    """
    width, n = parts.shape
    done, words = np.full((width, n), _PAD, np.int32), np.arange(n)
    parts = np.concatenate([parts, np.full((1, n), _PAD, np.int32)])
    place = np.arange(width + 1, dtype=np.int32)[:, None]
    after, before = (np.repeat(x, n, 1) for x in (np.minimum(place + 1, width), np.where(place > 0, place - 1, width)))
    # What each place and the next become, with the place in the last bits: the least goes first.
    into = np.full((width + 1, n), _NONE)

    def look(at, column):
        """Find anew what the symbols at these places and the next ones become."""
        here, n = at * into.shape[1] + column, into.shape[1]
        new = _pairs(parts.ravel()[here], parts.ravel()[after.ravel()[here] * n + column], vocabulary)
        into.ravel()[here] = np.where(new == _NONE, _NONE, new << 6 | at.astype(np.int32))

    for k in range(width - 1):
        look(np.full(n, k), np.arange(n))
    decision = np.zeros(1, np.uint64)
    while True:
        best = np.minimum.reduce(into[:-1], axis=0)
        busy = np.flatnonzero(best != _NONE)
        if len(busy) < 0.7 * len(best) or not len(busy):
            done[:, words] = parts[:-1]
            if not len(busy):
                return done
            words, places, best = words[busy], places[busy], best[busy]
            parts, after, before, into = (np.ascontiguousarray(x[:, busy]) for x in (parts, after, before, into))
            busy = np.arange(len(busy))
        n = len(best)
        at = (best[busy] & 63).astype(np.int64)
        into.ravel()[at * n + busy] = _NONE
        take = ~_skips(places[busy], decision, dropout)
        decision += np.uint64(1)
        at, column = at[take], busy[take]
        here = at * n + column
        second = after.ravel()[here].astype(np.int64) * n + column
        third = after.ravel()[second]
        parts.ravel()[here] = best[column] >> 6
        parts.ravel()[second] = _PAD
        into.ravel()[second] = _NONE
        after.ravel()[here] = third
        before.ravel()[third.astype(np.int64) * n + column] = at
        look(at, column)
        look(before.ravel()[here].astype(np.int64), column)


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' characters as code points, with spaces as vocabularies write them, and their ends."""
    parts = [_SPACE + t.replace(_SPACE, _LITERAL).replace(" ", _SPACE) if t else "" for t in texts]
    points = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return points, np.cumsum([0] + [len(p) for p in parts])


def _as_bytes(points: np.ndarray, of_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte ids of characters without a piece, and how many each has."""
    encoded = [chr(c).replace(_LITERAL, _SPACE).encode() for c in points.tolist()]
    return of_byte[np.frombuffer(b"".join(encoded), np.uint8)], np.array([len(e) for e in encoded], np.int64)


def _encode(texts: pa.Array, keys: pa.Array, vocabulary: Vocabulary, dropout: float) -> pa.Array:
    points, ends = _characters(texts.to_pylist())
    symbols = vocabulary.characters[points]
    space, line = points == ord(_SPACE), points == 10
    begins = line.copy()
    begins[1:] |= line[:-1] | space[1:] & ~space[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(begins)
    sizes = np.diff(np.r_[starts, len(points)])
    first = np.searchsorted(starts, ends)
    counts = np.diff(first)
    number = np.arange(len(starts)) - np.repeat(first[:-1], counts)
    places = mix(np.repeat(keys.to_numpy().view(np.uint64), counts) + mix(number.astype(np.uint64) + np.uint64(1)))

    cuts: list[tuple[np.ndarray, np.ndarray]] = []  # words and their symbols
    shorter = 0
    for width in LENGTHS:
        words = np.flatnonzero((sizes > shorter) & (sizes <= width))
        shorter = width
        for k in range(0, len(words), ROWS):
            part = words[k:k + ROWS]
            at = starts[part] + np.arange(width)[:, None]
            rows = np.where(np.arange(width)[:, None] < sizes[part], symbols[np.minimum(at, len(points) - 1)], np.int32(_PAD))
            cuts.append((part, _merge(rows, places[part], vocabulary, dropout).T))
    for word in np.flatnonzero(sizes > LENGTHS[-1]).tolist():
        text = "".join(map(chr, points[starts[word]:starts[word] + sizes[word]].tolist()))
        skipped = np.flatnonzero(_skips(places[word], np.arange(3 * len(text), dtype=np.uint64), dropout))
        pieces = segment(text, lambda p: r if (r := vocabulary.symbols.get(p, len(vocabulary.ids))) < len(vocabulary.ids) else None,
                         set(skipped.tolist()))[0]
        cuts.append((np.array([word]), np.array([[vocabulary.symbols.get(p, -2 - ord(p[0])) for p in pieces]], np.int32)))

    lengths = np.zeros(len(starts), np.int64)
    for words, rows in cuts:
        lengths[words] = (rows != _PAD).sum(1)
    offsets = np.cumsum(lengths) - lengths
    flat = np.empty(lengths.sum(), np.int32)
    for words, rows in cuts:
        full = rows != _PAD
        flat[(offsets[words][:, None] + np.cumsum(full, 1) - 1)[full]] = rows[full]
    piece_ends = np.r_[0, np.cumsum(lengths)][first]

    plain = (flat >= 0) & (flat < len(vocabulary.ids))
    ids = vocabulary.ids[np.where(plain, flat, 0)]
    if not plain.all():
        names = list(vocabulary.symbols)
        odd = np.flatnonzero(~plain)
        found, many = _as_bytes(np.array([-2 - x if x < 0 else ord(names[x]) for x in flat[odd].tolist()]), np.array(vocabulary.of_byte))
        width = np.ones(len(flat), np.int64)
        width[odd] = many
        ids = np.repeat(ids, width)
        ids[np.repeat(~plain, width)] = found
        piece_ends = np.r_[0, np.cumsum(width)][piece_ends]
    return pa.ListArray.from_arrays(pa.array(piece_ends.astype(np.int32)), pa.array(ids.astype(np.int32)), mask=texts.is_null())


def encode_pieces(text: Column, key: Column, vocabulary: Broadcast, dropout: float = 0.1, seed: int = 0) -> Column:
    """A text's piece ids, array<int>; ``key`` and each word's place decide how it is cut.

    The same text, key and seed always give the same ids.  A null text has null
    ids and an empty one none.  Every text decodes to itself.
    """
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        parts = [_encode(texts.slice(k, 250), keys.slice(k, 250), vocabulary.value, dropout) for k in range(0, len(texts), 250)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # So marked, Spark does not run it again for each use of its result.
    return encode.asNondeterministic()(text, F.xxhash64(F.lit(seed), key))


def decode_pieces(ids: Column, vocabulary: Broadcast) -> Column:
    """The text of piece ids; null ids give null."""
    table: list[bytes] = []

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        if not table:
            pieces, of_byte = vocabulary.value.pieces, vocabulary.value.of_byte
            table.extend([b""] * (max(*of_byte, *pieces.values()) + 1))
            for piece, i in pieces.items():
                table[i] = piece.replace(_SPACE, " ").encode()
            for byte, i in enumerate(of_byte):
                table[i] = bytes([byte])
        return pa.array([None if x is None else b"".join(map(table.__getitem__, x))[1:] for x in column.to_pylist()],
                        pa.binary()).cast(pa.string())
    return decode(ids)
