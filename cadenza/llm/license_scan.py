"""Licence notices in documents: an exact set-similarity join with templates.

A template is a set of words.  A block of text matches if it holds enough of them.
Template words are ordered by how many documents use them, rarest first; a block
that holds enough words must hold one of the first few, so only the surroundings
of those rare words are compared.  The template side is a fixed short list, which
every task holds, and the document side is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import ALPHANUMERIC, small_batches, text_bytes, word_hashes, word_spans

# Phrases that name a licence outright.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Notices as commonly written, and opening paragraphs of the licences.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
               "http www apache org licenses license 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
]


def _hashes(words: list[str]) -> np.ndarray:
    data, rows = text_bytes(pa.array(words))
    return word_hashes(data, rows[:-1], rows[1:])


def _split(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes, and each row's first word."""
    data, rows = text_bytes(column)
    starts, ends, first = word_spans(data, rows, ALPHANUMERIC)
    return word_hashes(data, starts, ends), first


def _lookup(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted ``known``, or -1."""
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _document_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How many documents hold each of the given words."""
    def count(batches):
        total = np.zeros(len(words), np.int64)
        for batch in small_batches(batches):
            hashes, first = _split(batch["text"])
            found = _lookup(hashes, words)
            at = np.flatnonzero(found >= 0)
            row = np.searchsorted(first, at, "right") - 1
            total += np.bincount(np.unique(row * len(words) + found[at]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    out = np.zeros(len(words), np.int64)
    for word, n in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


def _stretches(found: list, at: list, start: int, stop: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """For each word, the shortest stretch up to it with all different words in reach: (first, last, words)."""
    held: dict[int, int] = {}
    i = start
    for j in range(start, stop):
        held[found[j]] = held.get(found[j], 0) + 1
        while at[j] - at[i] >= reach or held[found[i]] > 1:
            held[found[i]] -= 1
            if not held[found[i]]:
                del held[found[i]]
            i += 1
        yield i, j, len(held)


def blocks(found: np.ndarray, at: np.ndarray, template: np.ndarray, rare: set, minimum: float) -> list[tuple[int, int, float]]:
    """Stretches of a document that match a template: (first word, last word, share).

    ``found`` are the template words of a document and ``at`` their places.  A
    stretch is at most half as long again as the template.  Those given are as many
    as there can be without overlap, each with as much of the template as it can hold.
    """
    size, need = len(template), math.ceil(minimum * len(template) - 1e-9)
    reach = math.ceil(1.5 * size)
    own = np.isin(found, template)
    found, at = found[own], at[own]
    marks = at[np.isin(found, list(rare))]
    # Every match holds a rare word, so only the words around these can belong to one.
    near = np.searchsorted(marks, at - reach, "right") < np.searchsorted(marks, at + reach)
    found, at = found[near].tolist(), at[near].tolist()

    # Taking the match that begins last, again and again from the end, finds the most
    # and shows where each must end to leave room for those after it.
    starts, seen = [len(at)], 0
    back, places = found[::-1], [-p for p in reversed(at)]
    while match := next((s for s in _stretches(back, places, seen, len(at), reach) if s[2] >= need), None):
        seen = match[1] + 1
        starts.append(len(at) - seen)
    out, start = [], 0
    for stop in starts[-2::-1]:
        i, j, n = max(_stretches(found, at, start, stop, reach), key=lambda s: (s[2], at[s[0]] - at[s[1]]))
        out.append((at[i], at[j], n / size))
        start = j + 1
    return out


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, minimum: float = 0.9) -> DataFrame:
    """Licence phrases and notices in ``docs`` (doc_id, text): one row per document.

    Words are runs of letters and digits, A-Z read as a-z.  Returns doc_id,
    n_words, n_base (places of an outright phrase), first_word and last_word
    (their first and last place, else null), base_labels and labels (those of the
    phrases, and of phrases and notices, comma-joined), score (the best share of a
    template's words found in one block, 1 for a phrase) and blocks.  A null text
    has no words.  Other columns are ignored.
    """
    names, phrases = list(PHRASES), [_hashes(p.split()) for p in PHRASES.values()]
    sets = [np.unique(_hashes(text.split())) for _, text in templates]
    words = np.unique(np.concatenate([*sets, *phrases]))
    rank = np.lexsort((words, _document_counts(docs, words)))
    place = np.empty(len(words), np.int64)
    place[rank] = np.arange(len(words))
    # Templates as places in the order of rarity; the prefix that every match must touch.
    ordered = [np.sort(place[np.searchsorted(words, s)]) for s in sets]
    prefixes = [set(t[:len(t) - math.ceil(minimum * len(t) - 1e-9) + 1].tolist()) for t in ordered]
    phrases = [place[np.searchsorted(words, p)] for p in phrases]
    telling = np.isin(np.arange(len(words)), [w for p in prefixes for w in p] + [p.min() for p in phrases])
    named = [label for label, _ in templates]

    def scan(batches):
        for batch in small_batches(batches):
            hashes, first = _split(batch["text"])
            found = _lookup(hashes, words)
            found = np.where(found >= 0, place[found], -1)
            marked = np.flatnonzero((found >= 0) & telling[found])
            rows = [{"n_words": int(n), "n_base": 0, "base_labels": "", "labels": "", "score": 0.0, "blocks": []}
                    for n in np.diff(first)]
            for r in np.unique(np.searchsorted(first, marked, "right") - 1).tolist():
                own = found[first[r]:first[r + 1]]
                at = np.flatnonzero(own >= 0)
                places, base, labels, matches = [], set(), set(), []
                for name, phrase in zip(names, phrases):
                    if len(own) >= len(phrase):
                        hit = np.flatnonzero(np.logical_and.reduce(
                            [own[k:len(own) - len(phrase) + 1 + k] == w for k, w in enumerate(phrase)]))
                        if len(hit):
                            places += hit.tolist()
                            base.add(name)
                present = set(own[at].tolist())
                for label, template, rare in zip(named, ordered, prefixes):
                    if not rare.isdisjoint(present):
                        for a, b, share in blocks(own[at], at, template, rare, minimum):
                            matches.append({"label": label, "first_word": int(a), "last_word": int(b), "share": share})
                            labels.add(label)
                rows[r] |= {"n_base": len(places), "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)),
                            "score": 1.0 if places else max((m["share"] for m in matches), default=0.0), "blocks": matches}
                if places:
                    rows[r] |= {"first_word": min(places), "last_word": max(places)}
            table = pa.RecordBatch.from_pylist(rows, schema)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *table.columns], ["doc_id", *schema.names])

    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])
    schema = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("blocks", pa.list_(match))])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, blocks array<struct<label: string, first_word: long, last_word: long, share: double>>")
