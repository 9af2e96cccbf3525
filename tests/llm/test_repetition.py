"""Periodic runs against a plain search, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cadenza.llm.repetition import SquareCatcher, find_runs, find_repetition, repetition_summary


def plain_runs(words, shortest=24, times=3):
    """All runs by trying every period at every place."""
    n, found = len(words), {}
    for q in range(1, n // times + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            begin = i
            while i < n and words[i] == words[i - q]:
                i += 1
            run = (begin - q, i - begin + q)
            if run[1] >= max(shortest, times * q):
                found.setdefault(run, q)
    return sorted((s, length, q) for (s, length), q in found.items())


def _text(r):
    words = []
    for _ in range(r.randint(1, 6)):
        if r.random() < 0.5:
            words += [r.choice("abcdefgh") + str(r.randint(0, r.choice([1, 9, 999]))) for _ in range(r.randint(0, 60))]
        else:
            unit = [r.choice("ab") for _ in range(r.randint(1, 40))]
            words += (unit * 9)[:r.randint(len(unit), 9 * len(unit))]
    return words


def test_runs_equal_a_plain_search():
    r = random.Random(5)
    for _ in range(1500):
        words = _text(r)
        assert find_runs([w.encode() for w in words]) == plain_runs(words), words


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=120), st.integers(1, 30))
def test_appending_in_parts_finds_the_same(words, size):
    ids = np.array([ord(w) for w in words], np.int64)
    catcher = SquareCatcher()
    for k in range(0, len(ids), size):
        catcher.append(ids[k:k + size])
        assert catcher.runs() == plain_runs(words[:k + size])


def test_long_texts():
    ids = np.tile(np.arange(1000), 1200)
    catcher = SquareCatcher()
    for k in range(0, len(ids), 50_000):
        catcher.append(ids[k:k + 50_000])
    assert catcher.runs() == [(0, 1_200_000, 1000)]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(8)
    texts = [" \n".join(_text(r)) for _ in range(60)] + [None, "", " \t\n", "one", "a " * 50, "A a " * 20, "é ß x " * 15]
    return spark.createDataFrame([(k, t, k) for k, t in enumerate(texts + texts[:2])], "doc_id long, text string, runs long").repartition(3)


def test_documents(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: r for r in repetition_summary(docs).collect()}
    assert len(got) == len(texts)
    for k, text in texts.items():
        words = (text or "").encode().split()
        runs = plain_runs(words)
        drop = {i for s, length, q in runs for i in range(s + q, s + length)}
        digest = lambda b: hashlib.sha256(b).hexdigest()
        row = got[k]
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == digest("".join(f"{s},{length},{q}\n" for s, length, q in sorted(runs, key=lambda x: (x[0], x[2]))).encode())
        assert row.collapsed_sha256 == digest(b" ".join(w for i, w in enumerate(words) if i not in drop))
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None, None, None))
        assert (row.start, row.length, row.period) == best
        assert row.exponent_milli == (None if not runs else 1000 * best[1] // best[2])
    assert find_repetition(docs.where("false")).count() == 0
