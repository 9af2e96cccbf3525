"""The tree of shared beginnings against one built node by node, on made-up conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from cadenza.llm import prefix_trie as P

SCHEMA = "conv_id long, depth string, turns array<struct<role: string, text: string>>"


def plain_trie(conversations):
    """conv_id and turns -> {(smallest conversation, depth): the other columns}."""
    members, ends = {}, {}
    for c, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
        ends.setdefault(path, []).append(c)
    children = {p: 0 for p in members}
    for p in members:
        if p:
            children[p[:-1]] += 1
    leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()) for p, m in members.items())


def _conversations(r, n):
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["", "a", "é😀", "long text " * 3, None]))
    heads = [[turn() for _ in range(r.randint(0, 6))] for _ in range(5)]
    out = [(k, r.choice(heads)[:r.randint(0, 6)] + [turn() for _ in range(r.choice([0, 0, 1, 3]))]) for k in range(n)]
    return out + [(n + k, heads[0]) for k in range(n // 2)] + [(2 * n, None), (-3, []), (2 * n + 1, [("user", str(k)) for k in range(300)])]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("cells, shards", [(1, 1), (40, 7), (1 << 20, 1), (1 << 20, 16)])
def test_nodes_equal_a_plain_tree(spark, monkeypatch, cells, shards):
    monkeypatch.setattr(P, "CELLS", cells)
    conversations = _conversations(random.Random(cells + shards), 120)
    df = spark.createDataFrame([(c, "clash", t) for c, t in conversations] + [(None, "x", [("user", "a")])], SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        assert _rows(P.prefix_trie(df)) == plain_trie(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_only_empty_or_no_conversations(spark):
    df = spark.createDataFrame([(7, None, []), (5, None, None)], SCHEMA)
    assert _rows(P.prefix_trie(df)) == plain_trie([(7, []), (5, [])])
    assert P.prefix_trie(df.where("false")).count() == 0
