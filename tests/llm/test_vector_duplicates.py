"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.llm.vector_duplicates import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, node string, n_links double"


def _brute(vectors):
    """vec_id -> (n_links, component_id, kept) from the cosines of all pairs."""
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], np.float64)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = x @ x.T >= 0.95
    component = ids.copy()
    while True:
        new = np.where(linked, component[:, None], component.max()).min(0)
        if (new == component).all():
            return {int(i): (int(n) - 1, int(c), i == c) for i, n, c in zip(ids, linked.sum(0), component)}
        component = new


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(6)
    base = r.normal(size=(1500, 24))
    pairs = base[:200] + 0.1 * r.normal(size=(200, 24))
    crowd = base[300] + 0.12 * r.normal(size=(1300, 24))       # larger than one block of comparisons
    chain = [base[400]]
    for _ in range(40):                                        # each is near the next one only
        chain.append(chain[-1] + 0.22 * r.normal(size=24))
    copies = np.repeat(base[500:503], [1, 2, 300], 0)
    scaled = base[600:620] * r.uniform(0.01, 100, (20, 1))
    x = np.concatenate([base, pairs, crowd, chain, copies, scaled]).astype(np.float32)
    return dict(zip(r.permutation(len(x)).tolist(), x))


def test_links_and_groups_equal_all_pairs(spark, vectors):
    odd = {9001: None, 9002: [0.0] * 24, 9003: [1.0] * 23 + [None], 9004: [float("nan")] * 24, 9005: [float("inf")] * 24, 9006: [1.0], 9007: []}
    rows = [(k, v if v is None or isinstance(v, list) else v.tolist(), "x", 0.5) for k, v in (vectors | odd).items()]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(df).collect()}
    want = _brute(vectors) | {k: (0, k, True) for k in odd}
    assert got == want


def test_one_link_joins_two_dense_groups(spark):
    """The ends of the only link each have more near duplicates than a list holds."""
    degrees = [0.0, *(-0.5 - 0.01 * k for k in range(12)), 18.15, *(18.65 + 0.01 * k for k in range(12)), 90.0]
    angles = np.radians(degrees)
    vectors = dict(enumerate(np.stack([np.cos(angles), np.sin(angles)], 1).astype(np.float32)))
    want = _brute(vectors)
    assert want[0] == (13, 0, True) and want[13] == (13, 0, False) and want[1] == (12, 0, False)
    df = spark.createDataFrame([(k, v.tolist(), "x", 0.5) for k, v in vectors.items()], SCHEMA)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vector_groups(df).collect()} == want


def test_empty_and_tiny_tables(spark):
    df = spark.createDataFrame([(3, [1.0, 2.0], "x", 0.0)], SCHEMA)
    assert [tuple(r) for r in near_vector_groups(df).collect()] == [(3, 0, 3, True)]
    assert near_vector_groups(df.where("false")).count() == 0
