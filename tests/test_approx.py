"""Approximate sketches stay within their stated error against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.functions.credits import credit_names
from cadenza.operators import approx as X
from cadenza.sources.tables import read_tracks, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tracks(request, spark, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return read_tracks(spark, table_path(str(path), "tracks"))


def _check_top(approx, credits, k=10):
    exact = {r["artist"]: r["n"] for r in credits.groupBy("artist").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = [(r["artist"], r["n_songs_est"]) for r in approx.collect()]
    assert len(got) == min(k, len(exact))
    for artist, est in got:
        assert abs(est - exact[artist]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    must = {a for a, n in exact.items() if n > kth + 0.002 * total}
    assert must <= {a for a, _ in got}
    assert [e for _, e in got] == sorted((e for _, e in got), reverse=True)


def test_top_artists(tracks):
    credits = tracks.select(F.explode(credit_names("artists")).alias("artist"))
    _check_top(X.approx_top_artists(tracks), credits)


def test_top_popular_artists(tracks):
    kept = tracks.where("popularity IS NOT NULL AND popularity <> 0")
    credits = kept.select(F.explode(credit_names("artists")).alias("artist"))
    _check_top(X.approx_top_popular_artists(tracks), credits)


def test_distinct_artists_by_year(tracks):
    credits = tracks.select("year", F.explode(credit_names("artists")).alias("artist"))
    exact = {r[0]: r[1] for r in credits.groupBy("year").agg(F.countDistinct("artist")).collect()}
    got = {r["year"]: r["n_artists_est"] for r in X.approx_distinct_artists_by_year(tracks).collect()}
    assert got.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(got[year] - n) <= (1 if n < 100 else 0.02 * n)
