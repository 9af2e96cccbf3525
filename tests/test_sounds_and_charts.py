"""Yearly charts, closest genres and length quantiles against plain versions."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators.approx import duration_quantiles_by_year
from cadenza.operators.nearest_genre import _closest, track_genres
from cadenza.operators.releases import yearly_top_songs
from cadenza.schemas import FEATURE_CANDIDATES
from tests.conftest import genres_df, track, tracks_df


def test_charts_list_a_song_once_a_year(spark):
    rows = [track("r1", "['Ann', 'Bo']", name="Night  Train", popularity=70), track("r2", "['bo', 'ANN']", name="night train", popularity=80),
            track("r0", "['bo', 'ANN']", name="night train", popularity=80), track("r3", "['Ann', 'Bo']", name="Night Train", popularity=9, year=2001),
            track("x", "['X']", popularity=80), track("n1", "['X']", name=None, popularity=5), track("n2", "['X']", name=None, popularity=5),
            track("u", "['U']", popularity=None), track("e1", "[]", name="E", popularity=4), track("e2", "[]", name="E", popularity=3)]
    chart = lambda df, k=10: [(r.year, r["rank"], r.id) for r in yearly_top_songs(df, k).orderBy("year", "rank").collect()]
    want = [(2000, k + 1, i) for k, i in enumerate(["r0", "x", "n1", "n2", "e1", "e2"])] + [(2001, 1, "r3")]
    assert chart(tracks_df(spark, rows)) == chart(tracks_df(spark, rows + rows[:6], 5)) == want
    assert chart(tracks_df(spark, rows), 2) == want[:2] + want[-1:]
    shown = yearly_top_songs(tracks_df(spark, rows)).where("id = 'r0'").first()
    assert (shown.name, shown.artists, shown.popularity) == ("night train", "['bo', 'ANN']", 80)


def test_genres_are_the_closest(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    tracks, genres = jobs.tracks_of(spark, folder), jobs.genres_of(spark, folder)
    t = tracks.dropDuplicates(["id"]).select("id", *FEATURE_CANDIDATES).toPandas()
    g = genres.select("genre", *FEATURE_CANDIDATES).toPandas().dropna().sort_values("genre", key=lambda s: s.str.encode("utf-8"))
    x = t.dropna()
    scale = x[FEATURE_CANDIDATES].to_numpy(float).std(0)
    d = np.linalg.norm((x[FEATURE_CANDIDATES].to_numpy(float)[:, None] - g[FEATURE_CANDIDATES].to_numpy(float)) / scale, axis=2)
    want = dict.fromkeys(t["id"], (None, None)) | {i: (g["genre"].iloc[k], v) for i, k, v in zip(x["id"], d.argmin(1), d.min(1))}
    for at_once in (20_000, 7):  # all genres together, and in parts
        got = {r.id: (r.genre, r.distance) for r in track_genres(tracks, genres, at_once).collect()}
        assert got.keys() == want.keys()
        assert all(got[i][0] == w[0] and (w[1] is None or np.isclose(got[i][1], w[1])) for i, w in want.items())


def test_odd_tracks_and_genres(spark):
    tracks = tracks_df(spark, [track("a", "['A']", energy=0.1), track("b", "['A']", energy=0.9), track("n", "['A']", tempo=None),
                               track("i", "['A']", tempo=float("inf")), track("a", "['A']", energy=0.1)])
    genres = genres_df(spark, [("b", 0.5, 1.0), ("B", 0.9, 2.0), ("é", 0.1, 3.0), ("A", None, 3.0), ("0", float("nan"), 3.0)])
    for at_once in (1, 100):
        assert {(r.id, r.genre) for r in track_genres(tracks, genres, at_once).collect()} == {("a", "B"), ("b", "B"), ("n", None), ("i", None)}
    assert {(r.id, r.genre, r.distance) for r in track_genres(tracks, genres.limit(0)).collect()} == {(i, None, None) for i in "abni"}
    same = tracks.where("id = 'a'")
    assert [tuple(r) for r in track_genres(same, genres).collect()] == [("a", "B", 0.0)]
    assert track_genres(tracks.limit(0), genres).count() == 0


def test_close_calls_between_genres_are_exact():
    rng = np.random.default_rng(1)
    genres = np.round(rng.normal(size=(3000, len(FEATURE_CANDIDATES))), 1)
    genres[1500:1600] = genres[:100]        # the same sound under two names
    genres[2999] = 1e9                      # far from everything
    x = np.vstack([genres[:500], (genres[:500] + genres[500:1000]) / 2, rng.normal(size=(500, genres.shape[1])), np.full((1, genres.shape[1]), 1e8)])
    tracks = pa.RecordBatch.from_arrays([pa.array(range(len(x))), *map(pa.array, x.T), pa.nulls(len(x), pa.string()), pa.nulls(len(x), pa.float64())],
                                        ["id", *FEATURE_CANDIDATES, "genre", "distance"])
    names = pa.array([f"{i:04d}" for i in range(len(genres))])
    tracemalloc.start()
    found = next(_closest(names, genres, np.ones(genres.shape[1]))([tracks]))
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    squares = sum((x[:, d, None] - genres[:, d]) ** 2 for d in range(genres.shape[1]))
    assert found["genre"].to_pylist() == names.take(pa.array(squares.argmin(1))).to_pylist()
    assert found["distance"].to_pylist() == np.sqrt(squares.min(1)).tolist()
    assert held < 10e6  # distances are worked through in pieces that fit a processor's cache


def test_length_quantiles_keep_their_bound(spark, data_dir):
    skewed = spark.range(200_000).select(F.lit(2022).alias("year"), (F.pow(F.lit(1.0001), F.col("id") % 100_003) * 1000).cast("long").alias("duration_ms"))
    tracks = jobs.tracks_of(spark, str(data_dir / "sf0.01")).select("year", "duration_ms").union(skewed).repartition(13)
    lengths = tracks.toPandas().groupby("year")["duration_ms"]
    rows = duration_quantiles_by_year(tracks).collect()
    assert len(rows) == lengths.ngroups
    for r in rows:
        true = lengths.get_group(r.year).to_numpy()
        assert r.n_tracks == len(true)
        found = [r[f"p{p}"] for p in (10, 25, 50, 75, 90)]
        assert found == sorted(found) and set(found) <= set(true)
        for p, q in zip((0.1, 0.25, 0.5, 0.75, 0.9), found):
            assert (true < q).mean() <= p + 0.005 and (true <= q).mean() >= p - 0.005
