"""Yearly credits, collaborations, genre drift and parsing rules, by hand-worked values."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cadenza.functions.credits import parsed_credit_names
from cadenza.operators import approx as X
from cadenza.operators import artists as A
from cadenza.operators import genres as G
from cadenza.plans import popularity as P
from cadenza.schemas import TRACK_COLUMNS
from cadenza.sources.delimited import TRACK_LINES, parse_lines
from tests.conftest import genres_df, track, tracks_df


def test_yearly_credits_and_collaborations(spark):
    df = tracks_df(spark, [track("a", "['Bo', 'Al']", release_date="1999-02"), track("a", "['Bo', 'Al']", release_date="1999-02"),
                           track("b", "['Al', 'Bo', 'Al', 'C, D']", release_date="2001"), track("c", None), track("d", "[]", release_date=None)])
    yearly = {tuple(r) for r in A.artist_yearly_credits(df).collect()}
    assert yearly == {("Al", 1999, 2), ("Bo", 1999, 2), ("Al", 2001, 2), ("Bo", 2001, 1), ("C", 2001, 1), ("D", 2001, 1)}
    pairs = {tuple(r) for r in A.artist_collaborations(df).collect()}
    assert pairs == {("Al", "Bo", 2), ("Al", "C, D", 1), ("Bo", "C, D", 1)}


def test_pairs_of_more_tracks_are_counted_by_more_tasks(spark):
    df = spark.range(250_000).select(F.col("id").cast("string").alias("id"), F.concat(F.lit("['a', 'b"), F.col("id") % 9, F.lit("']")).alias("artists"))
    pairs = A.artist_collaborations(df)
    assert pairs.rdd.getNumPartitions() == 3
    assert {r.artist_b: r.n_tracks for r in pairs.collect()} == {f"b{k}": len(range(k, 250_000, 9)) for k in range(9)}


def test_genre_drift_takes_the_newest_summary(spark):
    genres = genres_df(spark, [("a", 0.5, 10.0), ("a", 0.5, 10.0), ("b", 0.5, 20.0), ("c", 0.5, None), ("d", 0.5, 1.0), ("e", 0.5, 5.0)])
    day = lambda n: datetime(2026, 1, n)
    rows = [("f", 1, day(1), "a", 50.0), ("f", 2, day(2), "a", 12.0), ("f", 3, day(2), "b", 18.0), ("f", 4, day(2), "c", 1.0),
            ("f", 5, day(1), "d", 9.0), ("f", 5, day(3), "d", float("nan")), ("f", 6, day(1), "e", 4.0)]
    new = spark.createDataFrame(rows, "file_name string, line_no long, delivered_at timestamp, genre string, popularity double")
    got = {tuple(r) for r in G.genre_popularity_drift(genres, new).collect()}
    assert got == {("a", 10.0, 12.0, 2.0, 1), ("b", 20.0, 18.0, -2.0, 1), ("e", 5.0, 4.0, -1.0, 3)}


def test_evenly_spread_names_still_fill_the_ranking(spark):
    df = spark.range(300_000).select(F.concat(F.lit("['n"), "id", F.lit("']")).alias("artists"))
    top = X.approx_top_artists(df).collect()
    assert len({r.artist for r in top}) == 10 and all(r.n_songs_est <= 300 for r in top)


def test_long_artist_lists_parse(spark):
    text = "[" + ", ".join(["'abcd'"] * 15_000) + "]"
    df = spark.createDataFrame([(text,), (text + "\n",)], "artists string")
    assert [r[0] for r in df.select(F.size(parsed_credit_names("artists"))).collect()] == [15_000, 0]


@pytest.mark.parametrize("rows", [37, 67])
def test_constant_columns_have_no_correlation(spark, rows):
    data = [track(f"t{k}", "['A']", energy=0.3, popularity=k % 50 + 1) for k in range(2 * rows)]
    df = tracks_df(spark, data, 2).withColumn("split", F.lit("train"))
    assert {r.feature: r.corr for r in P.feature_correlations(df).collect()}["energy"] is None
    flat = df.select(F.lit("m").alias("model"), "split", F.lit(0.3).alias("label"), F.lit(0.1).alias("prediction"))
    row = P.regression_metrics(flat).first()
    assert (row.r2, row.r2_swapped) == (None, None)


@pytest.mark.parametrize("tail", ["\u0085", "\r", "\n"])
def test_numbers_with_a_line_end_are_bad_values(spark, tail):
    names = [n for n, _ in TRACK_COLUMNS]
    fields = [str(x) for x in track("t", "['A']")]
    at = names.index("tempo")
    bad = fields[:at] + [fields[at] + tail] + fields[at + 1:]
    lines = [("f", k, datetime(2026, 1, 1), "\t".join(x)) for k, x in enumerate((names, fields, bad))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, delivered_at timestamp, line string")
    assert [r.status for r in parse_lines(df, TRACK_LINES).orderBy("line_no").collect()] == ["valid", "bad_value"]
