"""Artist, year and genre rankings on a small hand-built catalogue.

Expected values were worked out by hand from the ranking rules.
"""

from __future__ import annotations

import pytest

from cadenza.operators import artists as A
from cadenza.operators import genres as G
from cadenza.operators import trends as Y
from tests.conftest import genres_df, track, tracks_df


@pytest.fixture(scope="module")
def hand(spark):
    rows = [
        track("t1", "['Ash']", 0.25, 120000, 0.5, 0, 0, "1970", 1970),
        track("t2", "['Ash', 'Bo']", 0.5, 180000, 0.5, 0, 50, "1971-05", 1971),
        track("t3", "['Bo', 'Ash']", 0.75, 240000, 0.75, 0, 60, "1971-06-01", 1971),
        track("t4", "[\"D'Arc?\"]", 1.0, 301500, 0.75, 1, 75, "2000-01-01", 2000),
        track("t5", "['Sun, Moon']", 0.5, 60000, 0.5, 1, 100, "2010", 2010),
        track("t6", "['Bo']", 0.25, 90000, 0.5, 0, 80, "2010-02-03", 2010),
        track("t7", "['Cy']", 0.25, 150000, 0.5, 0, 1, "1970-12-31", 1970),
    ]
    return tracks_df(spark, rows)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_song_counts(hand):
    assert rows(A.artist_song_counts(hand)) == [
        ("Ash", 3), ("Bo", 3), ("Cy", 1), ("DArc", 1), ("Moon", 1), ("Sun", 1)]


def test_recent_counts_keep_padded_spellings_apart(hand):
    # ' Ash', ' Bo' and ' Moon' sort before 'Ash' by their untrimmed text.
    assert rows(A.artist_song_counts_recent(hand)) == [
        ("Bo", 2), ("Ash", 1), ("Bo", 1), ("Moon", 1), ("Ash", 1), ("DArc", 1), ("Sun", 1)]


def test_recent_counts_merged(hand):
    assert rows(A.artist_song_counts_recent_merged(hand)) == [
        ("Bo", 3), ("Ash", 2), ("DArc", 1), ("Moon", 1), ("Sun", 1)]


def test_popular_counts(hand):
    assert rows(A.artist_popular_counts(hand)) == [
        ("Bo", 3), ("Ash", 2), ("Cy", 1), ("DArc", 1), ("Moon", 1), ("Sun", 1)]
    assert rows(A.artist_popular_counts_recent(hand)) == [
        ("Bo", 3), ("Ash", 2), ("DArc", 1), ("Moon", 1), ("Sun", 1)]


def test_song_lengths(hand):
    assert rows(A.artist_longest_songs(hand)) == [
        ("DArc", 301.5, 5, 1), ("Ash", 180.0, 3, 0), ("Bo", 170.0, 2, 50),
        ("Cy", 150.0, 2, 30), ("Moon", 60.0, 1, 0), ("Sun", 60.0, 1, 0)]
    assert [r[0] for r in rows(A.artist_shortest_songs(hand))] == [
        "Moon", "Sun", "Cy", "Bo", "Ash", "DArc"]


def test_years(hand):
    assert rows(Y.most_danceable_years(hand)) == [
        (2000, 1.0), (1971, 0.625), (2010, 0.375), (1970, 0.25)]
    assert rows(Y.energy_popularity_by_year(hand)) == [
        (1971, -0.25, False, False), (2000, 0.0, True, False), (2010, 0.4375, False, True)]
    assert rows(Y.explicit_share_by_year(hand)) == [(2010, 1, 1, 50.0, 50.0)]
    assert rows(Y.explicit_share_all_years(hand)) == [
        (1971, 0, 1, 0.0, 100.0), (2000, 1, 0, 100.0, 0.0), (2010, 1, 1, 50.0, 50.0)]


def test_genres(spark):
    g = genres_df(spark, [("ambient", 0.1, 60.0), ("blues", 0.4, 9.5), ("disco", 0.9, 55.0),
                          ("folk", 0.3, 40.0), ("house", 0.8, 55.0), ("jazz", 0.5, 70.0),
                          ("rock", None, None)])
    assert [r[0] for r in G.most_popular_genres(g).collect()] == [
        "jazz", "ambient", "disco", "house", "folk"]
    assert [r[0] for r in G.most_danceable_genres(g).collect()] == [
        "disco", "house", "jazz", "blues", "folk"]


def test_credit_edge_cases(spark):
    df = tracks_df(spark, [
        track("a", "[]"), track("b", "['A', 'A']"), track("c", None),
        track("d", "['X', 'Y']"), track("d", "['X', 'Y']"),   # repeated row counts twice
    ])
    credits = sorted(rows(A.artist_credits(df)))
    assert credits == [("a", 0, ""), ("b", 0, "A"), ("b", 1, "A"),
                       ("d", 0, "X"), ("d", 0, "X"), ("d", 1, "Y"), ("d", 1, "Y")]
    assert rows(A.artist_song_counts(df)) == [("A", 2), ("X", 2), ("Y", 2), ("", 1)]


def test_parsed_credits_keep_punctuation(spark):
    df = tracks_df(spark, [
        track("a", "['Sun, Moon', \"D'Arc?\"]"), track("b", "['Sun, Moon']"),
        track("c", "[]"), track("d", "not a list"), track("e", "['Esc\\'aped']"),
    ])
    assert rows(A.artist_song_counts_parsed(df)) == [
        ("Sun, Moon", 2), ("D'Arc?", 1), ("Esc'aped", 1)]


def test_long_durations_do_not_overflow(spark):
    df = tracks_df(spark, [track("a", "['Long']", duration_ms=2_000_000_000),
                           track("b", "['Long']", duration_ms=2_000_000_000)])
    assert rows(A.artist_shortest_songs(df)) == [("Long", 2_000_000.0)]


def test_summary(hand):
    got = {r["artist"]: tuple(r)[1:] for r in A.artist_summary(hand).collect()}
    assert got["Ash"] == (3, 2, 2, 180.0)
    assert got["Cy"] == (1, 1, 0, 150.0)


def test_results_do_not_depend_on_partitioning(spark, hand):
    many = tracks_df(spark, [tuple(r) for r in hand.collect()], partitions=8)
    for op in (A.artist_song_counts, A.artist_song_counts_recent, A.artist_longest_songs,
               Y.most_danceable_years, Y.explicit_share_by_year):
        assert rows(op(hand)) == rows(op(many))
