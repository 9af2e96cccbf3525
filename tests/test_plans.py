"""Physical plans: pushed-down filters, pruned scans, no Python in the hot path."""

from __future__ import annotations

import pytest

from cadenza import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("name", [
    "artist_song_counts", "artist_popular_counts", "artist_longest_songs",
    "most_danceable_years", "most_popular_genres", "approx_top_artists",
])
def test_rankings_use_bounded_top_k(spark, folder, name):
    text = plan(getattr(jobs, name)(spark, folder))
    assert "TakeOrderedAndProject" in text or "approx_top_k" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_popular_filter_reaches_the_scan(spark, folder):
    text = plan(jobs.explicit_share_by_year(spark, folder))
    assert "PushedFilters: [IsNotNull(popularity), GreaterThan(popularity,50)" in text
    assert text.count("FileScan parquet") == 1          # one scan, no self-join
    assert "ReadSchema: struct<explicit:int,popularity:int,year:int>" in text


def test_scans_read_only_needed_columns(spark, folder):
    text = plan(jobs.artist_song_counts(spark, folder))
    assert "ReadSchema: struct<artists:string>" in text


def test_counting_pre_aggregates_before_the_shuffle(spark, folder):
    text = plan(jobs.artist_summary(spark, folder))
    assert text.index("HashAggregate") < text.index("Exchange")   # final above partial
    assert text.count("HashAggregate") >= 2
