"""Report text: number formats, whole-number shares and line templates."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadenza.functions.formatting import double_text, float32_percent
from cadenza.plans import reports as R
from tests.conftest import genres_df, track, tracks_df


def test_double_text(spark):
    df = spark.createDataFrame([(2.0,), (301.5,), (1e7,), (1.5e-4,), (0.001,), (170.0,)], "x double")
    assert [r[0] for r in df.select(double_text("x")).collect()] == [
        "2.0", "301.5", "1.0E7", "1.5E-4", "0.001", "170.0"]


def test_float32_percentages(spark):
    df = spark.createDataFrame([(1, 8), (7, 8), (21, 40), (19, 40), (1, 3)], "n long, t long")
    got = [r[0] for r in df.select(float32_percent("n", "t")).collect()]
    assert got == [13, 88, 52, 48, 33]


def test_lines(spark):
    tracks = tracks_df(spark, [
        track("t4", "[\"D'Arc?\"]", 1.0, 301500, 0.75, 1, 75, "2000-01-01", 2000),
        track("t5", "['Sun, Moon']", 0.5, 60000, 0.5, 1, 100, "2010", 2010),
        track("t6", "['Bo']", 0.25, 90000, 0.5, 0, 80, "2010-02-03", 2010),
    ])
    songs = R.artist_song_lines(tracks).where("report = 'artist_song_counts'").orderBy("rank")
    assert [r["line"] for r in songs.collect()][:2] == ["Bo released 1 songs", "DArc released 1 songs"]
    dur = R.artist_duration_lines(tracks).where("report = 'artist_longest_songs'").orderBy("rank")
    assert dur.first()["line"] == "DArc: 301.5seconds or 5minutes 1seconds"
    short = R.artist_duration_lines(tracks).where("report = 'artist_shortest_songs'").orderBy("rank")
    assert short.first()["line"] == "Moon: 60.0seconds"
    verdicts = [r["line"] for r in R.energy_verdict_lines(tracks).collect()]
    assert verdicts[0] == ("In 2000 A song's popularity and energy showed a correlation. "
                           "Songs this year were on average more energetic.")
    assert verdicts[1] == ("In 2010 A song's popularity and energy did not show a correlation. "
                           "Songs this year were on average less energetic.")
    shares = [r["line"] for r in R.explicit_share_lines(tracks).collect()]
    assert shares == ["Year: 2010, Explicit: 50%, Non-Explicit: 50%"]
    genres = genres_df(spark, [("jazz", 0.5, 70.0), ("disco", 0.9, 55.0)])
    pairs = R.ranking_pair_lines(tracks, genres)
    years = pairs.where("report = 'most_danceable_years'").orderBy("rank")
    assert [r["line"] for r in years.collect()] == ["(2000,1.0)", "(2010,0.375)"]
    pop = pairs.where("report = 'most_popular_genres'").orderBy("rank")
    assert [r["line"] for r in pop.collect()] == ["(jazz,70.0)", "(disco,55.0)"]


def test_write_reports_one_folder_each(spark, tmp_path):
    tracks = tracks_df(spark, [track("a", "['A']"), track("b", "['B', 'A']")])
    genres = genres_df(spark, [("jazz", 0.5, 70.0)])
    out = tmp_path / "reports"
    R.write_reports(R.catalogue_reports(tracks, genres), str(out))
    folders = sorted(p.name for p in out.iterdir() if p.is_dir())
    assert "report=artist_song_counts" in folders and "report=most_popular_genres" in folders
    text = "".join(p.read_text() for p in (out / "report=artist_song_counts").glob("part-*"))
    assert text.splitlines() == ["A released 2 songs", "B released 1 songs"]
    assert spark.read.text(str(out)).where(F.col("report") == "most_popular_genres").count() == 1


def test_catalogue_reports_add_model_scores_in_order(spark):
    tracks = tracks_df(spark, [track("a", "['A']")])
    genres = genres_df(spark, [("jazz", 0.5, 70.0)])
    scores = spark.createDataFrame([(2, "second"), (1, "first")], "position int, line string")
    lines = R.catalogue_reports(tracks, genres, scores).where("report = 'popularity_models'").orderBy("rank")
    assert [tuple(r) for r in lines.collect()] == [("popularity_models", 1, "first"), ("popularity_models", 2, "second")]
