"""Text files: the catalogue as TSV and back, delivered files, and reports made from them.

The malformed file lines are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.operators import artists as A
from cadenza.operators import deliveries as D
from cadenza.operators import genres as G
from cadenza.operators import trends as Y
from cadenza.plans import popularity as P
from cadenza.plans.text_files import text_file_reports
from cadenza.schemas import FEATURE_CANDIDATES, GENRE_COLUMNS, TRACK_NAMES
from cadenza.sources.delimited import (
    TRACK_LINES, MalformedLinesError, read_tracks_text, write_delimited,
)
from cadenza.sources.line_files import first_deliveries, read_line_files, write_line_files
from cadenza.sources.tables import read_tracks, table_path


def test_round_trip(spark, data_dir, tmp_path):
    tracks = read_tracks(spark, table_path(str(data_dir / "sf0.01"), "tracks")).dropna()
    out = str(tmp_path / "tsv")
    write_delimited(tracks, out, TRACK_LINES)
    back = read_tracks_text(spark, out)
    assert back.columns == TRACK_NAMES
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, tracks.collect()))


def test_bad_records(spark, tmp_path):
    header = "\t".join(TRACK_NAMES)
    good = "\t".join(["0.1", "['A']", "0.5", "200000", "0.5", "0", "id1", "0.0", "1", "0.1",
                      "-10.0", "1", "Song", " 42 ", "2000", "0.05", "120.0", "0.5", "2000"])
    bad = good.replace("0.5\t200000", "0,5\t200000")
    short = "0.1\t['A']\t0.5"
    path = tmp_path / "tracks.tsv"
    path.write_text("\r\n".join([header, good, bad, short, "", good + "\textra"]) + "\r\n")
    rows = read_tracks_text(spark, str(path)).collect()
    assert len(rows) == 2 and all(r["popularity"] == 42 for r in rows)
    with pytest.raises(MalformedLinesError):
        read_tracks_text(spark, str(path), strict=True)


def _delivery(spark, files):
    """Lines of ``files``: (file_name, day, lines)."""
    rows = [(name, k, f"2026-01-0{day}", line) for name, day, lines in files for k, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, day string, line string").select(
        "file_name", "line_no", F.to_timestamp("day").alias("delivered_at"), "line")


def test_line_files_keep_every_line_in_place(spark, tmp_path):
    texts = [f"line {k}" + "\r" * (k % 3 == 0) for k in range(3000)] + ["", "a\rb", "tab\t", ""]
    lines = _delivery(spark, [("in/é 1.tsv", 1, texts), ("in/2.tsv", 1, ["only"]), ("in/2.tsv", 2, ["later", "copy"])])
    write_line_files(first_deliveries(lines.repartition(5)), str(tmp_path / "files"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # so that one file is read in many pieces
    try:
        back = read_line_files(spark, str(tmp_path / "files")).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    files = {}
    for r in back:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert sorted(files.values(), key=len) == [[(0, "only")], list(enumerate(texts))]


def test_reports_come_from_the_files_alone(spark, data_dir, tmp_path):
    folder, out = str(data_dir / "sf0.01"), str(tmp_path / "out")
    got = {(r.report, r.rank): (r.item, r.value) for r in jobs.text_file_reports(spark, folder, out).collect()}

    def earliest(table):
        lines = getattr(jobs, f"{table}_lines_of")(spark, folder)
        return lines.join(lines.groupBy("file_name").agg(F.min("delivered_at").alias("delivered_at")), ["file_name", "delivered_at"])

    tracks = D.read_track_lines(earliest("track"))
    genres = D.read_genre_lines(earliest("genre"))
    known = tracks.where(" and ".join(f"not isnan({c})" for c in FEATURE_CANDIDATES))
    want = {}
    for report, df, item, value in [
            ("artist_song_counts", A.artist_song_counts(tracks), "artist", "n_songs"),
            ("artist_song_counts_recent", A.artist_song_counts_recent(tracks), "artist", "n_songs"),
            ("artist_popular_counts", A.artist_popular_counts(tracks), "artist", "n_songs"),
            ("artist_popular_counts_recent", A.artist_popular_counts_recent(tracks), "artist", "n_songs"),
            ("artist_longest_songs", A.artist_longest_songs(tracks), "artist", "avg_seconds"),
            ("most_danceable_years", Y.most_danceable_years(tracks), "year", "avg_danceability"),
            ("energy_popularity_by_year", Y.energy_popularity_by_year(tracks), "year", "mean_gap"),
            ("explicit_share_by_year", Y.explicit_share_by_year(tracks), "year", "explicit_pct"),
            ("most_popular_genres", G.most_popular_genres(genres), "genre", "popularity"),
            ("most_danceable_genres", G.most_danceable_genres(genres), "genre", "danceability"),
            ("model_metric_lines", P.model_metric_lines(P.popularity_model_report(known)), "metric_name", "mse")]:
        for k, r in enumerate(df.collect(), 1):
            want[report, k] = (str(r[item]), pytest.approx(float(r[value]), rel=1e-9, nan_ok=True))
    assert got == want
    rejected = spark.read.parquet(f"{out}/lines/tracks").where("status not in ('valid', 'blank')")
    assert rejected.count() == D.track_line_rejects(earliest("track")).count() > 0
    assert rejected.where("line is null").count() == 0
    assert {r.report for r in spark.read.text(f"{out}/reports").select("report").distinct().collect()} == {k[0] for k in want}


def test_files_with_a_wrong_header_are_quarantined_and_nan_ranks_last(spark, tmp_path):
    header = "\t".join(TRACK_NAMES)
    line = lambda artist, danceability, year, k=1: "\t".join(
        [f"0.{k}", f"['{artist}']", danceability, "200000", f"0.{k % 7}", "0", f"{artist}{k}", "0.0", "1", "0.1", "-10.0", "1", "Song", f"{k}", str(year), "0.05", "120.0", "0.5", str(year)])
    usual = [line("A", "0.5", 2000, k) + "\r" for k in range(10, 40)]
    tracks = _delivery(spark, [("good", 1, ["\ufeff" + header + "\r", *usual, line("B", "NaN", 2001) + "\r"]),
                               ("bad", 1, [header.upper(), line("C", "0.9", 2002)])])
    genre_header = ",".join(n for n, _ in GENRE_COLUMNS)
    genre = lambda name, popularity: f"{name},0.1,0.5,1,0.5,0,0.1,-9,0.1,120,0.5,{popularity},1,1"
    genres = _delivery(spark, [("g", 1, [genre_header, genre("x", "NaN"), genre("y", "3")])])
    out = text_file_reports(tracks, genres, str(tmp_path / "out"))
    items = lambda report: [r.item for r in out.where(F.col("report") == report).orderBy("rank").collect()]
    assert items("artist_song_counts") == ["A", "B"]
    assert items("most_danceable_years") == ["2000", "2001"]
    assert items("most_popular_genres") == ["y", "x"]
    bad = spark.read.parquet(str(tmp_path / "out/lines/tracks")).where("status = 'bad_header'").collect()
    assert [r.line for r in bad] == [line("C", "0.9", 2002)]
