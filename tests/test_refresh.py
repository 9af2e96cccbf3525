"""Accounting for deliveries and for what they change in the reports.

All deliveries are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from cadenza import jobs
from cadenza.operators.deliveries import delivery_audit
from cadenza.plans.refresh import refresh_catalogue
from cadenza.plans.reports import report_changes
from cadenza.schemas import TRACK_COLUMNS
from cadenza.sources.tables import read_snapshot, write_snapshot
from tests.conftest import genres_df, track, tracks_df

SCHEMA = "file_name string, line_no long, delivered_at timestamp, line string"
NAMES = "\t".join(n for n, _ in TRACK_COLUMNS)


def _file(name, day, *rows):
    return [(name, k, datetime(2026, 1, day, 12), text) for k, text in enumerate((NAMES, *rows))]


def _line(*args, **kw):
    return "\t".join(map(str, track(*args, **kw)))


def test_each_delivery_is_accounted_for(spark, tmp_path):
    tracks = tracks_df(spark, [track("a", "['A']"), track("a", "['A']"), track("b", "['B']")])
    first = _file("f1", 1, _line("a", "['A']"), _line("c", "['C']"), _line("c", "['C']"), _line("b", "['b']"), "short")
    lines = spark.createDataFrame(
        first + [(f, n, datetime(2026, 1, 3), text) for f, n, _, text in first]                       # delivered again
        + _file("f0", 1, _line("c", "['C']", popularity=7)) + _file("f2", 2, _line("d", "['D']"), _line("a", "['A']", tempo=99.0))
        + [("f3", 1, datetime(2026, 1, 4), _line("e", "['E']"))], SCHEMA)                             # has no header
    out = str(tmp_path / "refresh")
    want = {("f0", 1): (1, 0, 0, 0, 3), ("f1", 1): (0, 2, 2, 1, 3), ("f2", 2): (1, 1, 0, 0, 4),
            ("f1", 3): (0, 0, 0, 1, 4), ("f3", 4): (0, 0, 0, 1, 4)}
    for _ in range(2):  # running it again changes nothing
        got = {(r.file_name, r.delivered_at.day): tuple(r)[2:] for r in refresh_catalogue(tracks, lines, out).collect()}
        assert got == want
        assert {r.id: r.artists for r in read_snapshot(spark, f"{out}/catalogue").collect()} == {
            "a": "['A']", "b": "['b']", "c": "['C']", "d": "['D']"}
        assert read_snapshot(spark, f"{out}/yearly_feature_summary").count() == 1
        assert read_snapshot(spark, f"{out}/rejects").count() == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_account_adds_up(spark, data_dir, folder):
    path = str(data_dir / folder)
    rows = jobs.refresh_catalogue(spark, path).collect()
    key = lambda r: (r.file_name, r.delivered_at)
    audit = {key(r): r.n_rejected for r in delivery_audit(jobs.track_lines_of(spark, path)).collect()}
    assert {key(r): r.n_rejected for r in rows} == audit and len(rows) == len(audit)
    assert max(rows, key=lambda r: (r.delivered_at, r.file_name)).n_catalogue == jobs.upsert_tracks(spark, path).count()
    assert sum(r.n_new + r.n_changed + r.n_unchanged for r in rows) == jobs.land_track_deliveries(spark, path).count()


def test_an_emptied_table_reads_as_empty(spark, tmp_path):
    write_snapshot(spark.range(3), str(tmp_path / "t"))
    write_snapshot(spark.range(0), str(tmp_path / "t"))
    assert read_snapshot(spark, str(tmp_path / "t")).count() == 0
    assert write_snapshot(spark.range(2), str(tmp_path / "t")).count() == read_snapshot(spark, str(tmp_path / "t")).count() == 2


def test_moves_between_two_states(spark):
    old = tracks_df(spark, [track("a", "['A']", danceability=0.2), track("b", "['A']", danceability=float("nan")), track("c", "['B']", year=1999)])
    new = tracks_df(spark, [track("a", "['A']"), track("c", "['B']"), track("d", "['B','C']")])
    before = (old.union(old), genres_df(spark, [("x", 0.5, 10.0), ("y", 0.4, 20.0), ("y", 0.4, 15.0)]))
    got = {(r.report, r.item): tuple(r)[2:] for r in report_changes(before, (new, genres_df(spark, [("x", 0.5, 30.0)]))).collect()}
    assert got["artist_song_counts", "A"] == (1, 1, 2.0, 1.0)
    assert got["artist_song_counts_recent", "B"] == (2, 1, 1.0, 2.0)
    assert got["artist_song_counts_recent", "C"] == (None, 3, None, 1.0)
    assert got["most_danceable_years", "2000"] == (2, 1, 0.2, 0.5) and got["most_danceable_years", "1999"] == (1, None, 0.5, None)
    assert got["most_popular_genres", "y"] == (1, None, 20.0, None) and got["most_popular_genres", "x"] == (3, 1, 10.0, 30.0)
    assert not any(report == "artist_shortest_songs" for report, _ in got)


def test_nothing_delivered_moves_nothing(spark, data_dir):
    state = (jobs.tracks_of(spark, str(data_dir / "sf0.001")), jobs.genres_of(spark, str(data_dir / "sf0.001")))
    rows = report_changes(state, state).collect()
    assert len({r.report for r in rows}) == 10
    assert all(r.old_rank == r.new_rank and r.old_value == r.new_value for r in rows)


def test_reports_are_cut_from_states_written_once(spark):
    state = (tracks_df(spark, [track("a", "['A']")]), genres_df(spark, [("x", 0.5, 10.0)]))
    plan = report_changes(state, state)._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" not in plan  # nothing reads the given tables again
