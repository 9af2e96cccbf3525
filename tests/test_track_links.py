"""Version histories, releases of one song and similar tracks."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.functions.dates import release_year
from cadenza.operators.history import as_of, track_history
from cadenza.operators.merge import upsert_tracks
from cadenza.operators.releases import song_releases
from cadenza.schemas import FEATURE_CANDIDATES, TRACK_NAMES, TRACK_SCHEMA
from cadenza.sources.tables import read_snapshot
from tests.conftest import track, tracks_df


def _landed(spark, rows):
    schema = "file_name string, line_no long, day string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TRACK_SCHEMA)
    return spark.createDataFrame(rows, schema).withColumn("delivered_at", F.to_timestamp("day")).drop("day")


def test_history_by_hand(spark):
    nan = float("nan")
    tracks = tracks_df(spark, [track("a", "['A']", popularity=1), track("a", "['A']", popularity=1), track("b", None, tempo=None)])
    landed = _landed(spark, [
        ("f2", 1, "2026-01-02", *track("a", "['A']", popularity=2)),
        ("f1", 9, "2026-01-01", *track("a", "['A']", popularity=1)),    # as in the catalogue: no change
        ("f2", 2, "2026-01-02", *track("a", "['A']", popularity=1)),    # back to an earlier state
        ("f3", 1, "2026-01-03", *track("b", None, tempo=None)),         # nulls equal nulls
        ("f1", 1, "2026-01-01", *track("c", "['C']", energy=nan)),
        ("f2", 3, "2026-01-02", *track("c", "['C']", energy=nan)),      # NaN equals NaN
        ("f3", 2, "2026-01-03", *track("c", "['c']", energy=nan)),
    ])
    history = track_history(tracks, landed)
    day = lambda t: None if t is None else t.day
    got = [(r.id, r.version, r.popularity, day(r.valid_from), day(r.valid_to), r.is_current) for r in history.orderBy("id", "version").collect()]
    assert got == [("a", 1, 1, None, 2, False), ("a", 2, 2, 2, 2, False), ("a", 3, 1, 2, None, True),
                   ("b", 1, 50, None, None, True), ("c", 1, 50, 1, 3, False), ("c", 2, 50, 3, None, True)]
    then = {r.id: r.artists for r in as_of(history, F.to_timestamp(F.lit("2026-01-02"))).collect()}
    assert then == {"a": "['A']", "b": None, "c": "['C']"}
    assert as_of(history, F.to_timestamp(F.lit("2025-01-01"))).count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_versions_are_the_merged_catalogue(spark, data_dir, folder, tmp_path):
    path = str(data_dir / folder)
    merged = sorted(map(repr, jobs.upsert_tracks(spark, path).select(*TRACK_NAMES).collect()))
    for _ in range(2):
        jobs.write_track_history(spark, path, str(tmp_path / "history"))
        history = read_snapshot(spark, str(tmp_path / "history"))
        assert sorted(map(repr, history.where("is_current").select(*TRACK_NAMES).collect())) == merged
        assert history.count() == jobs.track_history(spark, path).count()


def test_releases_by_hand(spark):
    rows = [track("r1", "['Ann', 'Bo']", name="Night  Train", year=1990), track("r2", "['bo', 'ANN', 'Bo ']", name=" night train ", year=1980),
            track("r0", "['Bo', 'Ann']", name="NIGHT TRAIN", year=1980), track("r3", "['Ann']", name="Night Train", year=1970),
            track("r4", "['Ann', 'Bo']", name="Night-Train"), track("r5", "['Ann']", name=None), track("r6", "['Ann']", name=None),
            track("r7", "[]", name="Night Train"), track("r8", "[]", name="Night Train"), track("r9", None, name="Night Train"),
            track("s1", "['Ärger']", name="ÜBER", year=2000), track("s2", "['ärger']", name="über", year=2001), track("s2", "['ärger']", name="über", year=2001)]
    got = {r.id: (r.song_id, r.n_releases) for r in song_releases(tracks_df(spark, rows)).collect()}
    alone = {i: (i, 1) for i in ("r3", "r4", "r5", "r6", "r7", "r8", "r9")}
    assert got == alone | {"r0": ("r0", 3), "r1": ("r0", 3), "r2": ("r0", 3), "s1": ("s1", 2), "s2": ("s1", 2)}


def _scaled(tracks):
    rows = tracks.dropDuplicates(["id"]).select("id", *FEATURE_CANDIDATES).toPandas().dropna()
    x = rows[FEATURE_CANDIDATES].to_numpy(float)
    return rows["id"].tolist(), x / np.where(x.std(0) > 0, x.std(0), np.inf)


def test_release_year_needs_the_whole_text_to_be_a_number(spark):
    df = spark.createDataFrame([("1971",), ("1971\n",), ("1971-05",), ("+71-1",), ("",), (" 1971",), (None,)], "d string")
    assert [r[0] for r in df.select(release_year("d")).collect()] == [1971, None, 1971, 71, None, None, None]


def test_a_refresh_moves_tracks_once_per_step(spark):
    tracks = tracks_df(spark, [track("a", "['A']")] * 3)
    landed = tracks.limit(0).selectExpr("*", "timestamp'2026-01-01' AS delivered_at", "'f' AS file_name", "1L AS line_no")
    for step in (upsert_tracks, track_history):
        moved = step(tracks, landed)
        assert moved.count() == 1
        assert moved._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
