"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from cadenza.schemas import GENRE_SCHEMA, TRACK_SCHEMA
from cadenza.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="cadenza-tests", shuffle_partitions=8,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


def track(id, artists, danceability=0.5, duration_ms=200000, energy=0.5, explicit=0,
          popularity=50, release_date="2000", year=2000, **kw):
    """A track row in positional order with neutral defaults for unused fields."""
    row = dict(acousticness=0.1, artists=artists, danceability=danceability,
               duration_ms=duration_ms, energy=energy, explicit=explicit, id=id,
               instrumentalness=0.0, key=1, liveness=0.1, loudness=-10.0, mode=1,
               name=f"Song {id}", popularity=popularity, release_date=release_date,
               speechiness=0.05, tempo=120.0, valence=0.5, year=year)
    row.update(kw)
    return tuple(row[f.name] for f in TRACK_SCHEMA.fields)


def tracks_df(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, TRACK_SCHEMA)
    return df.repartition(partitions) if partitions else df


def genres_df(spark, rows):
    full = [(g, 0.1, d, 200000.0, 0.5, 0.0, 0.1, -10.0, 0.05, 120.0, 0.5, p, 1, 1)
            for g, d, p in rows]
    return spark.createDataFrame(full, GENRE_SCHEMA)
