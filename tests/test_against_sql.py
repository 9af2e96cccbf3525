"""Every job with reference SQL agrees with DuckDB over the same tables.

DuckDB is an independent engine; the SQL states what each job returns.  The
jobs run on the sf0.01 tables and on the small table copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from cadenza import jobs
from cadenza.operators import artists as A
from cadenza.operators import deliveries as D
from cadenza.operators import genres as G
from cadenza.operators import merge as M
from cadenza.operators import quality as Q
from cadenza.operators import trends as Y
from cadenza.plans import popularity as P
from cadenza.sources import delimited as L

CASES = {
    "artist_credits": A.ARTIST_CREDITS_SQL,
    "artist_song_counts": A.ARTIST_SONG_COUNTS_SQL,
    "artist_song_counts_recent": A.ARTIST_SONG_COUNTS_RECENT_SQL,
    "artist_song_counts_recent_merged": A.ARTIST_SONG_COUNTS_RECENT_MERGED_SQL,
    "artist_song_counts_parsed": A.ARTIST_SONG_COUNTS_PARSED_SQL,
    "artist_popular_counts": A.ARTIST_POPULAR_COUNTS_SQL,
    "artist_popular_counts_recent": A.ARTIST_POPULAR_COUNTS_RECENT_SQL,
    "artist_longest_songs": A.ARTIST_LONGEST_SONGS_SQL,
    "artist_shortest_songs": A.ARTIST_SHORTEST_SONGS_SQL,
    "artist_summary": A.ARTIST_SUMMARY_SQL,
    "track_release_years": Y.TRACK_RELEASE_YEARS_SQL,
    "most_danceable_years": Y.MOST_DANCEABLE_YEARS_SQL,
    "energy_popularity_by_year": Y.ENERGY_POPULARITY_BY_YEAR_SQL,
    "explicit_share_by_year": Y.EXPLICIT_SHARE_BY_YEAR_SQL,
    "explicit_share_all_years": Y.EXPLICIT_SHARE_ALL_YEARS_SQL,
    "yearly_trends": Y.YEARLY_TRENDS_SQL,
    "yearly_feature_summary": Y.YEARLY_FEATURE_SUMMARY_SQL,
    "most_popular_genres": G.MOST_POPULAR_GENRES_SQL,
    "most_danceable_genres": G.MOST_DANCEABLE_GENRES_SQL,
    "train_test_split": P.TRAIN_TEST_SPLIT_SQL,
    "feature_correlations": P.FEATURE_CORRELATIONS_SQL,
    "select_features": P.SELECT_FEATURES_SQL,
    "read_track_lines": L.READ_TRACK_LINES_SQL,
    "track_line_rejects": L.TRACK_LINE_REJECTS_SQL,
    "read_genre_lines": L.READ_GENRE_LINES_SQL,
    "genre_line_rejects": L.GENRE_LINE_REJECTS_SQL,
    "land_track_deliveries": D.LAND_TRACK_DELIVERIES_SQL,
    "delivery_audit": D.DELIVERY_AUDIT_SQL,
    "upsert_tracks": M.UPSERT_TRACKS_SQL,
    "upsert_genres": M.UPSERT_GENRES_SQL,
    "catalogue_artist_song_counts": M.CATALOGUE_ARTIST_SONG_COUNTS_SQL,
    "track_quality_report": Q.TRACK_QUALITY_REPORT_SQL,
    "duplicate_track_ids": Q.DUPLICATE_TRACK_IDS_SQL,
    "dedupe_tracks": Q.DEDUPE_TRACKS_SQL,
}

TABLES = ["tracks", "genres", "track_lines", "genre_lines"]
FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows, ordered):
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    yield str(path), con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    sql = CASES[name]
    ordered = "ORDER BY" in sql.upper().rsplit("FROM", 1)[-1]
    got = _rows(getattr(jobs, name)(spark, path).collect(), ordered)
    want = _rows(con.execute(sql).fetchall(), ordered)
    assert got == want
