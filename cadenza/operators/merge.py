"""Merging deliveries into the catalogue tables, newest version winning.

Both merges are full, idempotent rewrites: the table's rows are unioned with the
delivered versions and the newest version per key is kept with a window over the
key.  Spark applies that limit within each task too, before it shuffles, so a heavily
repeated track costs one row per task and tracks move only once.  Running a merge again
with the same deliveries gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.operators.deliveries import LAND_TRACK_DELIVERIES_SQL
from cadenza.schemas import GENRE_NAMES, TRACK_NAMES
from cadenza.sources.delimited import READ_GENRE_LINES_SQL


def _newest(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)


# What orders the versions of a track besides updated_at; kept next to the fields until the end.
TRACK_ORDER = ["_file", "_line"]


def catalogue_versions(tracks: DataFrame) -> DataFrame:
    """Catalogue rows as versions older than any delivery; ``newest_versions`` drops their copies."""
    return tracks.select(
        *TRACK_NAMES, F.lit("catalogue").alias("source"),
        F.lit(None).cast(T.TimestampType()).alias("updated_at"),
        F.lit(None).cast(T.StringType()).alias("_file"), F.lit(None).cast(T.LongType()).alias("_line"))


def delivered_versions(landed: DataFrame) -> DataFrame:
    """Landed lines as versions dated by their delivery."""
    return landed.select(
        *TRACK_NAMES, F.lit("delivery").alias("source"), F.col("delivered_at").alias("updated_at"),
        F.col("file_name").alias("_file"), F.col("line_no").alias("_line"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version per id: latest updated_at, then larger file_name, then larger line_no."""
    order = [F.desc_nulls_last(c) for c in ("updated_at", *TRACK_ORDER)]
    return _newest(versions, "id", order).select(*TRACK_NAMES, "source", "updated_at", *TRACK_ORDER)


def upsert_tracks(tracks: DataFrame, landed: DataFrame) -> DataFrame:
    """The catalogue merged with landed delivery lines: one row per id.

    A delivered line is a version of its id dated delivered_at; catalogue rows
    are older than any delivery.  The newest version replaces the whole row.
    Columns: the 19 track columns, source ('catalogue' or 'delivery'),
    updated_at (null for catalogue rows).
    """
    return newest_versions(catalogue_versions(tracks).unionByName(delivered_versions(landed))).drop(*TRACK_ORDER)


def upsert_genres(genres: DataFrame, delivered: DataFrame) -> DataFrame:
    """The genre table merged with valid delivered genre lines: one row per name.

    Names match exactly (case and spaces matter).  The newest version (latest
    delivered_at, then larger line_no) wins; table rows are older than any
    delivery.  Columns: the 14 genre columns, source ('table' or 'delivery'),
    updated_at.
    """
    table = genres.select(*GENRE_NAMES).distinct().select(
        *GENRE_NAMES, F.lit("table").alias("source"),
        F.lit(None).cast(T.TimestampType()).alias("updated_at"),
        F.lit(None).cast(T.LongType()).alias("_line"), F.lit(None).cast(T.StringType()).alias("_file"))
    new = delivered.select(
        *GENRE_NAMES, F.lit("delivery").alias("source"), F.col("delivered_at").alias("updated_at"),
        F.col("line_no").alias("_line"), F.col("file_name").alias("_file"))
    order = [F.desc_nulls_last("updated_at"), F.desc_nulls_last("_line"), F.desc_nulls_last("_file")]
    return _newest(table.unionByName(new), "genre", order).select(
        *GENRE_NAMES, "source", "updated_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the test suite.

def _duck_upsert_tracks(landed_sql: str) -> str:
    cols = ", ".join(TRACK_NAMES)
    return f"""
WITH u AS (
  SELECT {cols}, 'catalogue' AS source, CAST(NULL AS TIMESTAMPTZ) AS updated_at,
         CAST(NULL AS VARCHAR) AS f, CAST(NULL AS BIGINT) AS l
  FROM (SELECT DISTINCT {cols} FROM tracks)
  UNION ALL
  SELECT {cols}, 'delivery', delivered_at, file_name, line_no FROM ({landed_sql}))
SELECT {cols}, source, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id
            ORDER BY updated_at DESC NULLS LAST, f DESC NULLS LAST, l DESC NULLS LAST) AS rn
  FROM u) WHERE rn = 1
"""


def _duck_upsert_genres(valid_sql: str) -> str:
    cols = ", ".join(GENRE_NAMES)
    return f"""
WITH u AS (
  SELECT {cols}, 'table' AS source, CAST(NULL AS TIMESTAMPTZ) AS updated_at,
         CAST(NULL AS BIGINT) AS l, CAST(NULL AS VARCHAR) AS f
  FROM (SELECT DISTINCT {cols} FROM genres)
  UNION ALL
  SELECT {cols}, 'delivery', delivered_at, line_no, file_name FROM ({valid_sql}))
SELECT {cols}, source, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY genre
            ORDER BY updated_at DESC NULLS LAST, l DESC NULLS LAST, f DESC NULLS LAST) AS rn
  FROM u) WHERE rn = 1
"""


UPSERT_TRACKS_SQL = _duck_upsert_tracks(LAND_TRACK_DELIVERIES_SQL)
UPSERT_GENRES_SQL = _duck_upsert_genres(READ_GENRE_LINES_SQL)
CATALOGUE_ARTIST_SONG_COUNTS_SQL = f"""
WITH c AS (
  SELECT regexp_replace(unnest(string_split(artists, ', ')), '[\\[\\]''"?]', '', 'g') AS artist
  FROM ({UPSERT_TRACKS_SQL}) WHERE artists IS NOT NULL)
SELECT artist, CAST(count(*) AS BIGINT) AS n_songs FROM c
GROUP BY artist ORDER BY n_songs DESC, artist LIMIT 10
"""
