"""Data-quality checks on the track catalogue: repeats, nulls, ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schemas import TRACK_NAMES

UNIT_FEATURES = ["acousticness", "danceability", "energy", "instrumentalness",
                 "liveness", "speechiness", "valence"]
RELEASE_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?$"


def quality_rules() -> list[tuple[str, Column]]:
    """(rule, condition) pairs; a row breaks a rule when the condition is true."""
    c = F.col
    out_of_unit = F.lit(False)
    for f in UNIT_FEATURES:
        out_of_unit = out_of_unit | (c(f) < 0) | (c(f) > 1)
    bad_code = (~c("explicit").isin(0, 1) | ~c("mode").isin(0, 1)
                | (c("key") < 0) | (c("key") > 11))
    return [
        ("null_artists", c("artists").isNull()),
        ("null_name", c("name").isNull()),
        ("null_popularity", c("popularity").isNull()),
        ("null_release_date", c("release_date").isNull()),
        ("null_tempo", c("tempo").isNull()),
        ("empty_artists", c("artists") == "[]"),
        ("feature_out_of_range", out_of_unit),
        ("bad_code", bad_code),
        ("bad_popularity", (c("popularity") < 0) | (c("popularity") > 100)),
        ("bad_release_date", c("release_date").isNotNull()
         & ~c("release_date").rlike(RELEASE_DATE_PATTERN)),
        ("year_mismatch", c("release_date").isNotNull()
         & (F.substring("release_date", 1, 4) != c("year").cast("string"))),
    ]


RULE_ORDER = ["repeated_row", "null_artists", "null_name", "null_popularity",
              "null_release_date", "null_tempo", "empty_artists", "feature_out_of_range",
              "bad_code", "bad_popularity", "bad_release_date", "year_mismatch"]


def track_quality_report(tracks: DataFrame) -> DataFrame:
    """One row per rule with the number of rows breaking it (all rules, 0 if none).

    Exact copies are collapsed with partial aggregation first (one shuffle of
    distinct rows); each rule is then a weighted count over the distinct rows,
    so the whole report is two aggregations.
    """
    distinct = tracks.select(*TRACK_NAMES).groupBy(*TRACK_NAMES).agg(
        F.count(F.lit(1)).alias("_copies"))
    rules = quality_rules()
    totals = distinct.agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row"),
        *[F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col("_copies")).otherwise(0)).alias(name)
          for name, cond in rules],
    )
    pairs = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in RULE_ORDER)
    return totals.selectExpr(f"stack({len(RULE_ORDER)}, {pairs}) AS (rule, n_rows)")


def duplicate_track_ids(tracks: DataFrame) -> DataFrame:
    """Ids held by two or more rows: n_rows and n_versions (distinct whole rows).

    Rows are compared by 128 bits made of all their fields, so only these and the id
    are shuffled.  Copies are counted on the map side.
    """
    fields = [x for c in TRACK_NAMES for x in (F.col(c).isNull(), F.col(c))]
    versions = tracks.groupBy("id", F.xxhash64(*fields).alias("_a"), F.xxhash64(F.lit(1), *fields).alias("_b")).agg(
        F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("id").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2))


def dedupe_tracks(tracks: DataFrame) -> DataFrame:
    """The catalogue with exact repeated rows removed (nulls equal to nulls)."""
    return tracks.select(*TRACK_NAMES).distinct()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the test suite.

_COLS = ", ".join(TRACK_NAMES)

DEDUPE_TRACKS_SQL = f"SELECT DISTINCT {_COLS} FROM tracks"

DUPLICATE_TRACK_IDS_SQL = f"""
SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions
FROM (SELECT {_COLS}, count(*) AS n FROM tracks GROUP BY ALL)
GROUP BY id HAVING sum(n) >= 2
"""

TRACK_QUALITY_REPORT_SQL = """
WITH t AS (SELECT * FROM tracks),
c AS (
  SELECT
    (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t)) AS repeated_row,
    count(*) FILTER (WHERE artists IS NULL) AS null_artists,
    count(*) FILTER (WHERE name IS NULL) AS null_name,
    count(*) FILTER (WHERE popularity IS NULL) AS null_popularity,
    count(*) FILTER (WHERE release_date IS NULL) AS null_release_date,
    count(*) FILTER (WHERE tempo IS NULL) AS null_tempo,
    count(*) FILTER (WHERE artists = '[]') AS empty_artists,
    count(*) FILTER (WHERE acousticness NOT BETWEEN 0 AND 1 OR danceability NOT BETWEEN 0 AND 1
        OR energy NOT BETWEEN 0 AND 1 OR instrumentalness NOT BETWEEN 0 AND 1
        OR liveness NOT BETWEEN 0 AND 1 OR speechiness NOT BETWEEN 0 AND 1
        OR valence NOT BETWEEN 0 AND 1) AS feature_out_of_range,
    count(*) FILTER (WHERE explicit NOT IN (0, 1) OR mode NOT IN (0, 1)
        OR key < 0 OR key > 11) AS bad_code,
    count(*) FILTER (WHERE popularity < 0 OR popularity > 100) AS bad_popularity,
    count(*) FILTER (WHERE release_date IS NOT NULL
        AND NOT regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
        AS bad_release_date,
    count(*) FILTER (WHERE release_date IS NOT NULL
        AND substr(release_date, 1, 4) <> CAST(year AS VARCHAR)) AS year_mismatch
  FROM t)
SELECT rule, CAST(n AS BIGINT) AS n_rows FROM c
UNPIVOT (n FOR rule IN (repeated_row, null_artists, null_name, null_popularity,
  null_release_date, null_tempo, empty_artists, feature_out_of_range, bad_code,
  bad_popularity, bad_release_date, year_mismatch))
"""
