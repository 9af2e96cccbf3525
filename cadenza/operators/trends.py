"""Yearly trends: danceability, the popularity-energy gap and explicit shares.

All yearly measures group by the ``year`` column (not the release-date text).
Each is one aggregation with partial aggregates before the shuffle; the
number of groups is the number of years, so the final stage is tiny whatever
the catalogue size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.dates import release_year
from cadenza.operators.ranking import highest_first, top_k

POPULAR_THRESHOLD = 50   # "popular" tracks have popularity strictly above this
CORRELATION_BAND = 0.1   # a mean gap strictly inside +-band counts as "correlated"
SUMMARY_FEATURES = [
    "acousticness", "danceability", "duration_ms", "energy", "instrumentalness",
    "liveness", "loudness", "speechiness", "tempo", "valence", "popularity",
]


def energy_gap(popularity: Column | str = "popularity", energy: Column | str = "energy") -> Column:
    """Relative gap ``(popularity - 100 * energy) / popularity`` of one track."""
    p = F.col(popularity) if isinstance(popularity, str) else popularity
    e = F.col(energy) if isinstance(energy, str) else energy
    return (p - F.lit(100.0) * e) / p


def most_danceable_years(tracks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` years with the highest mean danceability, descending; NaN ranks last."""
    means = tracks.groupBy("year").agg(F.avg("danceability").alias("avg_danceability"))
    return top_k(means, k, highest_first("avg_danceability"), F.asc("year"))


def energy_verdicts(mean_gap: Column, band: float = CORRELATION_BAND) -> list[Column]:
    """The two verdicts on a yearly mean gap: correlated, less_energetic.

    A NaN mean (from a NaN energy) satisfies neither test; Spark would
    otherwise order NaN above every number.
    """
    known = ~F.isnan(mean_gap)
    return [
        (known & (mean_gap > F.lit(-band)) & (mean_gap < F.lit(band))).alias("correlated"),
        (known & (mean_gap > F.lit(0.0))).alias("less_energetic"),
    ]


def energy_popularity_by_year(tracks: DataFrame, threshold: int = POPULAR_THRESHOLD,
                              band: float = CORRELATION_BAND) -> DataFrame:
    """Per year, the mean gap between popularity and energy among popular tracks.

    ``correlated`` says whether the mean lies strictly inside +-band,
    ``less_energetic`` whether it is above 0.  Years ascending.
    """
    per_year = (tracks.where(F.col("popularity") > threshold)
                .groupBy("year").agg(F.avg(energy_gap()).alias("mean_gap")))
    return (per_year.select("year", "mean_gap", *energy_verdicts(F.col("mean_gap"), band))
            .orderBy("year"))


def _shares(n_explicit: Column, n_clean: Column) -> list[Column]:
    total = n_explicit + n_clean
    return [
        F.try_divide(F.lit(100.0) * n_explicit, total).alias("explicit_pct"),
        F.try_divide(F.lit(100.0) * n_clean, total).alias("clean_pct"),
    ]


def explicit_counts_by_year(tracks: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """Per year, popular explicit and clean track counts (one scan, one aggregation)."""
    return (tracks.where(F.col("popularity") > threshold)
            .where(F.col("explicit").isin(0, 1))
            .groupBy("year").agg(
                F.count_if(F.col("explicit") == 1).alias("n_explicit"),
                F.count_if(F.col("explicit") == 0).alias("n_clean")))


def explicit_share_by_year(tracks: DataFrame, threshold: int = POPULAR_THRESHOLD,
                           require_both: bool = True) -> DataFrame:
    """Shares of explicit and clean tracks among popular tracks, per year.

    By default only years that have both kinds are kept (the classic report
    paired the two counts with an inner join); ``require_both=False`` keeps
    years with a single kind too.
    """
    counts = explicit_counts_by_year(tracks, threshold)
    if require_both:
        counts = counts.where((F.col("n_explicit") > 0) & (F.col("n_clean") > 0))
    return (counts.select("year", "n_explicit", "n_clean",
                          *_shares(F.col("n_explicit"), F.col("n_clean")))
            .orderBy("year"))


def explicit_share_all_years(tracks: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """``explicit_share_by_year`` keeping years that have only one kind."""
    return explicit_share_by_year(tracks, threshold, require_both=False)


def yearly_trends(tracks: DataFrame, threshold: int = POPULAR_THRESHOLD) -> DataFrame:
    """One row per year combining every yearly measure, from one aggregation."""
    popular = F.coalesce(F.col("popularity") > threshold, F.lit(False))
    n_explicit = F.count_if(popular & (F.col("explicit") == 1))
    n_clean = F.count_if(popular & (F.col("explicit") == 0))
    return (tracks.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_tracks"),
        F.avg("danceability").alias("avg_danceability"),
        F.count_if(popular).alias("n_popular"),
        F.avg(F.when(popular, energy_gap())).alias("mean_gap"),
        n_explicit.alias("n_explicit"),
        n_clean.alias("n_clean"),
    ).withColumn("explicit_pct", F.try_divide(
        F.lit(100.0) * F.col("n_explicit"), F.col("n_explicit") + F.col("n_clean")))
        .orderBy("year"))


def yearly_feature_summary(tracks: DataFrame) -> DataFrame:
    """The yearly summary table: mean features and popularity, most common key and mode.

    Ties for the most common key or mode go to the smaller value.
    """
    return (tracks.groupBy("year").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in SUMMARY_FEATURES],
        F.mode("key", deterministic=True).alias("key"),
        F.mode("mode", deterministic=True).alias("mode"),
    ).orderBy("year"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the test suite.

MOST_DANCEABLE_YEARS_SQL = """
SELECT year, avg(danceability) AS avg_danceability FROM tracks
GROUP BY year ORDER BY avg_danceability DESC, year LIMIT 5
"""

ENERGY_POPULARITY_BY_YEAR_SQL = """
WITH g AS (SELECT year, avg((popularity - 100.0 * energy) / popularity) AS mean_gap
           FROM tracks WHERE popularity > 50 GROUP BY year)
SELECT year, mean_gap, (mean_gap > -0.1 AND mean_gap < 0.1) AS correlated,
       mean_gap > 0 AS less_energetic
FROM g ORDER BY year
"""

_DUCK_EXPLICIT_COUNTS = """
SELECT year, CAST(count(*) FILTER (WHERE explicit = 1) AS BIGINT) AS n_explicit,
       CAST(count(*) FILTER (WHERE explicit = 0) AS BIGINT) AS n_clean
FROM tracks WHERE popularity > 50 AND explicit IN (0, 1) GROUP BY year
"""

EXPLICIT_SHARE_BY_YEAR_SQL = f"""
WITH c AS ({_DUCK_EXPLICIT_COUNTS})
SELECT year, n_explicit, n_clean, 100.0 * n_explicit / (n_explicit + n_clean) AS explicit_pct,
       100.0 * n_clean / (n_explicit + n_clean) AS clean_pct
FROM c WHERE n_explicit > 0 AND n_clean > 0 ORDER BY year
"""

EXPLICIT_SHARE_ALL_YEARS_SQL = f"""
WITH c AS ({_DUCK_EXPLICIT_COUNTS})
SELECT year, n_explicit, n_clean, 100.0 * n_explicit / (n_explicit + n_clean) AS explicit_pct,
       100.0 * n_clean / (n_explicit + n_clean) AS clean_pct
FROM c ORDER BY year
"""

YEARLY_TRENDS_SQL = """
WITH g AS (
  SELECT year, CAST(count(*) AS BIGINT) AS n_tracks, avg(danceability) AS avg_danceability,
         CAST(count(*) FILTER (WHERE popularity > 50) AS BIGINT) AS n_popular,
         avg((popularity - 100.0 * energy) / popularity) FILTER (WHERE popularity > 50) AS mean_gap,
         CAST(count(*) FILTER (WHERE popularity > 50 AND explicit = 1) AS BIGINT) AS n_explicit,
         CAST(count(*) FILTER (WHERE popularity > 50 AND explicit = 0) AS BIGINT) AS n_clean
  FROM tracks GROUP BY year)
SELECT *, CASE WHEN n_explicit + n_clean > 0
               THEN 100.0 * n_explicit / (n_explicit + n_clean) END AS explicit_pct
FROM g ORDER BY year
"""

YEARLY_FEATURE_SUMMARY_SQL = """
WITH k AS (SELECT year, key, count(*) AS n FROM tracks GROUP BY year, key),
     kk AS (SELECT year, min(key) FILTER (WHERE n = mx) AS key
            FROM (SELECT *, max(n) OVER (PARTITION BY year) AS mx FROM k) GROUP BY year),
     m AS (SELECT year, mode, count(*) AS n FROM tracks GROUP BY year, mode),
     mm AS (SELECT year, min(mode) FILTER (WHERE n = mx) AS mode
            FROM (SELECT *, max(n) OVER (PARTITION BY year) AS mx FROM m) GROUP BY year),
     a AS (SELECT year, avg(acousticness) AS acousticness, avg(danceability) AS danceability,
                  avg(CAST(duration_ms AS DOUBLE)) AS duration_ms, avg(energy) AS energy,
                  avg(instrumentalness) AS instrumentalness, avg(liveness) AS liveness,
                  avg(loudness) AS loudness, avg(speechiness) AS speechiness, avg(tempo) AS tempo,
                  avg(valence) AS valence, avg(CAST(popularity AS DOUBLE)) AS popularity
           FROM tracks GROUP BY year)
SELECT a.*, kk.key, mm.mode FROM a JOIN kk USING (year) JOIN mm USING (year) ORDER BY year
"""


def track_release_years(tracks: DataFrame) -> DataFrame:
    """Release year of every track row from its release-date text."""
    return tracks.select("id", "release_date", release_year("release_date").alias("release_year"))


TRACK_RELEASE_YEARS_SQL = """
SELECT id, release_date,
       CASE WHEN regexp_full_match(split_part(release_date, '-', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) END AS release_year
FROM tracks
"""
