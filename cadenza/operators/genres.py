"""Genre rankings over the genre summary table.

Each genre row stands alone: the rankings do not group, so a repeated row can
take two places and case or spacing variants of a name are different genres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.ranking import highest_first, top_k


def _top_rows(genres: DataFrame, measure: str, k: int) -> DataFrame:
    kept = genres.where(F.col(measure).isNotNull()).select("genre", measure)
    return top_k(kept, k, highest_first(measure), F.asc("genre"))


def most_popular_genres(genres: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genre rows with the highest popularity."""
    return _top_rows(genres, "popularity", k)


def most_danceable_genres(genres: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` genre rows with the highest danceability."""
    return _top_rows(genres, "danceability", k)


MOST_POPULAR_GENRES_SQL = """
SELECT genre, popularity FROM genres WHERE popularity IS NOT NULL
ORDER BY popularity DESC, genre LIMIT 5
"""

MOST_DANCEABLE_GENRES_SQL = """
SELECT genre, danceability FROM genres WHERE danceability IS NOT NULL
ORDER BY danceability DESC, genre LIMIT 5
"""


RANGES = 1000  # whole points of popularity told apart when moves are ranked


def genre_popularity_drift(genres: DataFrame, delivered: DataFrame) -> DataFrame:
    """How far each genre's popularity has moved in its newest delivered summary.

    ``delivered`` are valid genre lines.  Returns genre, old_popularity,
    new_popularity, change and move_rank (1 for the largest move; equal moves share
    a rank) for genres with a finite popularity on both sides.
    """
    newest = (delivered.groupBy("genre")
              .agg(F.max_by("popularity", F.struct("delivered_at", "line_no", "file_name")).alias("new_popularity")))
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    moves = (genres.select("genre", F.col("popularity").alias("old_popularity")).distinct().join(newest, "genre")
             .where(finite("old_popularity") & finite("new_popularity"))
             .withColumn("change", F.col("new_popularity") - F.col("old_popularity"))
             .withColumn("_points", F.least(F.floor(F.abs("change")), F.lit(RANGES))))
    # Moves are ranked within whole points, after all those of more points.
    counts = moves.groupBy("_points").agg(F.count("*").alias("_n"))
    above = Window.orderBy(F.desc("_points")).rowsBetween(Window.unboundedPreceding, -1)
    larger = counts.select("_points", F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_larger"))
    rank = F.rank().over(Window.partitionBy("_points").orderBy(F.desc(F.abs("change"))))
    return moves.join(larger, "_points").select(
        "genre", "old_popularity", "new_popularity", "change", (rank + F.col("_larger")).cast("long").alias("move_rank"))
