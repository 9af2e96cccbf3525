"""Linking the releases of one song: the same name by the same artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.credits import parsed_credit_names


def comparable_name(name: Column | str) -> Column:
    """A name in lower case with single inner spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), " +", " "))


def songs_of(tracks: DataFrame, *keep: str) -> DataFrame:
    """Each track id once, with ``keep`` and what names its song: song and by, the sorted artists.

    Either is missing (null, or an empty list) where the song cannot be told.
    """
    artists = F.array_sort(F.array_distinct(F.transform(parsed_credit_names("artists"), comparable_name)))
    return (tracks.select(*sorted({"id", "name", "artists", *keep})).dropDuplicates(["id"])
            .select("id", *keep, comparable_name("name").alias("song"), artists.alias("by")))


def song_releases(tracks: DataFrame) -> DataFrame:
    """The song that each track id holds: id, song_id, n_releases.

    Ids hold the same song if their names and their sets of credited artists agree,
    whatever the case, spacing, order and repetition.  ``song_id`` is the id of the
    song's first release (smallest year, then smallest id) and ``n_releases`` counts
    its ids.  An id without a name or without readable credits is a song of its own.

    Songs are counted with partial aggregation, and only those with several releases
    are joined back, so a song released very often is no bottleneck.
    """
    ids = songs_of(tracks, "year")
    first = F.min(F.struct("year", "id"))["id"]
    songs = (ids.where(F.col("song").isNotNull() & (F.size("by") > 0)).groupBy("song", "by")
             .agg(first.alias("song_id"), F.count("*").alias("n_releases")).where("n_releases > 1"))
    return ids.join(songs, ["song", "by"], "left").select(
        "id", F.coalesce("song_id", "id").alias("song_id"), F.coalesce("n_releases", F.lit(1)).cast("long").alias("n_releases"))


def yearly_top_songs(tracks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular songs of each year: year, rank, id, name, artists, popularity.

    Releases of one song in one year are one entry, shown as its most popular release
    (ties to the smallest id); entries of equal popularity follow their ids.  Tracks of
    unknown popularity are left out, and repeated rows change nothing.

    Releases are merged with partial aggregation, and every task passes on only its own
    best ``k`` entries of a year, so a year with very many songs is no bottleneck.
    """
    ids = songs_of(tracks.where("popularity is not null"), "year", "name", "artists", "popularity")
    alone = F.when(F.col("song").isNull() | (F.size("by") == 0), F.col("id"))
    best = F.min(F.struct((-F.col("popularity")).alias("_order"), "id", "name", "artists", "popularity"))
    entries = ids.groupBy("year", "song", "by", alone.alias("_alone")).agg(best.alias("best")).select("year", "best.*")
    rank = F.row_number().over(Window.partitionBy("year").orderBy("_order", "id"))
    return (entries.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("year", "rank", "id", "name", "artists", "popularity"))
