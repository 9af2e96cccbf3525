"""Artist rankings: credits, popular credits, recent credits, song lengths.

Every artist ranking starts from the credits of a track: its ``artists`` text
split into names (see ``cadenza.functions.credits``).  Counting and averaging
per name is a ``groupBy`` whose partial aggregation runs before the shuffle,
so a name credited on a third of all tracks costs one counter per task, not a
third of the data in one task.  Rankings are global top-k cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.credits import (
    BARE_COMMA, LIST_SEPARATOR, credit_names, java_trim, parsed_credit_names,
)
from cadenza.functions.dates import release_year
from cadenza.operators.ranking import top_k

RECENT_AFTER = 1970  # "last half century": release years strictly after this
TRACKS_PER_TASK = 100_000  # whose pairs of artists one task counts


def artist_credits(tracks: DataFrame, sep: str = LIST_SEPARATOR) -> DataFrame:
    """One row per credit: id, 0-based position in the artists text, artist.

    Repeated catalogue rows give repeated credits; null artists give none.
    """
    return tracks.select(
        "id", F.posexplode(credit_names("artists", sep)).alias("position", "artist")
    ).select("id", F.col("position").cast("int").alias("position"), "artist")


def _credits(tracks: DataFrame, *keep: str, sep: str = LIST_SEPARATOR) -> DataFrame:
    return tracks.select(*keep, F.explode(credit_names("artists", sep)).alias("artist"))


def _count_top(credits: DataFrame, k: int) -> DataFrame:
    counts = credits.groupBy("artist").agg(F.count(F.lit(1)).alias("n_songs"))
    return top_k(counts, k, F.desc("n_songs"), F.asc("artist"))


def _is_recent(after: int):
    return release_year("release_date") > F.lit(after)


def _is_nonzero_popularity():
    return F.col("popularity").isNotNull() & (F.col("popularity") != 0)


def artist_song_counts(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Artists credited on the most tracks; each collaborator gets a full credit."""
    return _count_top(_credits(tracks), k)


def artist_popular_counts(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Artists credited on the most tracks whose popularity is non-null and not 0."""
    return _count_top(_credits(tracks.where(_is_nonzero_popularity())), k)


def artist_popular_counts_recent(tracks: DataFrame, after: int = RECENT_AFTER,
                                 k: int = 10) -> DataFrame:
    """``artist_popular_counts`` restricted to release years after ``after``."""
    kept = tracks.where(_is_nonzero_popularity() & _is_recent(after))
    return _count_top(_credits(kept), k)


def recent_credit_counts_top(tracks: DataFrame, after: int = RECENT_AFTER,
                             k: int = 10) -> DataFrame:
    """Top ``k`` untrimmed post-``after`` credit names split at bare commas.

    Columns: name (untrimmed, as counted), n_songs; ordered by n_songs
    descending, then name.
    """
    credits = _credits(tracks.where(_is_recent(after)), sep=BARE_COMMA)
    counts = credits.groupBy(F.col("artist").alias("name")).agg(F.count(F.lit(1)).alias("n_songs"))
    return top_k(counts, k, F.desc("n_songs"), F.asc("name"))


def artist_song_counts_recent(tracks: DataFrame, after: int = RECENT_AFTER, k: int = 10,
                              merge: bool = False) -> DataFrame:
    """Artists credited on the most tracks released after ``after``.

    Credits are split at every bare comma, so a later-listed name keeps its
    leading space.  By default (the classic report) ``'Bo'`` and ``' Bo'`` are
    counted apart and only trimmed for display, so one artist can fill two
    rows.  ``merge=True`` trims before counting instead.
    """
    if merge:
        credits = _credits(tracks.where(_is_recent(after)), sep=BARE_COMMA)
        return _count_top(credits.select(java_trim("artist").alias("artist")), k)
    ranked = recent_credit_counts_top(tracks, after, k)
    return ranked.select(java_trim("name").alias("artist"), "n_songs")


def artist_song_counts_recent_merged(tracks: DataFrame, after: int = RECENT_AFTER,
                                     k: int = 10) -> DataFrame:
    """Post-``after`` credit counts with padded spellings merged before counting."""
    return artist_song_counts_recent(tracks, after, k, merge=True)


def artist_song_counts_parsed(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Credit counts reading artists as a quoted list literal.

    Names keep their commas, apostrophes and question marks; ``[]`` and
    unreadable text give no credits.
    """
    credits = tracks.select(F.explode(parsed_credit_names("artists")).alias("artist"))
    return _count_top(credits, k)


def _mean_seconds():
    # Exact 64-bit sum, one rounding for the mean and one for the unit change.
    return ((F.sum("duration_ms").cast("double") / F.count(F.lit(1)).cast("double"))
            / F.lit(1000.0))


def artist_mean_seconds(tracks: DataFrame) -> DataFrame:
    """Mean track length in seconds per credit name: artist, avg_seconds."""
    return (_credits(tracks, "duration_ms").groupBy("artist")
            .agg(_mean_seconds().alias("avg_seconds")))


def artist_longest_songs(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the highest mean track length, with minutes and seconds parts.

    No minimum number of tracks per artist.
    """
    return with_minutes(top_k(artist_mean_seconds(tracks), k, F.desc("avg_seconds"), F.asc("artist")))


def with_minutes(means: DataFrame) -> DataFrame:
    """artist and avg_seconds, with that length's whole minutes and left-over seconds."""
    minutes = F.floor(F.col("avg_seconds") / 60)
    return means.select(
        "artist", "avg_seconds",
        minutes.cast("int").alias("minutes"),
        F.floor(F.col("avg_seconds") - minutes * 60).cast("int").alias("seconds"),
    )


def artist_shortest_songs(tracks: DataFrame, k: int = 10) -> DataFrame:
    """Artists with the lowest mean track length in seconds."""
    return top_k(artist_mean_seconds(tracks), k, F.asc("avg_seconds"), F.asc("artist"))


def artist_summary(tracks: DataFrame, after: int = RECENT_AFTER) -> DataFrame:
    """Per credit name: all credits, popular credits, recent credits, mean length."""
    return artist_totals(tracks, after).drop("n_popular_recent")


def artist_totals(tracks: DataFrame, after: int = RECENT_AFTER) -> DataFrame:
    """What the artist rankings are cut from: ``artist_summary`` and n_popular_recent.

    One pass over the credits and one aggregation for all five measures.
    """
    credits = tracks.select(
        F.explode(credit_names("artists")).alias("artist"),
        _is_nonzero_popularity().alias("_popular"),
        F.coalesce(_is_recent(after), F.lit(False)).alias("_recent"),
        "duration_ms",
    )
    return credits.groupBy("artist").agg(
        F.count(F.lit(1)).alias("n_songs"),
        F.count_if("_popular").alias("n_popular"),
        F.count_if("_recent").alias("n_recent"),
        F.count_if(F.col("_popular") & F.col("_recent")).alias("n_popular_recent"),
        _mean_seconds().alias("avg_seconds"),
    )


def artist_yearly_credits(tracks: DataFrame) -> DataFrame:
    """Credits per name and release year: artist, release_year, n_credits.

    The year comes from the release date; tracks without one give no credits.
    """
    return (tracks.select(F.explode(credit_names("artists")).alias("artist"), release_year("release_date").alias("release_year"))
            .where("release_year is not null").groupBy("artist", "release_year").agg(F.count("*").alias("n_credits")))


def artist_collaborations(tracks: DataFrame) -> DataFrame:
    """Pairs of artists credited on the same tracks: artist_a, artist_b, n_tracks.

    Names are read from the list literal.  Each track id counts once, each pair is
    named in code-point order, and a name listed twice on a track is one.  Pairs are
    made within a track's own list, so nothing is joined.  Most pairs are rare, and a
    task holds all of its own, so the number of tasks grows with that of tracks.
    """
    tasks = tracks.count() // TRACKS_PER_TASK + 1
    lists = (tracks.select("id", "artists").repartition(tasks, "id").dropDuplicates(["id"])
             .select(F.array_distinct(parsed_credit_names("artists")).alias("names")))
    return (lists.select("names", F.explode("names").alias("artist_a"))
            .select("artist_a", F.explode(F.filter("names", lambda n: n > F.col("artist_a"))).alias("artist_b"))
            .repartition(tasks, "artist_a", "artist_b")
            .groupBy("artist_a", "artist_b").agg(F.count("*").alias("n_tracks")))

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the rankings return, used by the
# test suite to check the Spark plans against an independent engine over the
# same tables.

_DUCK_CREDITS = """
  SELECT id, popularity, release_date, duration_ms,
         regexp_replace(piece, '[\\[\\]''"?]', '', 'g') AS artist
  FROM (SELECT *, unnest(string_split(artists, '{sep}')) AS piece
        FROM tracks WHERE artists IS NOT NULL)
"""
_DUCK_YEAR = ("CASE WHEN regexp_full_match(split_part(release_date, '-', 1), '[+-]?[0-9]+') "
              "THEN TRY_CAST(split_part(release_date, '-', 1) AS INTEGER) END")

ARTIST_SONG_COUNTS_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=', ')})
SELECT artist, CAST(count(*) AS BIGINT) AS n_songs FROM c
GROUP BY artist ORDER BY n_songs DESC, artist LIMIT 10
"""

ARTIST_POPULAR_COUNTS_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=', ')})
SELECT artist, CAST(count(*) AS BIGINT) AS n_songs FROM c
WHERE popularity IS NOT NULL AND popularity <> 0
GROUP BY artist ORDER BY n_songs DESC, artist LIMIT 10
"""

ARTIST_POPULAR_COUNTS_RECENT_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=', ')})
SELECT artist, CAST(count(*) AS BIGINT) AS n_songs FROM c
WHERE popularity IS NOT NULL AND popularity <> 0 AND {_DUCK_YEAR} > 1970
GROUP BY artist ORDER BY n_songs DESC, artist LIMIT 10
"""

ARTIST_SONG_COUNTS_RECENT_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=',')}),
top AS (SELECT artist, CAST(count(*) AS BIGINT) AS n_songs FROM c
        WHERE {_DUCK_YEAR} > 1970
        GROUP BY artist ORDER BY n_songs DESC, artist LIMIT 10)
SELECT regexp_replace(artist, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS artist, n_songs
FROM top ORDER BY n_songs DESC, top.artist
"""

ARTIST_SONG_COUNTS_RECENT_MERGED_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=',')})
SELECT regexp_replace(artist, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS a2,
       CAST(count(*) AS BIGINT) AS n_songs FROM c
WHERE {_DUCK_YEAR} > 1970
GROUP BY a2 ORDER BY n_songs DESC, a2 LIMIT 10
"""

ARTIST_CREDITS_SQL = """
SELECT id, CAST(pos - 1 AS INTEGER) AS position,
       regexp_replace(arr[pos], '[\\[\\]''"?]', '', 'g') AS artist
FROM (SELECT id, string_split(artists, ', ') AS arr,
             generate_subscripts(string_split(artists, ', '), 1) AS pos
      FROM tracks WHERE artists IS NOT NULL)
"""

ARTIST_MEAN_SECONDS_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=', ')})
SELECT artist, (CAST(sum(duration_ms) AS DOUBLE) / count(*)) / 1000.0 AS avg_seconds
FROM c GROUP BY artist
"""

ARTIST_LONGEST_SONGS_SQL = f"""
WITH m AS ({ARTIST_MEAN_SECONDS_SQL})
SELECT artist, avg_seconds, CAST(floor(avg_seconds / 60) AS INTEGER) AS minutes,
       CAST(floor(avg_seconds - 60 * floor(avg_seconds / 60)) AS INTEGER) AS seconds
FROM m ORDER BY avg_seconds DESC, artist LIMIT 10
"""

ARTIST_SHORTEST_SONGS_SQL = f"""
WITH m AS ({ARTIST_MEAN_SECONDS_SQL})
SELECT artist, avg_seconds FROM m ORDER BY avg_seconds, artist LIMIT 10
"""

ARTIST_SUMMARY_SQL = f"""
WITH c AS ({_DUCK_CREDITS.format(sep=', ')})
SELECT artist, CAST(count(*) AS BIGINT) AS n_songs,
       CAST(count(*) FILTER (WHERE popularity IS NOT NULL AND popularity <> 0) AS BIGINT) AS n_popular,
       CAST(count(*) FILTER (WHERE {_DUCK_YEAR} > 1970) AS BIGINT) AS n_recent,
       (CAST(sum(duration_ms) AS DOUBLE) / count(*)) / 1000.0 AS avg_seconds
FROM c GROUP BY artist
"""

_DUCK_ITEM = """(?:'(?:[^'\\\\]|\\\\.)*'|"(?:[^"\\\\]|\\\\.)*")"""

ARTIST_SONG_COUNTS_PARSED_SQL = f"""
WITH items AS (
  SELECT unnest(regexp_extract_all(artists, '{_DUCK_ITEM.replace("'", "''")}', 0)) AS item
  FROM tracks
  WHERE regexp_full_match(artists,
          '\\[(?:{_DUCK_ITEM.replace("'", "''")}(?:, {_DUCK_ITEM.replace("'", "''")})*)?\\]')
)
SELECT regexp_replace(substr(item, 2, length(item) - 2), '\\\\(.)', '\\1', 'g') AS artist,
       CAST(count(*) AS BIGINT) AS n_songs
FROM items GROUP BY artist ORDER BY n_songs DESC, artist LIMIT 10
"""
