"""Text reports: the catalogue's rankings and trends as printable lines.

``ranking_rows`` holds every ranking and yearly trend: its name, each row's rank,
what the row is about, the measured value and the line of text.  The catalogue is
aggregated once per artist and once per year, and all of these reports are cut from
the two results.  ``write_reports`` writes the lines as text files, one folder per
report.  A report is a top-k or one row per year, so ranking it with an unpartitioned
window is cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.credits import java_trim
from cadenza.functions.formatting import double_text, float32_percent
from cadenza.operators import artists as A
from cadenza.operators import genres as G
from cadenza.operators import trends as Y
from cadenza.operators.ranking import highest_first, top_k, with_rank
from cadenza.session import measured

# The track columns that rankings and trends read.
REPORTED = ["artists", "danceability", "duration_ms", "energy", "explicit", "popularity", "release_date", "year"]

# Sentence halves of the yearly energy verdict.
CORRELATED_TEXT = " A song's popularity and energy showed a correlation. "
NOT_CORRELATED_TEXT = " A song's popularity and energy did not show a correlation. "
LESS_ENERGETIC_TEXT = "Songs this year were on average less energetic."
MORE_ENERGETIC_TEXT = "Songs this year were on average more energetic."


def _rows(report: str, df: DataFrame, order: list[Column], item: str, value: str, line: Column) -> DataFrame:
    return with_rank(df, *order).select(
        F.lit(report).alias("report"), "rank", F.col(item).cast("string").alias("item"),
        F.col(value).cast("double").alias("value"), line.alias("line"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _only(rows: DataFrame, *reports: str) -> DataFrame:
    return rows.where(F.col("report").isin(*reports)).select("report", "rank", "line")


def _pair(key: str, value: Column) -> Column:
    return F.concat(F.lit("("), _text(key), F.lit(","), value, F.lit(")"))


def _verdict_line() -> Column:
    return F.concat(
        F.lit("In "), _text("year"),
        F.when(F.col("correlated"), F.lit(CORRELATED_TEXT)).otherwise(F.lit(NOT_CORRELATED_TEXT)),
        F.when(F.col("less_energetic"), F.lit(LESS_ENERGETIC_TEXT))
        .otherwise(F.lit(MORE_ENERGETIC_TEXT)))


def _share_line() -> Column:
    total = F.col("n_explicit") + F.col("n_clean")
    return F.concat(F.lit("Year: "), _text("year"),
                    F.lit(", Explicit: "), float32_percent("n_explicit", total).cast("string"),
                    F.lit("%, Non-Explicit: "), float32_percent("n_clean", total).cast("string"),
                    F.lit("%"))


def _artist_rows(artists: DataFrame, recent: DataFrame, recent_item: str = "artist") -> list[DataFrame]:
    """Reports cut from the totals per artist; ``recent`` are the top untrimmed recent names.

    They are listed trimmed, or as counted with ``recent_item`` "name".
    """
    released = F.concat(F.col("artist"), F.lit(" released "), _text("n_songs"), F.lit(" songs"))

    def top(count):
        return (top_k(artists.where(F.col(count) > 0), 10, F.desc(count), F.asc("artist"))
                .select("artist", F.col(count).alias("n_songs")))

    by_count = [F.desc("n_songs"), F.asc("artist")]
    longest = A.with_minutes(top_k(artists, 10, F.desc("avg_seconds"), F.asc("artist")))
    shortest = top_k(artists, 10, F.asc("avg_seconds"), F.asc("artist"))
    short_line = F.concat(F.col("artist"), F.lit(": "), double_text("avg_seconds"), F.lit("seconds"))
    long_line = F.concat(short_line, F.lit(" or "), _text("minutes"), F.lit("minutes "), _text("seconds"), F.lit("seconds"))
    return [
        _rows("artist_song_counts", top("n_songs"), by_count, "artist", "n_songs", released),
        _rows("artist_song_counts_recent", recent.withColumn("artist", java_trim("name")),
              [F.desc("n_songs"), F.asc("name")], recent_item, "n_songs", released),
        _rows("artist_popular_counts", top("n_popular"), by_count, "artist", "n_songs", _pair("artist", _text("n_songs"))),
        _rows("artist_popular_counts_recent", top("n_popular_recent"), by_count, "artist", "n_songs",
              _pair("artist", _text("n_songs"))),
        _rows("artist_longest_songs", longest, [F.desc("avg_seconds"), F.asc("artist")], "artist", "avg_seconds", long_line),
        _rows("artist_shortest_songs", shortest, [F.asc("avg_seconds"), F.asc("artist")], "artist", "avg_seconds", short_line),
    ]


def _year_rows(years: DataFrame) -> list[DataFrame]:
    """Reports cut from the trends per year."""
    danceable = [highest_first("avg_danceability"), F.asc("year")]
    gaps = years.where("n_popular > 0").select("year", "mean_gap", *Y.energy_verdicts(F.col("mean_gap")))
    return [
        _rows("most_danceable_years", top_k(years, 5, *danceable), danceable, "year", "avg_danceability",
              _pair("year", double_text("avg_danceability"))),
        _rows("energy_popularity_by_year", gaps, [F.asc("year")], "year", "mean_gap", _verdict_line()),
        _rows("explicit_share_by_year", years.where("n_explicit > 0 and n_clean > 0"), [F.asc("year")],
              "year", "explicit_pct", _share_line()),
    ]


def _genre_rows(genres: DataFrame) -> list[DataFrame]:
    """Reports over single genre rows."""
    return [_rows(report, df, [highest_first(measure), F.asc("genre")], "genre", measure, _pair("genre", double_text(measure)))
            for report, df, measure in (("most_popular_genres", G.most_popular_genres(genres), "popularity"),
                                        ("most_danceable_genres", G.most_danceable_genres(genres), "danceability"))]


def ranking_rows(tracks: DataFrame, genres: DataFrame, recent_item: str = "artist") -> DataFrame:
    """Every ranking and yearly trend: report, rank, item, value, line."""
    artists = measured(A.artist_totals(tracks), "artist-totals")
    years = measured(Y.yearly_trends(tracks), "yearly-trends")
    return _union(_artist_rows(artists, A.recent_credit_counts_top(tracks), recent_item) + _year_rows(years) + _genre_rows(genres))


def report_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """How every ranking and yearly trend moves between two states of (tracks, genres).

    One row per report and item that either state lists: report, item, old_rank, new_rank,
    old_value, new_value.  Rank and value are null where a state lacks the item;
    an item that takes several places has its best.  Repeated
    rows count once and NaN counts as unknown, so that one bad value hides no yearly mean.
    Each state is written once, with the columns that reports read, and all are cut from that.
    """
    def standings(state: tuple[DataFrame, DataFrame], side: str) -> DataFrame:
        needed = (state[0].select("id", *REPORTED), state[1])
        known = [measured(df.distinct().select(*[F.nullif(c, F.lit(float("nan"))).alias(c) if kind == "double" else c for c, kind in df.dtypes]),
                          f"{side}-state") for df in needed]
        return (ranking_rows(*known, recent_item="name").where("report <> 'artist_shortest_songs'")
                .select("report", "item", F.col("rank").alias(f"{side}_rank"), F.col("value").alias(f"{side}_value")))

    both = standings(before, "old").unionByName(standings(after, "new"), allowMissingColumns=True)
    return both.groupBy("report", "item").agg(
        *[F.min(f"{side}_rank").alias(f"{side}_rank") for side in ("old", "new")],
        *[F.min_by(f"{side}_value", f"{side}_rank").alias(f"{side}_value") for side in ("old", "new")])


def artist_song_lines(tracks: DataFrame) -> DataFrame:
    """'{artist} released {n} songs' for the all-years and the recent ranking."""
    rows = _union(_artist_rows(A.artist_totals(tracks), A.recent_credit_counts_top(tracks))[:2])
    return _only(rows, "artist_song_counts", "artist_song_counts_recent")


def artist_duration_lines(tracks: DataFrame) -> DataFrame:
    """Longest: '{a}: {s}seconds or {m}minutes {r}seconds'; shortest: '{a}: {s}seconds'."""
    rows = _union(_artist_rows(A.artist_totals(tracks), A.recent_credit_counts_top(tracks))[4:])
    return _only(rows, "artist_longest_songs", "artist_shortest_songs")


def ranking_pair_lines(tracks: DataFrame, genres: DataFrame) -> DataFrame:
    """'({key},{value})' lines for the popular-artist, danceable-year and genre rankings."""
    return _only(ranking_rows(tracks, genres), "artist_popular_counts", "artist_popular_counts_recent",
                 "most_danceable_years", "most_popular_genres", "most_danceable_genres")


def energy_verdict_lines(tracks: DataFrame) -> DataFrame:
    """One two-sentence verdict line per year: year, line."""
    return Y.energy_popularity_by_year(tracks).select("year", _verdict_line().alias("line")).orderBy("year")


def explicit_share_lines(tracks: DataFrame) -> DataFrame:
    """'Year: {y}, Explicit: {p}%, Non-Explicit: {q}%' with whole-number shares."""
    return Y.explicit_share_by_year(tracks).select("year", _share_line().alias("line")).orderBy("year")


def catalogue_reports(tracks: DataFrame, genres: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Every report's lines in one DataFrame: report, rank, line.

    ``scores``, if given, are the model score lines (position, line) to add.
    """
    lines = ranking_rows(tracks, genres).select("report", "rank", "line")
    if scores is None:
        return lines
    return lines.unionByName(scores.select(F.lit("popularity_models").alias("report"), F.col("position").alias("rank"), "line"))


def write_reports(lines: DataFrame, path: str) -> None:
    """Write report lines (report, rank, line) as text, one folder ``report=<name>`` per report.

    Each report is small, so one task writes each report's lines in rank order.
    """
    (lines.repartition("report").sortWithinPartitions("report", "rank")
     .select("report", "line").write.mode("overwrite").partitionBy("report").text(path))
