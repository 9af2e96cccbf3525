"""Runnable jobs over a folder of catalogue tables.

Each job takes a SparkSession and the folder holding the Parquet tables
(``tracks``, ``genres``, ``track_lines``, ``genre_lines``), reads what it
needs with the fixed schemas and returns the result as a DataFrame; nothing
is collected.  Jobs whose purpose is to write something also have a
``write_*`` counterpart that takes an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import approx as X
from cadenza.operators import artists as A
from cadenza.operators import deliveries as D
from cadenza.operators import genres as G
from cadenza.operators import merge as M
from cadenza.operators import quality as Q
from cadenza.operators import trends as Y
from cadenza.operators.history import track_history as history_of
from cadenza.operators.nearest_genre import track_genres as closest_genres
from cadenza.operators.releases import song_releases as releases_of
from cadenza.operators.releases import yearly_top_songs as top_songs_of
from cadenza.operators.similar import similar_tracks as similar_to
from cadenza.plans import popularity as P
from cadenza.plans import reports as R
from cadenza.plans.refresh import refresh_catalogue as refresh
from cadenza.plans.text_files import text_file_reports as reports_from_files
from cadenza.plans.tuning import popularity_backtest as backtest
from cadenza.plans.tuning import tune_popularity_models as tune
from cadenza.schemas import GENRE_NAMES, TRACK_NAMES
from cadenza.session import scratch_path
from cadenza.sources.tables import read_genres, read_lines, read_tracks, table_path, write_snapshot


def tracks_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_tracks(spark, table_path(folder, "tracks"))


def genres_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_genres(spark, table_path(folder, "genres"))


# -- artist rankings --------------------------------------------------------

def artist_credits(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_credits(tracks_of(spark, folder))


def artist_song_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_song_counts(tracks_of(spark, folder))


def artist_song_counts_recent(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_song_counts_recent(tracks_of(spark, folder))


def artist_song_counts_recent_merged(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_song_counts_recent_merged(tracks_of(spark, folder))


def artist_song_counts_parsed(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_song_counts_parsed(tracks_of(spark, folder))


def artist_popular_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_popular_counts(tracks_of(spark, folder))


def artist_popular_counts_recent(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_popular_counts_recent(tracks_of(spark, folder))


def artist_longest_songs(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_longest_songs(tracks_of(spark, folder))


def artist_shortest_songs(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_shortest_songs(tracks_of(spark, folder))


def artist_yearly_credits(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_yearly_credits(tracks_of(spark, folder))


def artist_collaborations(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_collaborations(tracks_of(spark, folder))


def genre_popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    return G.genre_popularity_drift(genres_of(spark, folder), read_genre_lines(spark, folder))


def artist_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_summary(tracks_of(spark, folder))


# -- yearly trends ----------------------------------------------------------

def track_release_years(spark: SparkSession, folder: str) -> DataFrame:
    return Y.track_release_years(tracks_of(spark, folder))


def most_danceable_years(spark: SparkSession, folder: str) -> DataFrame:
    return Y.most_danceable_years(tracks_of(spark, folder))


def energy_popularity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return Y.energy_popularity_by_year(tracks_of(spark, folder))


def explicit_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return Y.explicit_share_by_year(tracks_of(spark, folder))


def explicit_share_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return Y.explicit_share_all_years(tracks_of(spark, folder))


def yearly_trends(spark: SparkSession, folder: str) -> DataFrame:
    return Y.yearly_trends(tracks_of(spark, folder))


def yearly_feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Y.yearly_feature_summary(tracks_of(spark, folder))


# -- genre rankings ---------------------------------------------------------

def most_popular_genres(spark: SparkSession, folder: str) -> DataFrame:
    return G.most_popular_genres(genres_of(spark, folder))


def most_danceable_genres(spark: SparkSession, folder: str) -> DataFrame:
    return G.most_danceable_genres(genres_of(spark, folder))


# -- popularity model -------------------------------------------------------

def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return P.train_test_split(tracks_of(spark, folder))


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return P.feature_correlations(P.assign_split(tracks_of(spark, folder)))


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    return P.select_features(P.feature_correlations(P.assign_split(tracks_of(spark, folder))))


def training_examples(spark: SparkSession, folder: str) -> DataFrame:
    split = P.assign_split(tracks_of(spark, folder))
    return P.training_examples(split, P.chosen_features(split))


def _fit(spark: SparkSession, folder: str, model: str) -> DataFrame:
    run = P.run_models(tracks_of(spark, folder), which=[model])
    return P.coefficients_frame(spark, run.models, model)


def fit_linear(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder, "linear")


def fit_lasso(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder, "lasso")


def fit_ridge(spark: SparkSession, folder: str) -> DataFrame:
    return _fit(spark, folder, "ridge")


def predict_popularity(spark: SparkSession, folder: str) -> DataFrame:
    run = P.run_models(tracks_of(spark, folder))
    return P.predict_popularity(run.examples, run.models)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return P.popularity_model_report(tracks_of(spark, folder))


def popularity_model_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.popularity_model_report(tracks_of(spark, folder))


def model_metric_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.model_metric_lines(P.popularity_model_report(tracks_of(spark, folder)))


def tune_popularity_models(spark: SparkSession, folder: str) -> DataFrame:
    return tune(tracks_of(spark, folder))


def popularity_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest(tracks_of(spark, folder))


# -- links between tracks ---------------------------------------------------

def similar_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return similar_to(tracks_of(spark, folder))


def song_releases(spark: SparkSession, folder: str) -> DataFrame:
    return releases_of(tracks_of(spark, folder))


def yearly_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    return top_songs_of(tracks_of(spark, folder))


def track_genres(spark: SparkSession, folder: str) -> DataFrame:
    return closest_genres(tracks_of(spark, folder), genres_of(spark, folder))


# -- deliveries -------------------------------------------------------------

def track_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "track_lines"))


def genre_lines_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "genre_lines"))


def read_track_lines(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_track_lines(track_lines_of(spark, folder))


def read_track_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_track_lines_strict(track_lines_of(spark, folder))


def track_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return D.track_line_rejects(track_lines_of(spark, folder))


def read_genre_lines(spark: SparkSession, folder: str) -> DataFrame:
    return D.read_genre_lines(genre_lines_of(spark, folder))


def genre_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return D.genre_line_rejects(genre_lines_of(spark, folder))


def land_track_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return D.land_track_deliveries(track_lines_of(spark, folder))


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    return D.delivery_audit(track_lines_of(spark, folder))


def upsert_tracks(spark: SparkSession, folder: str) -> DataFrame:
    landed = D.land_track_deliveries(track_lines_of(spark, folder))
    return M.upsert_tracks(tracks_of(spark, folder), landed)


def track_history(spark: SparkSession, folder: str) -> DataFrame:
    return history_of(tracks_of(spark, folder), D.land_track_deliveries(track_lines_of(spark, folder)))


def refresh_catalogue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge all deliveries and account for each; the refreshed tables go to ``out``, by default a new folder."""
    return refresh(tracks_of(spark, folder), track_lines_of(spark, folder), out or scratch_path(spark, "refresh"))


def upsert_genres(spark: SparkSession, folder: str) -> DataFrame:
    delivered = D.read_genre_lines(genre_lines_of(spark, folder))
    return M.upsert_genres(genres_of(spark, folder), delivered)


def catalogue_artist_song_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.artist_song_counts(upsert_tracks(spark, folder))


def score_delivered_tracks(spark: SparkSession, folder: str) -> DataFrame:
    run = P.run_models(tracks_of(spark, folder), which=["linear"])
    landed = D.land_track_deliveries(track_lines_of(spark, folder))
    return P.score_tracks(landed, run.models, "linear")


# -- quality and sketches ---------------------------------------------------

def track_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.track_quality_report(tracks_of(spark, folder))


def duplicate_track_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_track_ids(tracks_of(spark, folder))


def dedupe_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dedupe_tracks(tracks_of(spark, folder))


def approx_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_top_artists(tracks_of(spark, folder))


def approx_top_popular_artists(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_top_popular_artists(tracks_of(spark, folder))


def approx_distinct_artists_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_artists_by_year(tracks_of(spark, folder))


def duration_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return X.duration_quantiles_by_year(tracks_of(spark, folder))


# -- text reports -----------------------------------------------------------

def artist_song_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.artist_song_lines(tracks_of(spark, folder))


def artist_duration_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.artist_duration_lines(tracks_of(spark, folder))


def ranking_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.ranking_pair_lines(tracks_of(spark, folder), genres_of(spark, folder))


def energy_verdict_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.energy_verdict_lines(tracks_of(spark, folder))


def explicit_share_lines(spark: SparkSession, folder: str) -> DataFrame:
    return R.explicit_share_lines(tracks_of(spark, folder))


def catalogue_reports(spark: SparkSession, folder: str) -> DataFrame:
    return R.catalogue_reports(tracks_of(spark, folder), genres_of(spark, folder), model_metric_lines(spark, folder))


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How the deliveries would move every ranking and yearly trend."""
    return R.report_changes((tracks_of(spark, folder), genres_of(spark, folder)),
                            (upsert_tracks(spark, folder).select(*TRACK_NAMES), upsert_genres(spark, folder).select(*GENRE_NAMES)))


def text_file_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run all analyses from text files; files, quarantine and report lines go to ``out``, a new folder."""
    return reports_from_files(track_lines_of(spark, folder), genre_lines_of(spark, folder),
                              out or scratch_path(spark, "text-file-reports"))


# -- jobs that write --------------------------------------------------------

def write_catalogue_reports(spark: SparkSession, folder: str, out: str) -> None:
    """Run every report and write its lines as text, one folder per report."""
    R.write_reports(catalogue_reports(spark, folder), out)


def write_dedupe_tracks(spark: SparkSession, folder: str, out: str) -> None:
    """Write the catalogue without exact repeated rows as a Parquet table."""
    dedupe_tracks(spark, folder).write.mode("overwrite").parquet(out)


def write_land_track_deliveries(spark: SparkSession, folder: str, out: str,
                                rejects_out: str | None = None) -> None:
    """Write the landed deliveries (and optionally the quarantine) as Parquet tables.

    Overwriting with the same input gives the same table, so the job can be
    re-run safely.
    """
    land_track_deliveries(spark, folder).write.mode("overwrite").parquet(out)
    if rejects_out:
        track_line_rejects(spark, folder).write.mode("overwrite").parquet(rejects_out)


def write_upsert_tracks(spark: SparkSession, folder: str, out: str) -> None:
    """Write the merged catalogue (one row per id) as a Parquet table."""
    upsert_tracks(spark, folder).write.mode("overwrite").parquet(out)


def write_track_history(spark: SparkSession, folder: str, out: str) -> None:
    """Write the version history of all tracks as the newest snapshot of the table ``out``.

    With the same deliveries the table reads the same as before.
    """
    write_snapshot(track_history(spark, folder), out)


def write_upsert_genres(spark: SparkSession, folder: str, out: str) -> None:
    """Write the merged genre table (one row per name) as a Parquet table."""
    upsert_genres(spark, folder).write.mode("overwrite").parquet(out)


def write_yearly_feature_summary(spark: SparkSession, folder: str, out: str) -> None:
    """Write the yearly feature summary as a Parquet table."""
    yearly_feature_summary(spark, folder).write.mode("overwrite").parquet(out)


def write_score_delivered_tracks(spark: SparkSession, folder: str, out: str) -> None:
    """Write popularity predictions for landed deliveries as a Parquet table."""
    score_delivered_tracks(spark, folder).write.mode("overwrite").parquet(out)


def write_model_metric_lines(spark: SparkSession, folder: str, out: str) -> None:
    """Write the six model metric lines as one text file, in report order."""
    (model_metric_lines(spark, folder).coalesce(1).orderBy("position")
     .select("line").write.mode("overwrite").text(out))
