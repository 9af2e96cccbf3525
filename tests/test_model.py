"""Popularity model: split, feature choice, fits against closed forms, metrics."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.plans import popularity as P
from cadenza.schemas import FEATURE_CANDIDATES
from cadenza.sources.tables import read_tracks, table_path
from tests.conftest import track, tracks_df


@pytest.fixture(scope="module")
def run(spark, data_dir):
    tracks = read_tracks(spark, table_path(str(data_dir / "sf0.01"), "tracks"))
    return P.run_models(tracks)


@pytest.fixture(scope="module")
def train_matrix(run):
    pdf = run.examples.where("split = 'train'").toPandas()
    return pdf[P.EXAMPLE_COLUMNS].to_numpy(), pdf["label"].to_numpy()


def test_linear_matches_normal_equations(run, train_matrix):
    X, y = train_matrix
    w = np.linalg.solve(X.T @ X, X.T @ y)
    assert np.allclose(run.models.coefficients["linear"], w, rtol=1e-6, atol=1e-9)


def test_ridge_matches_closed_form(run, train_matrix):
    X, y = train_matrix
    n = len(y)
    w = np.linalg.solve(X.T @ X / n + P.PENALTY * np.eye(X.shape[1]), X.T @ y / n)
    assert np.allclose(run.models.coefficients["ridge"], w, rtol=1e-6, atol=1e-9)


def test_lasso_meets_optimality_conditions(run, train_matrix):
    X, y = train_matrix
    n = len(y)
    w = np.array(run.models.coefficients["lasso"])
    grad = X.T @ (X @ w - y) / n            # gradient of the squared-error part
    for g, wj in zip(grad, w):
        if abs(wj) > 1e-9:
            assert g == pytest.approx(-P.PENALTY * np.sign(wj), abs=1e-4)
        else:
            assert abs(g) <= P.PENALTY + 1e-4


def test_five_distinct_candidates_chosen(run):
    assert len(run.models.features) == 5
    assert set(run.models.features) <= set(FEATURE_CANDIDATES)


def test_split_ignores_partitioning(spark, data_dir):
    tracks = read_tracks(spark, table_path(str(data_dir / "sf0.01"), "tracks"))
    one = sorted(P.train_test_split(tracks.coalesce(1)).collect())
    many = sorted(P.train_test_split(tracks.repartition(8)).collect())
    assert one == many
    share = sum(1 for r in one if r["split"] == "test") / len(one)
    assert 0.27 < share < 0.33


def test_test_rows_never_change_the_choice(spark, data_dir):
    tracks = read_tracks(spark, table_path(str(data_dir / "sf0.01"), "tracks"))
    split = P.assign_split(tracks)
    scrambled = split.withColumn(
        "popularity", F.when(F.col("split") == "test", F.lit(100) - F.col("popularity"))
        .otherwise(F.col("popularity")))
    assert P.chosen_features(split) == P.chosen_features(scrambled)


def test_constant_feature_has_null_correlation_and_ranks_last(spark):
    rows = [track(f"id{i}", "['A']", danceability=0.1 * (i % 7), energy=0.3,
                  popularity=(i * 37) % 101) for i in range(400)]
    split = P.assign_split(tracks_df(spark, rows))
    corrs = {r["feature"]: r["corr"] for r in P.feature_correlations(split).collect()}
    assert corrs["energy"] is None
    ranked = [r["feature"] for r in P.select_features(P.feature_correlations(split), k=10)
              .orderBy("rank").collect()]
    assert ranked.index("energy") > ranked.index("danceability")


def test_metrics_by_hand(spark):
    preds = spark.createDataFrame(
        [("a", "linear", "test", 1.0, 2.0), ("b", "linear", "test", 2.0, 4.0),
         ("c", "linear", "test", 3.0, 6.0)],
        "id string, model string, split string, label double, prediction double")
    m = P.regression_metrics(preds).first()
    assert m["mse"] == pytest.approx(14 / 3)
    assert m["r2"] == pytest.approx(-6.0)
    assert m["r2_swapped"] == pytest.approx(-0.75)


def test_report_lines_order(spark, run):
    metrics = P.regression_metrics(P.predict_popularity(run.examples, run.models))
    lines = P.model_metric_lines(metrics).collect()
    assert [r["metric_name"] for r in lines] == [n for n, _, _ in P.METRIC_LINES]
    first = lines[0]
    assert first["line"].startswith("LinRegTestMetrics R-squared=")
    assert float(first["line"].split("MSE = ")[1]) == pytest.approx(first["mse"], rel=1e-12)


def test_examples_hold_the_chosen_fields_of_every_eligible_row(spark):
    rows = [track("a", "['A']", popularity=61, energy=0.25, duration_ms=1000), track("a", "['A']", popularity=61, energy=0.25, duration_ms=1000),
            track("b", "['B']", popularity=0, energy=0.5), track("c", "['C']", popularity=None), track("d", "['D']", tempo=None)]
    split = P.assign_split(tracks_df(spark, rows))
    got = sorted(tuple(r) for r in P.training_examples(split, ["energy", "duration_ms"]).collect())
    side = lambda i: "test" if int(hashlib.md5(f"1:{i}".encode()).hexdigest()[:8], 16) < 0.3 * 2 ** 32 else "train"
    assert got == [("a", side("a"), 60.0, 0.25, 1000.0)] * 2 + [("b", side("b"), -1.0, 0.5, 200000.0)]


def test_predictions_are_weighted_sums_of_the_features(spark):
    examples = spark.createDataFrame([("a", "train", 9.0, 1.0, 2.0), ("b", "test", 4.0, -1.0, 0.5)],
                                     "id string, split string, label double, f1 double, f2 double")
    models = P.PopularityModels(["energy", "valence"], {"linear": [3.0, 1.0], "lasso": [0.0, 2.0], "ridge": [1.0, -1.0]})
    got = {(r.id, r.model): (r.split, r.label, r.prediction) for r in P.predict_popularity(examples, models).collect()}
    assert got == {("a", "linear"): ("train", 9.0, 5.0), ("a", "lasso"): ("train", 9.0, 4.0), ("a", "ridge"): ("train", 9.0, -1.0),
                   ("b", "linear"): ("test", 4.0, -2.5), ("b", "lasso"): ("test", 4.0, 1.0), ("b", "ridge"): ("test", 4.0, -1.5)}
