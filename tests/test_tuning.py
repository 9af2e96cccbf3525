"""Cross-validated model choice against plain NumPy fits on the rows themselves."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from cadenza import jobs
from cadenza.plans.popularity import PENALTY, split_label
from cadenza.plans.tuning import popularity_backtest, tune_popularity_models
from cadenza.schemas import FEATURE_CANDIDATES
from tests.conftest import tracks_df


def _rows(spark, data_dir):
    df = jobs.tracks_of(spark, str(data_dir / "sf0.001")).dropna(subset=["popularity", *FEATURE_CANDIDATES])
    rows = df.where(split_label() == "train").select("id", "popularity", *FEATURE_CANDIDATES).toPandas()
    fold = np.array([int(hashlib.md5(f"1:{i}".encode()).hexdigest()[8:16], 16) % 5 for i in rows["id"]])
    return fold, rows[FEATURE_CANDIDATES].to_numpy(float), rows["popularity"].to_numpy(float) - 1


def test_errors_equal_fits_on_rows(spark, data_dir):
    fold, x, y = _rows(spark, data_dir)
    got = {(r.model, r.n_features): r for r in jobs.tune_popularity_models(spark, str(data_dir / "sf0.001")).collect()}
    assert len(got) == 30 and sum(r.best for r in got.values()) == 1
    assert min(r.mse for r in got.values()) == next(r.mse for r in got.values() if r.best)
    for k in (1, 4, 10):
        errors = {"linear": 0.0, "ridge": 0.0, "lasso": 0.0}
        for f in range(5):
            a, b, held, aim = x[fold != f], y[fold != f], x[fold == f], y[fold == f]
            strength = [-abs(np.corrcoef(a[:, j], b)[0, 1]) for j in range(10)]
            use = np.argsort(strength, kind="stable")[:k]
            a, held = a[:, use], held[:, use]
            n = len(b)
            errors["linear"] += ((aim - held @ np.linalg.lstsq(a, b, rcond=None)[0]) ** 2).sum()
            ridge = np.linalg.solve(a.T @ a / n + PENALTY * np.eye(k), a.T @ b / n)
            errors["ridge"] += ((aim - held @ ridge) ** 2).sum()
            # Proximal steps on scaled columns: slow, but unlike the fit under test.
            size = np.sqrt((a ** 2).mean(0))
            s, w = a / size, np.zeros(k)
            gram, pull = s.T @ s / n, s.T @ b / n
            step = 1 / np.linalg.eigvalsh(gram)[-1]
            for _ in range(60_000):
                w = w - step * (gram @ w - pull)
                w = np.sign(w) * np.maximum(np.abs(w) - step * PENALTY / size, 0)
            errors["lasso"] += ((aim - held @ (w / size)) ** 2).sum()
        for model, e in errors.items():
            assert np.isclose(got[model, k].mse, e / len(y), rtol=1e-6), (model, k)


def test_test_rows_change_nothing_and_copies_count(spark, data_dir):
    tracks = jobs.tracks_of(spark, str(data_dir / "sf0.001"))
    order = ["model", "n_features"]
    mse = lambda df: [r.mse for r in tune_popularity_models(df).orderBy(*order).collect()]
    plain = mse(tracks)
    assert np.allclose(mse(tracks.withColumn("popularity", F.when(split_label() == "test", 0).otherwise(F.col("popularity")))), plain)
    assert np.allclose(mse(tracks.union(tracks)), plain)
    assert not np.allclose(mse(tracks.union(tracks.where("popularity > 60"))), plain)


def test_no_train_rows_give_no_result(spark):
    assert tune_popularity_models(tracks_df(spark, [])).count() == 0


def test_years_are_predicted_from_earlier_years(spark, data_dir):
    tracks = jobs.tracks_of(spark, str(data_dir / "sf0.001"))
    rows = tracks.dropna(subset=["popularity", *FEATURE_CANDIDATES]).select("year", "popularity", *FEATURE_CANDIDATES).toPandas()
    got = {(r.year, r.model): r for r in popularity_backtest(tracks).collect()}
    sizes = rows.groupby("year").size().sort_index()
    tested = [y for y in sizes.index if sizes[sizes.index < y].sum() >= 50]
    assert got.keys() == {(y, m) for y in tested for m in ("linear", "lasso", "ridge")}
    x, y = rows[FEATURE_CANDIDATES].to_numpy(float), rows["popularity"].to_numpy(float) - 1
    for year in (tested[0], tested[len(tested) // 2], tested[-1]):
        old, now = (rows["year"] < year).to_numpy(), (rows["year"] == year).to_numpy()
        use = np.argsort([-abs(np.corrcoef(x[old, j], y[old])[0, 1]) for j in range(10)], kind="stable")[:5]
        a, b, n = x[old][:, use], y[old], old.sum()
        ridge = np.linalg.solve(a.T @ a / n + PENALTY * np.eye(5), a.T @ b / n)
        linear = np.linalg.lstsq(a, b, rcond=None)[0]
        for model, w in (("ridge", ridge), ("linear", linear)):
            assert np.isclose(got[year, model].mse, ((y[now] - x[now][:, use] @ w) ** 2).mean(), rtol=1e-6)
        assert np.isclose(got[year, "lasso"].naive_mse, ((y[now] - b.mean()) ** 2).mean()) and got[year, "lasso"].n_tracks == now.sum()
    last = tested[-1]
    changed = {(r.year, r.model): r.mse for r in popularity_backtest(
        tracks.withColumn("popularity", F.when(F.col("year") == last, 1).otherwise(F.col("popularity")))).collect()}
    assert all(np.isclose(changed[k], r.mse) for k, r in got.items() if k[0] < last)
    assert popularity_backtest(tracks.limit(0)).count() == 0
