"""Judging popularity models: by cross-validation, and on each year from the years before.

All that the regressions need of a group of tracks are the sums of products of their
features and label.  One pass over the catalogue gathers these sums for every fold or
year; the sums of the groups to learn from are then added up, and each feature choice,
fit and error follows from a matrix of ten features, whatever the size of the catalogue.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.plans.popularity import LABEL_OFFSET, MODELS, N_FEATURES, PENALTY, SEED, assign_split, eligible_tracks
from cadenza.schemas import FEATURE_CANDIDATES

FOLDS = 5
MIN_TRAIN = 50  # earlier tracks without which a year is not predicted


def product_sums(rows: DataFrame, group: Column) -> dict[int, np.ndarray]:
    """Per ``group`` of eligible rows, sums of products of (1, ten features, label)."""
    names = ["one", *FEATURE_CANDIDATES, "label"]
    values = rows.select(group.alias("group"), F.lit(1.0).alias("one"),
                          *[F.col(c).cast("double").alias(c) for c in FEATURE_CANDIDATES],
                          (F.col("popularity") - LABEL_OFFSET).cast("double").alias("label"))
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = values.groupBy("group").agg(*[F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs]).collect()
    out = {}
    for row in sums:
        m = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, row[1:]):
            m[i, j] = m[j, i] = value
        out[row["group"]] = m
    return out


def fold_sums(tracks: DataFrame, folds: int = FOLDS) -> dict[int, np.ndarray]:
    """The sums of each fold of the train rows.

    A row's fold comes from the hash that also decides its split, so copies of a track
    share a fold.
    """
    fold = F.conv(F.substring(F.md5(F.concat(F.lit(f"{SEED}:"), "id")), 9, 8), 16, 10).cast("long") % folds
    return product_sums(assign_split(tracks).where("split = 'train'"), fold)


def ranked_features(sums: np.ndarray) -> list[int]:
    """Feature numbers by absolute correlation with the label; constant ones come last."""
    mean = sums[0] / sums[0, 0]
    covariance = sums / sums[0, 0] - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(covariance.diagonal(), 0))
    varies = spread > 1e-7 * np.sqrt(sums.diagonal() / sums[0, 0])  # more than rounding leaves
    strength = np.full(len(spread), -1.0)
    if varies[-1]:
        strength[varies] = np.abs(covariance[varies, -1]) / (spread[varies] * spread[-1])
    return sorted(range(1, len(sums) - 1), key=lambda i: (-strength[i], i))


def fit(model: str, gram: np.ndarray, target: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """Coefficients that minimise the model's objective.

    ``gram`` and ``target`` are means of products of the features with each other and
    with the label.  The objective is half the mean squared error plus the penalty:
    on absolute values for lasso, on half the squares for ridge.
    """
    size = np.sqrt(gram.diagonal())
    size = np.where(size > 0, size, 1.0)
    if model == "ridge":
        gram = gram + penalty * np.eye(len(gram))
        size = np.sqrt(gram.diagonal())
    scaled, aim = gram / np.outer(size, size), target / size
    weights = np.linalg.lstsq(scaled, aim, rcond=1e-13)[0]
    if model == "lasso":
        # One coefficient at a time, each set to its best value, until none moves.
        limits = penalty / size
        for _ in range(100_000):
            moved = 0.0
            for j, limit in enumerate(limits):
                if scaled[j, j]:
                    pull = aim[j] - scaled[j] @ weights + scaled[j, j] * weights[j]
                    new = np.sign(pull) * max(abs(pull) - limit, 0.0) / scaled[j, j]
                    moved, weights[j] = max(moved, abs(new - weights[j])), new
            if moved <= 1e-11 * max(1.0, np.abs(weights).max()):
                break
    return weights / size


def trained(model: str, sums: np.ndarray, chosen: list[int], penalty: float = PENALTY) -> np.ndarray:
    """Coefficients of the ``chosen`` features, fitted to the rows behind ``sums``."""
    return fit(model, sums[np.ix_(chosen, chosen)] / sums[0, 0], sums[chosen, -1] / sums[0, 0], penalty)


def squared_error(sums: np.ndarray, chosen: list[int], weights: np.ndarray) -> float:
    """Summed squared error of a model's predictions for the rows behind ``sums``."""
    return float(sums[-1, -1] - 2 * weights @ sums[chosen, -1] + weights @ sums[np.ix_(chosen, chosen)] @ weights)


def tune_popularity_models(tracks: DataFrame, folds: int = FOLDS, penalty: float = PENALTY) -> DataFrame:
    """Cross-validated error of each regression with one to ten features.

    Every fold of the train rows is predicted by models that saw only the other folds,
    with features chosen on these anew.  Returns model, n_features, mse over all train
    rows, and best, true for the row with the smallest error.  Test rows take no part.
    Without train rows in at least two folds there is nothing to compare and no row.
    """
    sums = fold_sums(tracks, folds)
    total = sum(sums.values())
    errors = {(m, k): 0.0 for m in MODELS for k in range(1, len(FEATURE_CANDIDATES) + 1)}
    for held in sums.values() if len(sums) > 1 else ():
        others = total - held
        order = ranked_features(others)
        for model, k in errors:
            chosen = order[:k]
            errors[model, k] += squared_error(held, chosen, trained(model, others, chosen, penalty))
    best = min(errors, key=errors.get)
    rows = [(m, k, float(e / total[0, 0]), (m, k) == best) for (m, k), e in errors.items()] if len(sums) > 1 else []
    return tracks.sparkSession.createDataFrame(rows, "model string, n_features int, mse double, best boolean")


def popularity_backtest(tracks: DataFrame, min_train: int = MIN_TRAIN, penalty: float = PENALTY) -> DataFrame:
    """How well each regression would have predicted a year's tracks from earlier years.

    For every year with at least ``min_train`` eligible tracks before it, features are
    chosen and models fitted on those earlier tracks alone.  Returns year, model, n_tracks,
    mse, and naive_mse, the error of always guessing the earlier tracks' mean.  Tracks of
    unknown year take no part.
    """
    years = product_sums(eligible_tracks(tracks).where("year is not null"), F.col("year"))
    earlier, rows = np.zeros((len(FEATURE_CANDIDATES) + 2,) * 2), []
    for year, held in sorted(years.items()):
        if earlier[0, 0] >= min_train:
            chosen, n = ranked_features(earlier)[:N_FEATURES], held[0, 0]
            naive = squared_error(held, [0], np.array([earlier[0, -1] / earlier[0, 0]]))
            rows += [(year, m, int(n), float(squared_error(held, chosen, trained(m, earlier, chosen, penalty)) / n), float(naive / n))
                     for m in MODELS]
        earlier = earlier + held
    return tracks.sparkSession.createDataFrame(rows, "year int, model string, n_tracks long, mse double, naive_mse double")
