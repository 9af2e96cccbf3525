"""Popularity regression: split, feature choice, three fits, scores.

The job predicts a track's popularity from its audio features:

1. Eligible rows are tracks whose popularity and ten candidate features are
   all known.  Each row is assigned to the test split (about 30%) or the train
   split by a hash of a seed and its id, so the assignment never depends on
   partitioning or row order and every copy of a track lands on the same side.
2. On train rows only, the Pearson correlation of each candidate with
   popularity is computed in a single aggregation; the five candidates with
   the largest absolute correlation are kept.
3. The label is ``popularity - 1``.  Three linear models without intercept or
   feature scaling are fitted on the train rows with Spark ML: least squares,
   lasso (L1 penalty 0.01) and ridge (L2 penalty 0.01).
4. Predictions and the metrics of every model on both splits are computed in
   one more pass.

Only scalar statistics (ten correlations, one deviation, five coefficients per
model) ever reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.formatting import double_text
from cadenza.operators.ranking import with_rank
from cadenza.schemas import FEATURE_CANDIDATES

SEED = 1
TEST_SHARE = 0.3
LABEL_OFFSET = 1       # label = popularity - 1; predictions are not shifted back
N_FEATURES = 5
PENALTY = 0.01         # lasso and ridge penalty strength
MAX_ITER = 1000
MODELS = ["linear", "lasso", "ridge"]
EXAMPLE_COLUMNS = [f"f{i}" for i in range(1, N_FEATURES + 1)]


def eligible_tracks(tracks: DataFrame) -> DataFrame:
    """Rows whose popularity and ten candidate features are all non-null."""
    cond = F.col("popularity").isNotNull()
    for c in FEATURE_CANDIDATES:
        cond = cond & F.col(c).isNotNull()
    return tracks.where(cond)


def split_label(id_col: Column | str = "id", seed: int = SEED,
                test_share: float = TEST_SHARE) -> Column:
    """'test' when the first 8 hex digits of md5('<seed>:<id>') are below test_share * 2^32.

    Both sides are 8 lower-case hex digits, so comparing the text compares the
    numbers.
    """
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    bound = format(math.ceil(test_share * 2 ** 32), "08x")
    prefix = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), i)), 1, 8)
    return F.when(prefix < F.lit(bound), F.lit("test")).otherwise(F.lit("train"))


def assign_split(tracks: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Eligible rows with a ``split`` column ('train' or 'test')."""
    return eligible_tracks(tracks).withColumn("split", split_label("id", seed, test_share))


def train_test_split(tracks: DataFrame, seed: int = SEED,
                     test_share: float = TEST_SHARE) -> DataFrame:
    """One row per distinct eligible id with its split."""
    return assign_split(tracks, seed, test_share).select("id", "split").distinct()


def _varies(c: Column) -> Column:
    """Whether a column holds two different values.

    A computed deviation cannot tell: merging partial results leaves a constant
    column with a tiny one.
    """
    return F.min(c) < F.max(c)


def _corr(x: str, y: str = "popularity") -> Column:
    # Population Pearson correlation; null (not an error) for a constant column.
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return F.when(_varies(xd) & _varies(yd), F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd)))


def feature_correlations(split_tracks: DataFrame) -> DataFrame:
    """Correlation of each candidate with popularity over train rows: ten rows.

    Columns: feature, position (0-based candidate order), corr, abs_corr.
    All ten correlations come from one aggregation.
    """
    train = split_tracks.where(F.col("split") == "train")
    wide = train.agg(*[_corr(c).alias(c) for c in FEATURE_CANDIDATES])
    pairs = ", ".join(f"'{c}', {i}, `{c}`" for i, c in enumerate(FEATURE_CANDIDATES))
    long = wide.selectExpr(f"stack({len(FEATURE_CANDIDATES)}, {pairs}) AS (feature, position, corr)")
    return long.select("feature", F.col("position").cast("int").alias("position"),
                       "corr", F.abs("corr").alias("abs_corr"))


def select_features(correlations: DataFrame, k: int = N_FEATURES) -> DataFrame:
    """The ``k`` candidates with the largest abs_corr; ties by candidate order, nulls last."""
    order = [F.desc_nulls_last("abs_corr"), F.asc("position")]
    chosen = correlations.orderBy(*order).limit(k)
    return with_rank(chosen, *order).select("feature", "abs_corr", "rank")


def chosen_features(split_tracks: DataFrame, k: int = N_FEATURES) -> list[str]:
    """Names of the selected features, strongest first (a k-row collect)."""
    rows = select_features(feature_correlations(split_tracks), k).orderBy("rank").collect()
    return [r["feature"] for r in rows]


def training_examples(split_tracks: DataFrame, features: list[str],
                      label_offset: int = LABEL_OFFSET) -> DataFrame:
    """id, split, label and f1..fk (the chosen features as doubles) per eligible row."""
    return split_tracks.select(
        "id", "split",
        (F.col("popularity") - F.lit(label_offset)).cast("double").alias("label"),
        *[F.col(f).cast("double").alias(f"f{i}") for i, f in enumerate(features, start=1)],
    )


@dataclass(frozen=True)
class PopularityModels:
    """Chosen features and the coefficients of each fitted model."""

    features: list[str]
    coefficients: dict[str, list[float]]

    def prediction(self, model: str, columns: list[str] | None = None) -> Column:
        """``w . x`` as a column expression over the example columns."""
        cols = columns or EXAMPLE_COLUMNS[: len(self.features)]
        terms = [F.lit(float(w)) * F.col(c) for w, c in zip(self.coefficients[model], cols)]
        expr = terms[0]
        for t in terms[1:]:
            expr = expr + t
        return expr


def _regressions(label_std: float, reg: float, max_iter: int) -> dict[str, LinearRegression]:
    common = dict(featuresCol="features", labelCol="label", fitIntercept=False,
                  standardization=False, solver="normal", maxIter=max_iter, tol=1e-12)
    # Spark ML divides the L2 penalty by the label's deviation; scaling it back
    # gives the plain objective sum((y - w.x)^2) / 2n + reg / 2 * |w|^2.
    return {
        "linear": LinearRegression(regParam=0.0, elasticNetParam=0.0, **common),
        "lasso": LinearRegression(regParam=reg, elasticNetParam=1.0, **common),
        "ridge": LinearRegression(regParam=reg * label_std, elasticNetParam=0.0, **common),
    }


def fit_models(examples: DataFrame, features: list[str], reg: float = PENALTY,
               max_iter: int = MAX_ITER, which: list[str] | None = None) -> PopularityModels:
    """Fit the regressions named in ``which`` (default all three) on the train rows.

    The assembled train vectors are persisted for the three fits (each is one
    pass computing the normal equations) and released afterwards.
    """
    cols = EXAMPLE_COLUMNS[: len(features)]
    train = VectorAssembler(inputCols=cols, outputCol="features").transform(
        examples.where(F.col("split") == "train")).select("features", "label")
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        label_std = train.agg(F.stddev_pop("label")).first()[0] or 0.0
        coefficients = {
            name: [float(w) for w in est.fit(train).coefficients.toArray()]
            for name, est in _regressions(label_std, reg, max_iter).items()
            if which is None or name in which
        }
    finally:
        train.unpersist()
    return PopularityModels(list(features), coefficients)


def coefficients_frame(spark: SparkSession, models: PopularityModels, model: str) -> DataFrame:
    """feature, rank, coefficient of one fitted model."""
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("rank", T.IntegerType()),
                           T.StructField("coefficient", T.DoubleType())])
    rows = [(f, i, w) for i, (f, w) in
            enumerate(zip(models.features, models.coefficients[model]), start=1)]
    return spark.createDataFrame(rows, schema)


def predict_popularity(examples: DataFrame, models: PopularityModels) -> DataFrame:
    """Three rows per example (one per model): id, model, split, label, prediction."""
    preds = F.array(*[F.struct(F.lit(m).alias("model"), models.prediction(m).alias("prediction"))
                      for m in MODELS])
    return (examples.select("id", "split", "label", F.explode(preds).alias("p"))
            .select("id", "p.model", "split", "label", "p.prediction"))


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """mse, r2 and the swapped r2 per model and split.

    ``r2 = 1 - mse / var_pop(label)``; ``r2_swapped = 1 - mse / var_pop(prediction)``
    is the form the classic report printed.  A zero variance gives null.
    """
    err = F.col("label") - F.col("prediction")
    agg = predictions.groupBy("model", "split").agg(
        F.avg(err * err).alias("mse"),
        F.when(_varies(F.col("label")), F.var_pop("label")).alias("_vl"),
        F.when(_varies(F.col("prediction")), F.var_pop("prediction")).alias("_vp"),
    )
    return agg.select(
        "model", "split", "mse",
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_vl"))).alias("r2"),
        (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("_vp"))).alias("r2_swapped"),
    )


@dataclass(frozen=True)
class ModelRun:
    """Everything one run of the popularity job produces."""

    examples: DataFrame
    models: PopularityModels


def run_models(tracks: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE,
               k: int = N_FEATURES, reg: float = PENALTY, max_iter: int = MAX_ITER,
               which: list[str] | None = None) -> ModelRun:
    """Choose features on train rows, then fit the models on those same rows."""
    split = assign_split(tracks, seed, test_share)
    features = chosen_features(split, k)
    examples = training_examples(split, features)
    return ModelRun(examples, fit_models(examples, features, reg, max_iter, which))


def popularity_model_report(tracks: DataFrame, **kw) -> DataFrame:
    """The six metric rows (three models by two splits) of one model run."""
    run = run_models(tracks, **kw)
    return regression_metrics(predict_popularity(run.examples, run.models))


def score_tracks(rows: DataFrame, models: PopularityModels, model: str = "linear") -> DataFrame:
    """Predictions for new track rows whose chosen features are all numbers.

    ``rows`` are typed track rows keyed by (file_name, line_no), such as landed
    deliveries.  Rows with a null or NaN chosen feature are skipped.
    Columns: file_name, line_no, id, prediction (on the label scale).
    """
    feats = [F.col(f).cast("double") for f in models.features]
    usable = F.lit(True)
    for f in feats:
        usable = usable & f.isNotNull() & ~F.isnan(f)
    examples = rows.where(usable).select(
        "file_name", "line_no", "id",
        *[f.alias(c) for f, c in zip(feats, EXAMPLE_COLUMNS)])
    return examples.select("file_name", "line_no", "id",
                           models.prediction(model).alias("prediction"))


# Metric names and order of the printed report.
METRIC_LINES = [
    ("LinRegTestMetrics", "linear", "test"),
    ("LinRegTrainMetrics", "linear", "train"),
    ("LassoTrainMetrics", "lasso", "train"),
    ("LassoTestMetrics", "lasso", "test"),
    ("RidgeRegTrainMetrics", "ridge", "train"),
    ("RidgeRegTestMetrics", "ridge", "test"),
]


def model_metric_lines(metrics: DataFrame) -> DataFrame:
    """The six report lines: '<name> R-squared=<r2_swapped> MSE = <mse>'."""
    spark = metrics.sparkSession
    order = spark.createDataFrame(
        [(i, name, m, s) for i, (name, m, s) in enumerate(METRIC_LINES, start=1)],
        "position int, metric_name string, model string, split string")
    joined = F.broadcast(order).join(metrics, ["model", "split"])
    line = F.concat(F.col("metric_name"), F.lit(" R-squared="),
                    F.coalesce(double_text("r2_swapped"), F.lit("NaN")),
                    F.lit(" MSE = "), F.coalesce(double_text("mse"), F.lit("NaN")))
    return (joined.select("position", "metric_name", "r2_swapped", "mse", line.alias("line"))
            .orderBy("position"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the split and the feature choice.

_DUCK_ELIGIBLE = " AND ".join(["popularity IS NOT NULL"] + [f"{c} IS NOT NULL" for c in FEATURE_CANDIDATES])
_DUCK_SPLIT = ("CASE WHEN substr(md5('1:' || id), 1, 8) < '4ccccccd' THEN 'test' ELSE 'train' END")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT DISTINCT id, {_DUCK_SPLIT} AS split FROM tracks WHERE {_DUCK_ELIGIBLE}
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH t AS (SELECT * FROM tracks WHERE {_DUCK_ELIGIBLE} AND {_DUCK_SPLIT} = 'train'),
c AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS feature, {i} AS position, "
    f"CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) * stddev_pop(CAST(popularity AS DOUBLE)) <> 0 "
    f"THEN covar_pop(CAST({c} AS DOUBLE), CAST(popularity AS DOUBLE)) / "
    f"(stddev_pop(CAST({c} AS DOUBLE)) * stddev_pop(CAST(popularity AS DOUBLE))) END AS corr FROM t"
    for i, c in enumerate(FEATURE_CANDIDATES)) + """
)
SELECT feature, CAST(position AS INTEGER) AS position, corr, abs(corr) AS abs_corr FROM c
"""

SELECT_FEATURES_SQL = f"""
WITH f AS ({FEATURE_CORRELATIONS_SQL})
SELECT feature, abs_corr,
       CAST(row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, position) AS INTEGER) AS rank
FROM f ORDER BY rank LIMIT 5
"""
