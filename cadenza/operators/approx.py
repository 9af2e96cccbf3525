"""Approximate statistics for very large catalogues.

* Heavy hitters use Spark's ``approx_top_k`` aggregate (a frequent-items
  sketch): each task summarises its credits in a fixed-size sketch, the
  sketches are merged, and no shuffle by artist happens at all, however
  skewed the names are.  With ``max_items_tracked`` = 10,000 the count error
  bound is a few hundredths of a percent of all credits.
* Distinct artists per year use a HyperLogLog sketch (``hll_sketch_agg``)
  per year with partial aggregation: each task sends one compact sketch per
  year, never the names.  With lgConfigK = 16 the relative standard error is
  about 0.3%, and small cardinalities are counted almost exactly.
* Quantiles of track lengths come from one quantile summary per year and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.credits import credit_names

MAX_ITEMS_TRACKED = 10000
FILL_BUCKETS = 1024    # names at hand for places that the sketch leaves open
HLL_LG_CONFIG_K = 16   # log2 of the HyperLogLog bucket count
QUANTILES = [10, 25, 50, 75, 90]  # in percent
QUANTILE_ACCURACY = 2000


def approx_top_artists(tracks: DataFrame, k: int = 10,
                       max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """Approximate ``k`` most credited names: artist, n_songs_est (descending).

    The sketch names only artists it is sure of, which can be none where credits
    are spread evenly.  The smallest name of each of many hash buckets fills the
    places left, with an estimate of 1: names that the sketch leaves out have
    counts within its error.
    """
    credits = tracks.select(F.explode(credit_names("artists")).alias("artist"))
    top = credits.agg(F.expr(f"approx_top_k(artist, {int(k)}, {int(max_items_tracked)})")
                      .alias("top"))
    sure = (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("artist"), F.col("t.count").cast("bigint").alias("n_songs_est")))
    others = (credits.groupBy(F.pmod(F.xxhash64("artist"), F.lit(max(FILL_BUCKETS, 100 * k))))
              .agg(F.min("artist").alias("artist")).select("artist", F.lit(1).cast("bigint").alias("n_songs_est")))
    return (sure.union(others).groupBy("artist").agg(F.max("n_songs_est").alias("n_songs_est"))
            .orderBy(F.desc("n_songs_est"), F.asc("artist")).limit(k))


def approx_top_popular_artists(tracks: DataFrame, k: int = 10,
                               max_items_tracked: int = MAX_ITEMS_TRACKED) -> DataFrame:
    """``approx_top_artists`` over tracks whose popularity is non-null and not 0."""
    kept = tracks.where(F.col("popularity").isNotNull() & (F.col("popularity") != 0))
    return approx_top_artists(kept, k, max_items_tracked)


def approx_distinct_artists_by_year(tracks: DataFrame,
                                    lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Estimated number of distinct credit names per year: year, n_artists_est."""
    credits = tracks.select("year", F.explode(credit_names("artists")).alias("artist"))
    estimate = F.round(F.hll_sketch_estimate(F.hll_sketch_agg("artist", lg_config_k)))
    return (credits.groupBy("year")
            .agg(estimate.cast("bigint").alias("n_artists_est"))
            .orderBy("year"))


def duration_quantiles_by_year(tracks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """How track lengths spread per year: year, n_tracks, p10, p25, p50, p75, p90 (ms).

    Each quantile is a length that occurs in the year, out of place by at most a share of
    1 / ``accuracy`` of the year's tracks.  Every task summarises a year in one bounded
    sketch, so no lengths are shuffled or sorted, however many tracks a year has.  Tracks
    of unknown length count in n_tracks only.
    """
    shares = F.array(*[F.lit(p / 100) for p in QUANTILES])
    found = tracks.groupBy("year").agg(F.count("*").alias("n_tracks"), F.percentile_approx("duration_ms", shares, accuracy).alias("q"))
    return found.select("year", "n_tracks", *[F.get("q", F.lit(i)).alias(f"p{p}") for i, p in enumerate(QUANTILES)])
