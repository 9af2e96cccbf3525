"""Naming the genre that each track sounds most like."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schemas import FEATURE_CANDIDATES

GENRES_AT_ONCE = 20_000  # genres sent to every task at a time
CELLS = 1 << 17          # distances held at a time in a task, few enough for a processor's cache
ROUNDING = 1e-13         # most that a rough squared distance is off, as a share of the squares of both lengths


def _finite() -> Column:
    numbers = [F.col(c).cast("double") for c in FEATURE_CANDIDATES]
    return reduce(Column.__and__, [n.isNotNull() & (F.abs(n) < float("inf")) for n in numbers])


def _closest(names: pa.Array, genres: np.ndarray, scale: np.ndarray):
    """Lowers each track's genre and distance to the closest of ``genres``, sorted by name.

    One matrix product gives all distances roughly.  Only the genres that rounding could
    make the closest, mostly one, are then compared by their exact distance.
    """
    middle = np.median(genres, 0)
    around = genres - middle
    squares = (around ** 2).sum(1)
    error = ROUNDING * squares
    product = np.vstack([-2 * around.T, squares - error])

    def nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        y = x - middle
        least = np.column_stack([y, np.ones(len(y))]) @ product  # without the track's own square, the same for all genres
        best = least.argmin(1)
        most = least[np.arange(len(y)), best] + 2 * error[best] + 2 * ROUNDING * (y ** 2).sum(1)
        track, genre = np.divmod(np.flatnonzero(~(least > most[:, None])), len(genres))
        exact = np.zeros(len(track))
        for d in range(x.shape[1]):
            exact += (x[track, d] - genres[genre, d]) ** 2
        order = np.lexsort((genre, exact, track))
        first = order[np.searchsorted(track, np.arange(len(x)))]
        return genre[first], np.sqrt(exact[first])

    def search(batches):
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(float) for c in FEATURE_CANDIDATES])
            usable = np.isfinite(x).all(1)
            x = np.where(usable[:, None], x, 0.0)[:, scale > 0] / scale[scale > 0]
            place, distance = np.zeros(len(x), int), np.zeros(len(x))
            step = max(1, CELLS // len(genres))
            for low in range(0, len(x), step):
                place[low:low + step], distance[low:low + step] = nearest(x[low:low + step])
            before = batch["distance"].to_numpy(zero_copy_only=False).astype(float)
            closer = usable & (np.isnan(before) | (distance < before))
            for i in np.flatnonzero(usable & (distance == before)):
                closer[i] = names[place[i]].as_py() < batch["genre"][i].as_py()
            closer = pa.array(closer)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *[batch[c] for c in FEATURE_CANDIDATES], pc.if_else(closer, names.take(pa.array(place)), batch["genre"]),
                 pc.if_else(closer, pa.array(distance), batch["distance"])], batch.schema.names)
    return search


def track_genres(tracks: DataFrame, genres: DataFrame, at_once: int = GENRES_AT_ONCE) -> DataFrame:
    """The genre whose mean sound is closest to each track: id, genre, distance.

    The distance is Euclidean over the model's candidate features, each divided by its
    standard deviation among the tracks; a constant feature is ignored.  Ties go to the
    smaller name.  Tracks and genres with a null, NaN or infinite feature take no part;
    such tracks, or all if no genre is left, have a null genre.

    Genres are few, so tracks stay where they are and each task compares its own with
    all genres.  A table of more than ``at_once`` genres is gone through in parts.
    """
    numbers = [F.col(c).cast("double").alias(c) for c in FEATURE_CANDIDATES]
    found = (tracks.select("id", *numbers).dropDuplicates(["id"])
             .withColumns({"genre": F.lit(None).cast("string"), "distance": F.lit(None).cast("double")}).checkpoint())
    stats = found.where(_finite()).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FEATURE_CANDIDATES for f in (F.min, F.max, F.stddev_pop)]).first()
    scale = np.array([stats[f"stddev_pop_{c}"] if stats[f"min_{c}"] is not None and stats[f"min_{c}"] < stats[f"max_{c}"] else 0.0
                      for c in FEATURE_CANDIDATES])
    usable = genres.where(_finite() & F.col("genre").isNotNull()).select("genre", *numbers).distinct()
    parts = -(-usable.count() // at_once)
    for part in range(parts):
        rows = usable.where(F.pmod(F.xxhash64(*usable.columns), F.lit(parts)) == part).orderBy("genre").toArrow()
        if len(rows):
            x = np.column_stack([rows[c].to_numpy() for c in FEATURE_CANDIDATES])[:, scale > 0] / scale[scale > 0]
            found = found.mapInArrow(_closest(rows["genre"].combine_chunks(), x, scale), found.schema)
            found = found.checkpoint() if parts > 1 else found
    return found.select("id", "genre", "distance")
