"""Nearest vectors by cosine, with a vantage-point tree per shard of the table.

Vectors are scaled to length one, where Euclidean distance orders them as the
cosine does and obeys the triangle inequality.  A tree splits its vectors into
those nearer to and those farther from a vantage point; a half is skipped if no
point in it can be nearer than the best found.  A shard holds a bounded number of
vectors, so trees are built and searched side by side, for a block of queries at
a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD = 8192   # vectors in a tree
BLOCK = 4096   # queries searched together
LEAF = 64


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The points' order in the tree, and by position the radii of both halves.

    A range of the order is a leaf if short; else its first point is the vantage
    point, and the nearer half of the others comes first.
    """
    order, inner, outer = np.arange(len(points)), np.zeros(len(points)), np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low <= LEAF:
            continue
        rest = order[low + 1:high]
        distance = np.sqrt(np.maximum(0, 2 - 2 * points[rest] @ points[order[low]]))
        near = np.argsort(distance, kind="stable")
        half = len(rest) // 2
        order[low + 1:high] = rest[near]
        inner[low], outer[low] = distance[near[half - 1]], distance[near[half]]
        stack += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return order, inner, outer


def search_tree(points: np.ndarray, ids: np.ndarray, inner: np.ndarray, outer: np.ndarray, queries: np.ndarray,
                query_ids: np.ndarray, most: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``most`` nearest points of each query, best first, and their cosines.

    Equal cosines go by id, and a query's own id is left out; where there are fewer
    points the cosine is -inf.  With ``factor`` 1 a half is skipped only if the
    triangle inequality rules it out; a larger factor skips halves that could hold
    slightly nearer points.
    """
    norms, own = np.linalg.norm(points, axis=1), np.linalg.norm(queries, axis=1)
    points_1, queries_1 = points / norms[:, None], queries / own[:, None]
    best = np.full((len(queries), most), -np.inf)
    found = np.full((len(queries), most), np.iinfo(np.int64).max)

    def add(asked, low, high):
        """Merge a range of points into what is found; returns the distances to its first point."""
        rough = queries_1[asked] @ points_1[low:high].T
        # Only what can be among the best is scored exactly; the margin is more than rounding.
        q, p = np.nonzero(rough >= best[asked, -1:] - 1e-9)
        score = np.full(rough.shape, -np.inf)
        for k in range(0, len(q), 1 << 16):
            i, j = q[k:k + (1 << 16)], p[k:k + (1 << 16)]
            exact = (queries[asked[i]] * points[low + j]).sum(1) / (own[asked[i]] * norms[low + j])
            score[i, j] = np.where(ids[low + j] == query_ids[asked[i]], -np.inf, exact)
        changed = np.unique(q)
        both = np.c_[best[asked[changed]], score[changed]]
        names = np.c_[found[asked[changed]], np.broadcast_to(ids[low:high], (len(changed), high - low))]
        take = np.lexsort((names, -both), axis=1)[:, :most]
        best[asked[changed]] = np.take_along_axis(both, take, 1)
        found[asked[changed]] = np.take_along_axis(names, take, 1)
        return np.sqrt(np.maximum(0, 2 - 2 * rough[:, 0]))

    def visit(low, high, asked):
        if not len(asked) or low >= high:
            return
        if high - low <= LEAF:
            add(asked, low, high)
            return
        distance = add(asked, low, low + 1)
        middle = low + 1 + (high - low - 1) // 2
        nearer = distance < (inner[low] + outer[low]) / 2
        visit(low + 1, middle, asked[nearer])
        visit(middle, high, asked[~nearer])
        reach = np.sqrt(np.maximum(0, 2 - 2 * np.maximum(best[asked, -1], -1))) + 1e-7  # more than the rounding of a distance
        visit(middle, high, asked[nearer & ((outer[low] - distance) * factor <= reach)])
        visit(low + 1, middle, asked[~nearer & ((distance - inner[low]) * factor <= reach)])

    visit(0, len(points), np.arange(len(queries)))
    return found, best


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(column), -1)


def _trees(most_copies: int):
    """Trees of the vectors of a partition, ``SHARD`` of them at a time."""
    def tree(batches):
        table = pa.Table.from_batches(batches)
        ids, vectors = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks())
        # Of equal vectors only those with the smallest ids can be among the nearest.
        same = np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
        by = np.lexsort((ids, same))
        begins = np.flatnonzero(np.r_[True, same[by][1:] != same[by][:-1]])
        rank = np.arange(len(by)) - np.repeat(begins, np.diff(np.r_[begins, len(by)]))
        keep = np.sort(by[rank < most_copies])
        ids, vectors = ids[keep], vectors[keep]
        order, inner, outer = build_tree(vectors / np.linalg.norm(vectors, axis=1)[:, None])
        return pa.RecordBatch.from_pylist([{"ids": ids[order].tobytes(), "vectors": vectors[order].tobytes(),
                                            "inner": inner.tobytes(), "outer": outer.tobytes()}])

    def trees(batches):
        held, n = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, SHARD - n)
                batch = batch.slice(len(part))
                held.append(part)
                n += len(part)
                if n == SHARD:
                    yield tree(held)
                    held, n = [], 0
        if n:
            yield tree(held)
    return trees


def _blocks(batches):
    for batch in batches:
        for k in range(0, len(batch), BLOCK):
            part = batch.slice(k, BLOCK)
            yield pa.RecordBatch.from_pylist([{
                "block": TaskContext.get().partitionId(), "query_ids": part["vec_id"].to_numpy().tobytes(),
                "queries": _matrix(part["embedding"]).tobytes()}])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` (both vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score, the cosine in double
    precision; equal scores go by vec_id.  A vector is no neighbour of a query
    with its own vec_id.  Vectors that are null, zero, hold a null or non-finite
    component, have a null vec_id or another length than most take no part.
    With ``factor`` 1 the result is exact.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    size = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = size["n"] if size else 0

    def valid(df):
        e = F.col("embedding").cast("array<double>")
        ok = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col("vec_id").cast("long").alias("vec_id"), e.alias("embedding"))
                .where(F.col("vec_id").isNotNull() & (F.size("embedding") == length) & ok & F.exists("embedding", lambda x: x != 0)))

    asked = valid(queries)
    blocks = max(1, -(-asked.count() // (BLOCK // 2)))
    # Few query blocks alone would keep few tasks busy, so each meets the trees in several groups.
    groups = -(-4 * spark.sparkContext.defaultParallelism // blocks)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = (asked.repartition(blocks).mapInArrow(_blocks, "block long, query_ids binary, queries binary")
             .withColumn("group", numbers(groups)).repartition(blocks * groups, "block", "group"))
    trees = (valid(vectors).mapInArrow(_trees(k + 1), "ids binary, vectors binary, inner binary, outer binary")
             .withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups))).withColumn("block", numbers(blocks))
             .repartition(blocks * groups, "block", "group"))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                points, asked = (np.frombuffer(row[c]).reshape(-1, length) for c in ("vectors", "queries"))
                found, score = search_tree(points, ids, np.frombuffer(row["inner"]), np.frombuffer(row["outer"]),
                                           asked, query_ids, k, factor)
                q, rank = np.nonzero(score > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(found[q, rank]), pa.array(score[q, rank])],
                                                 ["query_id", "vec_id", "score"])

    near = trees.join(asked, ["block", "group"]).mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
