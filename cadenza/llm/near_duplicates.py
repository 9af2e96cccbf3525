"""Groups of near-duplicate documents by b-bit MinHash, confirmed on full sets.

A document is the set of its word shingles.  One pass over the texts gives each
document a small record: the size and a fingerprint of its set, the keys of its
MinHash bands, and the low bits of its minima packed into a few integers.
Documents with equal sets are one *node* from then on.  Nodes that share a band
are candidates; their similarity is first estimated from the packed bits, corrected
for chance agreement, and then confirmed on the full sets.

Pairs within a group are not enumerated.  Each band bucket first compares its
members with its most central one only; those linked with the same one belong together.
Afterwards only other pairs of one bucket are compared, large buckets in blocks, so no
link between two groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import mix, small_batches, text_bytes, word_hashes, word_spans
from cadenza.session import brief_shuffles

MINIMA = 256          # hash functions
BITS = 2              # low bits kept of each minimum
BANDS, ROWS = 32, 4   # at similarity 0.8 a pair misses every band with chance 5e-8
CROWD = 64            # the nodes of larger band buckets are compared in blocks
BLOCK = 256           # nodes in such a block
BLOCK_SHINGLES = 1 << 20  # and their shingles; both on average
SLOTS = 1 << 26       # bits of the bitmap that tells wanted documents from most others
_WORDS = MINIMA // 64


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text of fewer words has one shingle, the whole word sequence; a text
    without words has none.
    """
    data, rows = text_bytes(column)
    starts, ends, first = word_spans(data, rows)
    words = word_hashes(data, starts, ends)
    shingles = words.copy()
    for k in range(1, width):
        shingles = mix(shingles[:len(words) - k] * np.uint64(3) + words[k:]) if len(words) > k else words[:0]
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(shingles[a:b - width + 1]))
        else:
            whole = words[a:min(a + 1, b)]
            for k in range(a + 1, b):
                whole = mix(whole * np.uint64(3) + words[k:k + 1])
            out.append(whole)
    return out


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    top = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([(top[k:k + 1024, None] * factors).min(0) for k in range(0, len(top), 1024)], 0)


def _signatures(width: int):
    factors = np.random.default_rng(20).integers(1 << 32, size=MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)

    def sign(batches):
        for batch in small_batches(batches):
            sets = shingle_sets(batch["text"], width)
            full = np.flatnonzero([len(s) > 0 for s in sets])
            low = np.array([_minima(sets[i], factors) for i in full], np.uint32).reshape(-1, MINIMA).astype(np.uint64)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for r in range(ROWS):
                keys = mix(keys * np.uint64(3) + low[:, r:BANDS * ROWS:ROWS] + np.uint64(1))
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            spread = mix(low)
            packed = np.concatenate([np.packbits(((spread >> np.uint64(b)) & np.uint64(1)).astype(bool), axis=1)
                                     for b in range(BITS)], axis=1).view(np.int64)
            prints = np.array([[np.bitwise_xor.reduce(mix(sets[i] + np.uint64(9))), sets[i].sum(dtype=np.uint64)]
                               for i in full], np.uint64).reshape(-1, 2)
            place = np.full(len(sets), -1)
            place[full] = np.arange(len(full))
            take = pa.array(place, mask=place < 0)
            lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 lists(prints.view(np.int64)).take(take), lists(packed).take(take), lists(keys).take(take)],
                ["doc_id", "n_shingles", "print", "bits", "bands"])
    return sign


def _confirm(minimum_percent: int):
    def confirm(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch["left_set"], batch["right_set"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= minimum_percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def maybe_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``listed``: false only if no row of ``keys`` has their ``key``.

    Texts are large, so a join should move only those it needs.  Every task gets a
    bitmap of the keys' hashes, whose size does not grow with the number of keys.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    bitmaps = (keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bitmap", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return (rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
            .select(*[rows[c] for c in rows.columns], listed.alias("listed")))


def _sets(nodes: DataFrame, names: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the given ``nodes`` (node): (node, set).

    ``names`` holds the doc_id of every node.
    """
    def sets(batches):
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([s.tobytes() for s in shingle_sets(batch["text"], width)], pa.binary())],
                ["node", "set"])

    wanted = names.join(nodes.select("node").distinct(), "node").checkpoint()
    return (maybe_among(docs, wanted, "doc_id").where("listed").join(wanted, "doc_id").dropDuplicates(["doc_id", "node"])
            .select("node", "text").mapInArrow(sets, "node long, set binary").checkpoint())


def _links(pairs: DataFrame, sets: Callable[[DataFrame], DataFrame], minimum_percent: int) -> DataFrame:
    """Those pairs (a, b) of nodes whose full shingle sets are similar enough."""
    found = sets(pairs.select(F.explode(F.array("a", "b")).alias("node")))
    left = found.select(F.col("node").alias("a"), F.col("set").alias("left_set"))
    right = found.select(F.col("node").alias("b"), F.col("set").alias("right_set"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left_set", "right_set")
            .mapInArrow(_confirm(minimum_percent), "a long, b long").checkpoint())


def _compare_blocks(minimum_percent: int):
    """Links between the nodes of two blocks that join their components."""
    def matrix(sets: list[np.ndarray], shingles: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(shingles)), np.float32)
        for row, s in zip(out, sets):
            at = np.minimum(np.searchsorted(shingles, s), max(0, len(shingles) - 1))
            row[at[shingles[at] == s] if len(shingles) else []] = 1
        return out

    def compare(batches):
        for batch in batches:
            a, b = [], []
            for pair in batch.to_pylist():
                left, right = pair["left"], pair["right"]
                one, two = ([np.frombuffer(x["set"], np.uint64) for x in side] for side in (left, right))
                every, seen = np.unique(np.concatenate(one + (two if pair["apart"] else one)), return_counts=True)
                every = every[seen > 1]  # a shingle of one node only is in no intersection
                both = np.zeros((len(one), len(two)), np.float32)
                for k in range(0, len(every), 20_000):
                    part = every[k:k + 20_000]
                    both += matrix(one, part) @ matrix(two, part).T
                sizes = np.add.outer([len(s) for s in one], [len(s) for s in two])
                merged: dict = {}

                def root(x):
                    while x in merged:
                        x = merged[x]
                    return x

                for i, j in np.argwhere(100 * both >= minimum_percent * (sizes - both)).tolist():
                    x, y = root(left[i]["component"]), root(right[j]["component"])
                    if x != y:
                        merged[max(x, y)] = min(x, y)
                        a.append(left[i]["node"])
                        b.append(right[j]["node"])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def _alike(left: str, right: str, minimum_percent: int):
    """Whether the packed bits allow a similarity of ``minimum_percent``.

    Minima of different documents agree in their low bits by chance, so the
    share that must agree is corrected for that; six standard deviations below
    it still pass and go on to the comparison of full sets.
    """
    chance = 0.5 ** BITS
    agree = minimum_percent / 100 * (1 - chance) + chance
    most = MINIMA * (1 - agree) + 6 * math.sqrt(MINIMA * agree * (1 - agree))
    differing = sum(F.bit_count(reduce(lambda x, y: x.bitwiseOR(y), (
        F.col(left)[i + b * _WORDS].bitwiseXOR(F.col(right)[i + b * _WORDS]) for b in range(BITS))))
        for i in range(_WORDS))
    return differing <= most


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component).

    Alternates the two star steps of large-scale component search, each a
    minimum per node joined back, until the links are stars; the number of
    turns grows with the logarithm of a group's length, not with its size.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    state = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("root").alias("low")).where("high <> low").distinct())
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        edges = (large.join(root, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                 .where("high <> low").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = now


def _centre_pairs(members: DataFrame, order: Column) -> DataFrame:
    """Pairs (a, b) of the members of each bucket and its centre, the node last in ``order``."""
    centres = (members.groupBy("band").agg(F.max(F.struct(order.alias("order"), "node", "component")).alias("centre"))
               .select("band", F.col("centre.node").alias("centre"), F.col("centre.component").alias("own")))
    return (members.join(centres, "band").where("component <> own")
            .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())


def _mixed_buckets(members: DataFrame, found: DataFrame) -> DataFrame:
    """The members with their components anew, of buckets that still hold several."""
    members = members.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least <> most").select("band"))
    return members.join(mixed, "band")


def _crowds(members: DataFrame) -> DataFrame:
    """Members of crowded buckets by crowd: (crowd, main, part, node, component).

    Copies of one text share many buckets, and these mostly have the same central
    node.  Such buckets form one crowd, so their members meet once and not once a
    bucket.  ``main`` tells the crowd's largest component from the others; both are
    cut into parts of limited size.
    """
    centre = members.groupBy("band").agg(F.max(F.struct("centrality", "node"))["node"].alias("crowd"))
    members = (members.join(centre, "band").groupBy("crowd", "node")
               .agg(F.first("component").alias("component"), F.first("n_shingles").alias("n_shingles")))
    main = (members.groupBy("crowd", "component").agg(F.count("*").alias("n")).groupBy("crowd")
            .agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    members = members.join(main, "crowd").withColumn("main", F.col("component") == F.col("largest"))
    parts = members.groupBy("crowd", "main").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts"))
    return (members.join(parts, ["crowd", "main"])
            .select("crowd", "main", F.pmod(F.xxhash64("node"), "parts").alias("part"), "node", "component"))


def _crowd_links(members: DataFrame, sets: Callable[[DataFrame], DataFrame], minimum_percent: int) -> DataFrame:
    """Links (a, b) that join components within the crowds of ``members``."""
    members = _crowds(members).checkpoint()
    key = ["crowd", "main", "part"]
    blocks = (members.join(sets(members), "node").groupBy(*key)
              .agg(F.collect_list(F.struct("node", "component", "set")).alias("nodes")).checkpoint())
    # Members of the main component are joined already, so they only meet the others.
    names = members.select("crowd", F.struct("main", "part").alias("block")).distinct()
    pairs = (names.withColumnRenamed("block", "l").join(names.withColumnRenamed("block", "r"), "crowd")
             .where(~F.col("l.main") & (F.col("l") <= F.col("r"))))
    for side, nodes in (("l", "left"), ("r", "right")):
        pairs = pairs.join(blocks.select("crowd", F.struct("main", "part").alias(side), F.col("nodes").alias(nodes)), ["crowd", side])
    return (pairs.select("left", "right", (F.col("l") < F.col("r")).alias("apart"))
            .mapInArrow(_compare_blocks(minimum_percent), "a long, b long").distinct().checkpoint())


def _linked_nodes(docs: DataFrame, shingle_words: int, minimum_percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The signed documents, their nodes, and the component of every linked node."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.mapInArrow(_signatures(shingle_words), f"doc_id {id_type}, n_shingles long, print array<long>, "
                             "bits array<long>, bands array<long>").checkpoint()
    nodes = (signed.where("n_shingles > 0").groupBy("print", "n_shingles")
             .agg(F.min("doc_id").alias("doc_id"), F.first("bits").alias("bits"), F.first("bands").alias("bands"))
             .where("doc_id is not null").withColumn("node", F.monotonically_increasing_id()).checkpoint())
    # Nodes are moved often, and a number is shorter than most ids.
    names = nodes.select("node", "doc_id")
    sets = lambda wanted: _sets(wanted, names, docs, shingle_words)

    members = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = members.join(crowds, "band").checkpoint()
    rank = members.groupBy("node").agg(F.sum("size").alias("centrality"))
    members = members.join(rank, "node").withColumn("component", F.col("node"))
    # The most central node of most of a group's buckets joins its core at once.
    pairs = (_centre_pairs(members, F.col("centrality"))
             .join(nodes.select(F.col("node").alias("a"), F.col("bits").alias("left_bits")), "a")
             .join(nodes.select(F.col("node").alias("b"), F.col("bits").alias("right_bits")), "b")
             .where(_alike("left_bits", "right_bits", minimum_percent)).select("a", "b"))
    links = _links(pairs.checkpoint(), sets, minimum_percent)
    joined = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    members = _mixed_buckets(members, joined).checkpoint()

    crowded = F.col("size") > CROWD
    small = members.where(~crowded).join(nodes.select("node", "bits", "bands"), "node").checkpoint()
    apart = (small.alias("l").join(small.alias("r"), (F.col("l.band") == F.col("r.band"))
                                     & (F.col("l.node") < F.col("r.node")) & (F.col("l.component") != F.col("r.component"))
                                     & _alike("l.bits", "r.bits", minimum_percent)
                                     & (F.array_intersect("l.bands", "r.bands")[0] == F.col("l.band")))
             .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))
    across = _crowd_links(members.where(crowded), sets, minimum_percent)
    links = links.union(across).union(_links(apart.distinct().checkpoint(), sets, minimum_percent))
    return signed, nodes, components(links)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, minimum_percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text): one row per document.

    Words are runs of anything but ASCII white space, A-Z read as a-z.  Two
    documents are linked if their shingle sets' Jaccard similarity is at least
    ``minimum_percent`` per cent.  Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (true for that document).

    A null or wordless text has no shingles and is linked with nothing.  Rows
    with equal texts, also under one doc_id, are linked.  A null doc_id is kept
    unless its text equals another's.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    with brief_shuffles(docs.sparkSession):
        signed, nodes, linked = _linked_nodes(docs, shingle_words, minimum_percent)
    names = nodes.select("node", "doc_id")
    linked = linked.union(linked.select("component", "component")).distinct().join(names, "node")
    least = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = (nodes.select("print", "n_shingles", "node", F.col("doc_id").alias("own"))
             .join(linked.select("node", "component").join(least, "component"), "node", "left")
             .select("print", "n_shingles", F.coalesce("component_id", "own").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "print").join(named, ["print", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
