"""Near duplicates among embeddings, by refining a graph of nearest neighbours.

Every distinct vector keeps a list of its nearest neighbours found so far.  The lists
begin with the neighbours along sorted random-hyperplane codes.  A round then compares
everything that stands in one list, since neighbours of one vector tend to be near each
other, and also sorts by new codes.  After each round the lists of a sample of vectors
are audited against all vectors; rounds go on until nothing of theirs is missing.

Lists use vectors rounded to bytes, which are small to move.  A list that is full of near
duplicates may miss some, so lists are only used to tell which vectors belong together:
within such a group, a list is enlarged to the whole group, and every vector is compared
with every other in double precision, in blocks.  That also counts the links of very
large groups without writing them down.  A link between two groups can only be missing
if the lists at both its ends are full; such vectors are compared across groups, except
where the groups' centres and radii rule a link out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.near_duplicates import components

NEIGHBOURS = 6     # length of a neighbour list
SORTS = 3          # orders by new codes in each round
WINDOW = 1024      # vectors compared along one order at a time
AUDITED = 1024     # vectors whose lists are checked
MARGIN = 0.01      # more than a cosine changes by rounding to bytes
BLOCK = 1024       # vectors of a group compared at a time
_LIST = "array<struct<cosine: double, other: long>>"


def _matrix(column: pa.Array, length: int, kind) -> np.ndarray:
    return np.array(column.flatten().to_numpy(zero_copy_only=False), kind).reshape(-1, length)


def _whole(codes: pa.Array) -> np.ndarray:
    """Vectors of whole numbers from their byte codes."""
    x = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1)
    return x.astype(np.float32 if x.shape[1] <= 1024 else np.float64)  # sums of their products are exact


def _cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosines of all rows of ``x`` with all of ``y``; the same for a pair in every matrix."""
    long = lambda v: np.sqrt((v * v).sum(-1).astype(np.float64))
    return (x @ np.swapaxes(y, -1, -2)) / (long(x)[..., :, None] * long(y)[..., None, :])


def _encode(length: int, seed: int):
    """Byte codes, and ``SORTS`` orders by the sides of random hyperplanes."""
    def encode(batches):
        planes = np.random.default_rng(seed).normal(size=(SORTS, length, 62))
        for batch in batches:
            x = _matrix(batch["embedding"], length, np.float64)
            x /= np.abs(x).max(1)[:, None]
            sides = ((x @ planes) > 0) @ (1 << np.arange(62, dtype=np.int64)[::-1])
            codes = np.rint(x * 127).astype(np.int8)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * SORTS), pa.array(sides.T.ravel()))],
                ["node", "code", "orders"])
    return encode


def _lists(nodes: np.ndarray, cosine: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    """Each node with the nearest of ``others`` by its row of ``cosine``; below -1 there is none."""
    most = min(NEIGHBOURS, cosine.shape[1])
    take = np.argpartition(-cosine, most - 1, 1)[:, :most] if most else np.zeros((len(nodes), 0), int)
    found = np.take_along_axis(cosine, take, 1)
    real = found >= -1.5
    near = pa.StructArray.from_arrays([pa.array(found[real].astype(float)), pa.array(np.broadcast_to(others, cosine.shape)[np.arange(len(nodes))[:, None], take][real])],
                                      ["cosine", "other"])
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(real.sum(1))].astype(np.int32)), near)], ["node", "near"])


def _along(batches):
    """Neighbour lists within windows of consecutive rows."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        while len(table) >= 2 * WINDOW:
            yield _window(table.slice(0, WINDOW))
            table = table.slice(WINDOW // 2)  # windows overlap by half
        held = table
    if held is not None and len(held):
        yield _window(held)


def _window(table: pa.Table) -> pa.RecordBatch:
    x, nodes = _whole(table["code"].combine_chunks()), table["node"].to_numpy()
    cosine = _cosines(x, x)
    np.fill_diagonal(cosine, -2)
    return _lists(nodes, cosine, nodes)


def _within(batches):
    """Neighbour lists within groups of vectors that stand in one list."""
    for batch in batches:
        sizes = np.diff(batch["members"].offsets.to_numpy())
        members = batch["members"].flatten()
        x, nodes = _whole(members.field("code")), members.field("node").to_numpy()
        first = np.cumsum(sizes) - sizes
        for size in np.unique(sizes[sizes > 1]).tolist():
            at = first[sizes == size][:, None] + np.arange(size)
            for k in range(0, len(at), 4096):
                part = at[k:k + 4096]
                cosine = _cosines(x[part], x[part])
                cosine[:, np.arange(size), np.arange(size)] = -2
                others = np.repeat(nodes[part][:, None], size, 1)
                yield _lists(nodes[part].ravel(), cosine.reshape(-1, size), others.reshape(-1, size))


def _merged(lists: DataFrame) -> DataFrame:
    """One list per node, of the nearest in all its lists."""
    near = F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near"))), asc=False), 1, NEIGHBOURS)
    return lists.groupBy("node").agg(near.alias("near"))


def _sorted_lists(codes: DataFrame) -> DataFrame:
    found = None
    for k in range(SORTS):
        order = [F.col("orders")[k], F.col("node")]
        part = (codes.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "code")
                .mapInArrow(_along, f"node long, near {_LIST}"))
        found = part if found is None else found.union(part)
    return found


def _joined_lists(lists: DataFrame, codes: DataFrame) -> DataFrame:
    """Lists found by comparing all vectors that stand in one list, its owner included."""
    stands = lists.select(F.col("node").alias("owner"), F.explode(F.array_append(F.transform("near", lambda x: x["other"]), F.col("node"))).alias("node"))
    groups = stands.join(codes.select("node", "code"), "node").groupBy("owner").agg(F.collect_list(F.struct("node", "code")).alias("members"))
    return groups.select("members").mapInArrow(_within, f"node long, near {_LIST}")


def audit(codes: DataFrame, lists: DataFrame, minimum: float, seed: int) -> float:
    """Share of the near duplicates of a sample of vectors that their lists hold.

    The sample is compared with all vectors.  A list cannot hold more than its length.
    """
    sample = codes.orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDITED).select("node", "code").toArrow()
    if not len(sample):
        return 1.0
    asked, names = _whole(sample["code"].combine_chunks()), sample["node"].to_numpy()

    def count(batches):
        total = np.zeros(len(names), np.int64)
        for batch in batches:
            for k in range(0, len(batch), 4096):
                part = batch.slice(k, 4096)
                near = _cosines(asked, _whole(part["code"])) >= minimum
                total += (near & (names[:, None] != part["node"].to_numpy())).sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(total)], ["node", "n"])

    true = codes.select("node", "code").mapInArrow(count, "node long, n long").groupBy("node").agg(F.least(F.sum("n"), F.lit(NEIGHBOURS)).alias("n"))
    held = F.size(F.filter("near", lambda x: x["cosine"] >= minimum))
    result = true.join(lists, "node", "left").agg(F.sum("n"), F.sum(F.least("n", F.coalesce(held, F.lit(0))))).first()
    return result[1] / result[0] if result[0] else 1.0


def _balls(batches):
    """A centre for each row's ``members`` and the greatest angle of a member to it."""
    for batch in batches:
        centres, radii = [], []
        for members in batch["members"]:
            codes = members.values.field("code")
            centres.append(codes[0].as_py())
            radii.append(float(_angles(_whole(codes.slice(0, 1)), _whole(codes)).max()))
        yield pa.RecordBatch.from_arrays([batch["ball"], batch["component"], pa.array(centres, pa.binary()), pa.array(radii), batch["members"]],
                                         ["ball", "component", "code", "radius", "members"])


def _angles(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_cosines(x, y), -1, 1))


def _meet(angle: float):
    """Names of items of two blocks, of different components, that ``angle`` and their radii let touch."""
    def meet(batches):
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for i in range(len(batch)):
                sides = []
                for side in ("left", "right"):
                    items = batch[side].slice(i, 1).flatten()
                    sides.append((_whole(items.field("code")), *(items.field(c).to_numpy() for c in ("name", "component", "radius"))))
                (x, a, ca, ra), (y, b, cb, rb) = sides
                at = np.nonzero((_angles(x, y) <= angle + ra[:, None] + rb) & (ca[:, None] != cb))
                found.append(np.unique(np.stack([a[at[0]], b[at[1]]]), axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, 1)], ["a", "b"])
    return meet


def _touching(blocks: DataFrame, pairs: DataFrame, angle: float) -> DataFrame:
    """Pairs (a, b) of names from those ``pairs`` (a, b) of ``blocks`` (block, items)."""
    for side, name in (("a", "left"), ("b", "right")):
        pairs = pairs.join(blocks.select(F.col("block").alias(side), F.col("items").alias(name)), side)
    return (pairs.select("left", "right").mapInArrow(_meet(angle), "a long, b long")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint())


def _bridges(lists: DataFrame, codes: DataFrame, groups: DataFrame, rough: float) -> DataFrame:
    """Pairs (a, b) of ``groups`` (node, component) with a link that full lists may lack.

    The full lists' vectors of a group form balls of limited size.  Balls whose centres
    are too far apart for a link are not compared.
    """
    full = (F.size("near") == NEIGHBOURS) & F.forall("near", lambda x: x["cosine"] >= rough)
    members = lists.where(full).select("node").join(groups, "node").join(codes.select("node", "code"), "node")
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    balls = (members.join(parts, "component").groupBy("component", F.pmod(F.xxhash64("node"), "parts").alias("part"))
             .agg(F.min("node").alias("ball"), F.collect_list(F.struct("code")).alias("members")).select("ball", "component", "members")
             .mapInArrow(_balls, "ball long, component long, code binary, radius double, members array<struct<code: binary>>").checkpoint())
    angle = float(np.arccos(rough)) + 0.001  # more than rounding changes an angle

    blocks = balls.count() // BLOCK + 1
    centres = balls.groupBy(F.pmod(F.xxhash64("ball"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct(F.col("ball").alias("name"), "component", "code", "radius")).alias("items")).checkpoint()
    every = centres.select(F.col("block").alias("a"), F.explode(F.sequence("block", F.lit(blocks - 1))).alias("b"))
    items = F.transform("members", lambda m: F.struct(F.col("component").alias("name"), F.col("component").alias("component"),
                                                      m["code"].alias("code"), F.lit(0.0).alias("radius")))
    return _touching(balls.select(F.col("ball").alias("block"), items.alias("items")), _touching(centres, every, angle), angle)


def _compare(length: int, minimum: float):
    """Links within and between blocks: per vector how many, and one that joins its group."""
    def compare(batches):
        for batch in batches:
            out: list[list] = [[], [], []]
            for i in range(len(batch)):
                sides = []
                for side in ("left", "right"):
                    members = batch[side].slice(i, 1).flatten()
                    x = _matrix(members.field("embedding"), length, np.float64)
                    sides.append((x, np.linalg.norm(x, axis=1), members.field("node").to_numpy(), members.field("copies").to_numpy()))
                (x, nx, a, ca), (y, ny, b, cb) = sides
                linked = (x @ y.T) / np.outer(nx, ny) >= minimum
                same = a[0] == b[0]
                if same:
                    np.fill_diagonal(linked, False)
                left, right = a, b  # the least node reached so far
                while True:
                    new = np.minimum(right, np.where(linked, left[:, None], right).min(0))
                    more = np.minimum(left, np.where(linked, new, left[:, None]).min(1))
                    if np.array_equal(new, right) and np.array_equal(more, left):
                        break
                    left, right = more, new
                for nodes, counts, least in ((a, linked @ cb, left), *(() if same else ((b, ca @ linked, right),))):
                    some = counts > 0
                    for column, values in zip(out, (nodes, counts, least)):
                        column.append(values[some])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c or [np.zeros(0, np.int64)])) for c in out], ["node", "n", "mate"])
    return compare


def _links(nodes: DataFrame, groups: DataFrame, length: int, minimum: float) -> DataFrame:
    """Exact links within ``groups`` (node, component): node, n, mate."""
    groups = groups.union(groups.select("component", "component").distinct())  # each group's own first node
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    blocks = (groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts")).join(nodes, "node")
              .groupBy("component", "parts", "part").agg(F.collect_list(F.struct("node", "copies", "embedding")).alias("members")).checkpoint())
    pairs = (blocks.select("component", F.col("part").alias("l"), F.explode(F.sequence("part", F.col("parts") - 1)).alias("r")))
    for side, name in (("l", "left"), ("r", "right")):
        pairs = pairs.join(blocks.select("component", F.col("part").alias(side), F.col("members").alias(name)), ["component", side])
    return pairs.select("left", "right").mapInArrow(_compare(length, minimum), "node long, n long, mate long").checkpoint()


def near_vector_groups(vectors: DataFrame, minimum: float = 0.95, recall: float = 1.0) -> DataFrame:
    """Groups of near-duplicate ``vectors`` (vec_id, embedding): one row per vector.

    Two vectors are linked if their cosine in double precision is at least
    ``minimum``.  Returns vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id reachable over links) and kept (true for that
    vector).  The search ends once the audited sample lacks no more than 1 - ``recall``.

    Equal vectors are linked with each other and compared with others once.  Vectors
    that are null, zero, hold a null or non-finite component or have another length
    than most are linked with nothing, as are rows with a null vec_id.  An empty table
    gives an empty result.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usual = rows.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = usual["n"] if usual else 0
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = (F.col("vec_id").isNotNull() & (F.size("embedding") == length) & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
    # 128 bits stand for a vector when its copies are brought together.
    rows = rows.select("vec_id", "embedding", F.when(valid, F.struct(
        F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))).alias("key"))
    nodes = (rows.where("key is not null").groupBy("key")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")).checkpoint())

    rough, lists, seed = minimum - MARGIN, None, 0
    while lists is None or audit(codes, lists, rough, seed) < recall:
        codes = nodes.mapInArrow(_encode(length, seed), "node long, code binary, orders array<long>").checkpoint()
        found = _sorted_lists(codes)
        lists = _merged(found if lists is None else found.union(lists)).checkpoint()
        lists = _merged(lists.union(_joined_lists(lists, codes))).checkpoint()
        seed += 1

    edges = lists.select(F.col("node").alias("a"), F.explode("near").alias("x")).where(F.col("x.cosine") >= rough).select("a", F.col("x.other").alias("b")).checkpoint()
    groups = components(edges)
    named = groups.union(groups.select("component", "component").distinct())  # each group's own first node
    bridges = _bridges(lists, codes, named, rough)
    if not bridges.isEmpty():
        groups = components(edges.union(bridges))
    links = _links(nodes, groups, length, minimum)
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    named = components(links.select(F.col("node").alias("a"), F.col("mate").alias("b")))
    groups = nodes.select("key", "node", "copies").join(counts, "node", "left").join(named, "node", "left").select(
        "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return (rows.select("vec_id", "key").join(groups, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
