"""The tree of shared beginnings of all conversations, built without building a tree.

A node is a sequence of turns that some conversation starts with.  Sorted by their
turns, the conversations below a node stand together, so the tree of a range of them
follows from a matrix of turn ids padded to one length: a turn that differs from the
row above starts new nodes at its depth and all greater ones, and the figures of all
nodes of one depth are sums between their starts.

Spark sorts the conversations into ranges, so even the copies of one conversation are
dealt over many tasks.  Each task needs to know only the last conversation before its
range.  All figures are then plain sums, and nodes that lie in several ranges are
recombined by adding up their parts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import measured

CELLS = 1 << 20  # turn ids in one matrix, padding included
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_HIGH = np.iinfo(np.int64).max

_NODE = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, ends_from long, ends binary")


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as a path: conv_id, ids (two hashes per turn), sizes.

    The hashes stand in for role and text, 128 bits a turn; ``sizes`` are the texts'
    lengths in characters.
    """
    ids = F.transform("turns", lambda t: F.struct(F.xxhash64(t["role"], t["text"]).alias("a"),
                                                  F.xxhash64(F.lit(1), t["role"], t["text"]).alias("b")))
    return conversations.select("conv_id", ids.alias("ids"), F.transform("turns", lambda t: F.length(t["text"])).alias("sizes"))


def _matrix(column: pa.ListArray, values: np.ndarray, width: int, fill: int) -> np.ndarray:
    sizes = np.diff(column.offsets.to_numpy())
    out = np.full((len(sizes), width), fill, np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _paths(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Conversation numbers, lengths, turn ids (rows x turns x 2) and sizes, in order.

    Turn ids are taken in descending order and padding comes last, so a conversation
    stands behind those that go on from it; copies go by number.
    """
    ids, sizes = batch["ids"], batch["sizes"]
    lengths = np.diff(ids.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    turns = ids.flatten()
    a, b = (_matrix(ids, ~turns.field(k).to_numpy(), width, _HIGH) for k in (0, 1))
    numbers = batch["conv_id"].to_numpy()
    columns = [c for k in reversed(range(width)) for c in (b[:, k], a[:, k])]
    order = np.lexsort([numbers, -lengths, *columns])
    return (numbers[order], lengths[order], np.stack([a, b], 2)[order],
            _matrix(sizes, sizes.flatten().to_numpy(), width, 0)[order])


def _keys(path: np.ndarray) -> list[bytes]:
    """A name for each beginning of a path, the empty one included."""
    running, out = hashlib.md5(), [b""]
    for turn in path:
        running.update(turn.tobytes())
        out.append(running.digest())
    return out


def trie_nodes(batch: pa.RecordBatch, before: np.ndarray | None) -> tuple[pa.RecordBatch, np.ndarray]:
    """All nodes of a range of conversations, and the range's last path.

    ``before`` is the last path before the range.  Nodes that may reach beyond the
    range carry a ``key``, and their figures are this range's part.
    """
    numbers, lengths, ids, sizes = _paths(batch)
    rows, width = ids.shape[:2]
    above = np.full((rows, width, 2), _HIGH)
    above[1:] = ids[:-1]
    if before is not None:
        above[0, :len(before)] = before[:width]
    changed = np.logical_or.accumulate((ids != above).any(2), axis=1)
    # How many turns each row shares with the row above; the very first has not even the root.
    shared = np.minimum((~changed).sum(1), lengths)
    if before is None:
        shared[0] = -1
    else:
        shared[0] = min(shared[0], len(before))
    saved = np.c_[np.zeros(rows, np.int64), np.cumsum(sizes, 1)]  # characters up to each depth
    repeated = saved[np.arange(rows), np.maximum(shared, 0)]

    last = ids[-1, :lengths[-1]]
    first_keys, last_keys = _keys(ids[0, :max(shared[0], 0)]), _keys(last)
    parts: list[list] = [[] for _ in range(12)]
    parent_of = np.zeros(rows, np.int64)   # each row's node of the depth before, by place in the lists below
    parent_names, parent_keys = np.zeros(0, np.int64), np.zeros(0, object)
    for depth in range(width + 1):
        inside = lengths >= depth
        if not inside.any():
            break
        begins = inside & ((shared < depth) | (np.arange(rows) == 0))
        starts = np.flatnonzero(begins)
        total = lambda x: np.add.reduceat(np.where(inside, x, 0), starts)
        names = np.minimum.reduceat(np.where(inside, numbers, _HIGH), starts)
        keys = np.full(len(starts), None, object)
        if starts[0] == 0 and shared[0] >= depth:
            keys[0] = first_keys[depth]
        if lengths[-1] >= depth:
            keys[-1] = last_keys[depth]
        ends = lengths == depth
        digests, ends_from, ends_text = [_NO_ENDS] * len(starts), [None] * len(starts), [None] * len(starts)
        node = np.cumsum(begins) - 1
        at = np.flatnonzero(ends)
        if len(at):
            cuts = np.flatnonzero(np.r_[True, node[at][1:] != node[at][:-1]])
            for lo, hi in zip(cuts.tolist(), [*cuts[1:].tolist(), len(at)]):
                k, text = int(node[at[lo]]), ",".join(map(str, numbers[at[lo:hi]].tolist())).encode()
                if keys[k] is None:
                    digests[k] = hashlib.sha256(text).hexdigest()
                else:
                    ends_from[k], ends_text[k] = int(numbers[at[lo]]), text
        up = parent_of[starts]
        columns = [keys, parent_keys[up] if depth else [None] * len(starts), names, np.full(len(starts), depth),
                   parent_names[up] if depth else [None] * len(starts), total(1),
                   total((shared <= depth) & (lengths > depth)), total(shared < lengths),
                   total(np.where(shared >= depth, repeated - saved[:, max(depth - 1, 0)], 0)), digests, ends_from, ends_text]
        for part, column in zip(parts, columns):
            part.extend(column.tolist() if isinstance(column, np.ndarray) else column)
        parent_of, parent_names, parent_keys = node, names, keys
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string(), pa.int64(), pa.binary()]
    names = [c.split()[0] for c in _NODE.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(p, t) for p, t in zip(parts, types)], names), last


def _blocks(batches, most: int):
    """Consecutive rows in batches whose matrix has at most ``most`` cells, one row at least."""
    for batch in batches:
        lengths = np.diff(batch["ids"].offsets.to_numpy())
        row = 0
        while row < len(batch):
            cells = np.maximum.accumulate(lengths[row:] + 1) * np.arange(1, len(batch) - row + 1)
            after = row + max(1, int(np.searchsorted(cells, most, "right")))
            yield batch.slice(row, after - row)
            row = after


def _digest_ends(batches):
    """One digest per node over its parts, which come in order."""
    key, running = None, None
    for batch in batches:
        done = []
        for k, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if k == key:
                running.update(b",")
            else:
                if running:
                    done.append((key, running.hexdigest()))
                key, running = k, hashlib.sha256()
            running.update(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done])], ["key", "ends_sha256"])
    if running:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([running.hexdigest()])], ["key", "ends_sha256"])


def _last_paths(batches):
    """The last conversation of a partition."""
    last = None
    for batch in batches:
        if len(batch):
            last = batch.slice(len(batch) - 1)
    if last is not None:
        ids = _paths(last)[2]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([ids[0].tobytes()], pa.binary())], ["shard", "path"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the tree of shared beginnings of ``conversations`` (conv_id, turns).

    ``turns`` is an array of (role, text); null is read as empty, for a role or a text
    as for the whole array, and a conversation without turns belongs to the root
    alone.  Rows with a null conv_id are left out; rows that share a conv_id count one
    by one.  An empty table has no nodes.  Other columns are ignored.

    Returns conv_id (the node's smallest conversation), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes from here on), saved_tokens (characters of
    turns that are the same as an earlier conversation's, from here on) and ends_sha256
    (of the sorted numbers of the conversations that end here, comma-joined).
    """
    spark = conversations.sparkSession
    clean = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    paths = conversation_paths(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), clean.alias("turns")))
    order = [F.desc("ids"), F.asc("conv_id")]
    paths = paths.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    # One conversation per task: the only thing that a task must know of the others.
    lasts = dict(paths.mapInArrow(_last_paths, "shard long, path binary").toArrow().to_pandas().itertuples(index=False))
    lasts = spark.sparkContext.broadcast(lasts)

    cells = CELLS

    def build(batches):
        shard = TaskContext.get().partitionId()
        before = max((s for s in lasts.value if s < shard), default=None)
        path = None if before is None else np.frombuffer(lasts.value[before], np.int64).reshape(-1, 2)
        for block in _blocks(batches, cells):
            nodes, path = trie_nodes(block, path)
            yield nodes

    nodes = paths.mapInArrow(build, _NODE).checkpoint()
    parts = nodes.where("key is not null")
    ends = (parts.where("ends is not null").select("key", "ends_from", "ends").repartition("key").sortWithinPartitions("key", "ends_from")
            .mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    whole = parts.groupBy("key").agg(
        F.first("parent_key", True).alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in figures])
    joined = measured(whole.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS))), "shared-nodes")
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    return (nodes.where("key is null").select(*joined.columns).union(joined).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("found", "parent_conv_id").alias("parent_conv_id"), *figures, "ends_sha256"))
