"""Token ids of a corpus in compressed files that decode in independent blocks.

Ids are written with a canonical Huffman code built from their counts over the
whole corpus, with a limit on code length so that one table lookup decodes an id.
A file row is a block of consecutive documents: their ids as one bit string, and
the bit offset of every 256th id.  From those checkpoints a reader decodes all
stretches of a block side by side, and no block needs another one.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.words import Remembered
from cadenza.session import scratch_path

BLOCK_IDS = 1 << 18     # a block closes once it holds so many ids
STRETCH = 256           # ids between two checkpoints
CODE_BITS = 17          # longest code, unless the vocabulary needs more
_PUNCTUATION = ".,;:!?*$%&#"


class _Letters(dict):
    """What a tokenizer makes of a single letter before it merges; None if several pieces."""

    def __missing__(self, letter: str) -> str | None:
        pieces = [p for p, _ in self.split(self.normal(letter))]
        self[letter] = out = pieces[0] if len(pieces) == 1 else None
        return out


class _WordIds(Remembered):
    """The ids of every word seen, as 32-bit integers in bytes.

    Most words are plain letters, or those with punctuation behind.  A tokenizer
    that separates the two lets these skip its slower general steps.
    """

    limit = 700_000

    def __init__(self, tokenizer: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.whole = Tokenizer.from_str(tokenizer)
        self.added = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.normal, self.split = self.whole.normalizer.normalize_str, self.whole.pre_tokenizer.pre_tokenize_str
        self.merge = self.whole.model.tokenize
        self.letters = _Letters()
        self.letters.normal, self.letters.split = self.normal, self.split
        self.lower = self.normal("Ab,") == "ab," and [p for p, _ in self.split("ab,")] == ["ab", ","]

    def make(self, word: str) -> bytes:
        head = word.rstrip(_PUNCTUATION)
        if self.lower and word.isascii() and word.isalpha():
            ids = array("I", [x.id for x in self.merge(word.lower())]).tobytes()
        elif (self.lower and word.isalpha() and max(word) < "\u0300"  # letters that never combine
              and None not in map(self.letters.__getitem__, word)):
            ids = array("I", [x.id for x in self.merge("".join(map(self.letters.__getitem__, word)))]).tobytes()
        elif any(a in word for a in self.added):
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        elif self.lower and head != word and head[-1:].isalpha():
            ids = self[head] + self[word[len(head):]]
        else:
            ids = array("I", [x.id for piece, _ in self.split(self.normal(word)) for x in self.merge(piece)]).tobytes()
        return ids


_words: dict[int, _WordIds] = {}


def _encode(tokenizer, end_id: int):
    def encode(batches):
        known = _words.get(hash(tokenizer.value)) or _words.setdefault(hash(tokenizer.value), _WordIds(tokenizer.value))
        end, shard, place, start = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                ids = [b"".join(map(known.__getitem__, (text or "").replace("\n", " ").split(" "))) + end
                       for text in part["text"].to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                before = start + np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), shard)), pa.array(place + np.arange(len(ids))), part["doc_id"],
                     pa.array(before), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["shard", "place", "doc_id", "start", "n_tokens", "ids"])
                place, start = place + len(ids), start + int(sizes.sum())
    return encode


def _count(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        data = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4")
        more = np.bincount(data, minlength=len(total))
        more[:len(total)] += total
        total = more
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Code lengths of least total size with none over ``limit`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = merged = counts[order]
    is_leaf = [np.ones(n, bool)]
    for _ in range(limit - 1):
        both = np.r_[leaves, merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(1)]
        rank = np.argsort(both, kind="stable")
        is_leaf.append(rank < n)
        merged = both[rank]
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for level in reversed(is_leaf):
        k = int(level[:take].sum())
        lengths[order[:k]] += 1
        take = 2 * (take - k)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then position: the lengths alone define them."""
    order = np.argsort(lengths, kind="stable")
    longest = int(lengths.max())
    room = np.uint64(1) << (longest - lengths[order]).astype(np.uint64)
    first = np.cumsum(room) - room
    codes = np.empty(len(lengths), np.uint64)
    codes[order] = first >> (longest - lengths[order]).astype(np.uint64)
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bit string of all codes as 32-bit words, and each code's bit offset."""
    at = np.cumsum(lengths) - lengths
    words = np.zeros(int(at[-1] + lengths[-1]) // 32 + 3, np.uint64)
    word = at >> 5
    shifted = codes << (64 - (at & 31) - lengths).astype(np.uint64)
    begins = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
    words[word[begins]] += np.add.reduceat(shifted >> np.uint64(32), begins)
    words[word[begins] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), begins)
    return words.astype("<u4"), at


def unpack_bits(words: np.ndarray, checkpoints: np.ndarray, n: int, table: np.ndarray, longest: int) -> np.ndarray:
    """The ``n`` ids of a bit string, all stretches between checkpoints at once."""
    pairs = (words[:-1].astype(np.uint64) << np.uint64(32)) | words[1:]
    at, out = checkpoints.copy(), np.empty((STRETCH, len(checkpoints)), np.uint32)
    last = len(pairs) - 1
    for k in range(STRETCH):
        window = pairs[np.minimum(at >> 5, last)] << (at & 31).astype(np.uint64)
        out[k] = found = table[(window >> np.uint64(64 - longest)).astype(np.int64)]
        at += found >> np.uint32(26)
    return (out & np.uint32((1 << 26) - 1)).T.ravel()[:n]


def _write_blocks(codebook):
    def write(batches):
        ids, lengths = codebook.value
        if not len(ids):
            return
        length_of, code_of = np.zeros(ids.max() + 1, np.int64), np.zeros(ids.max() + 1, np.uint64)
        length_of[ids], code_of[ids] = lengths, canonical_codes(lengths)

        def block(rows):
            data = np.frombuffer(b"".join(r[5] for r in rows), "<u4")
            words, at = pack_bits(code_of[data], length_of[data])
            return pa.RecordBatch.from_pylist([{
                "shard": rows[0][0], "start": rows[0][3], "doc_ids": [r[2] for r in rows],
                "sizes": [r[4] for r in rows], "checkpoints": at[::STRETCH].tolist(), "bits": words.tobytes()}], schema)

        rows, held, schema = [], 0, None
        for batch in batches:
            schema = schema or pa.schema([
                ("shard", pa.int64()), ("start", pa.int64()), ("doc_ids", pa.list_(batch["doc_id"].type)),
                ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary())])
            for row in zip(*(batch[c].to_pylist() for c in ("shard", "place", "doc_id", "start", "n_tokens", "ids"))):
                if rows and (held >= BLOCK_IDS or row[:2] != (rows[-1][0], rows[-1][1] + 1)):
                    yield block(rows)
                    rows, held = [], 0
                rows.append(row)
                held += row[4]
        if rows:
            yield block(rows)
    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids below ``path``.

    Documents go in ascending doc_id order (null first; rows of one doc_id in any
    order), each followed by ``end_id``.  A null or empty text has only that id.
    The tokenizer must normalise text and drop white space, so that words encode
    independently; each worker then encodes a word once.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    raw = scratch_path(spark, "token-ids")
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(tokenizer, end_id), f"shard long, place long, doc_id {id_type}, start long, n_tokens long, ids binary")
     .write.option("compression", "zstd").parquet(raw))
    encoded = spark.read.parquet(raw)
    # One row per id of the vocabulary at most.
    counts = encoded.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = counts["id"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(ids)
    ids, n = ids[order], n[order]
    lengths = code_lengths(n, max(CODE_BITS, int(len(ids)).bit_length()))
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id long, length long").coalesce(1).write.parquet(f"{path}/codebook")
    codebook = spark.sparkContext.broadcast((ids, lengths))
    (encoded.mapInArrow(_write_blocks(codebook), f"shard long, start long, doc_ids array<{id_type}>, sizes array<long>, "
                        "checkpoints array<long>, bits binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens, ids_crc32 and ids.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers.  ``with_ids=False``
    leaves out the ids themselves.
    """
    codebook = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()
    ids, lengths = (codebook[c].to_numpy(np.int64) for c in ("id", "length"))
    if not len(ids):
        ids, lengths = np.zeros(1, np.int64), np.ones(1, np.int64)
    longest = int(lengths.max())
    order = np.argsort(lengths, kind="stable")
    entries = np.repeat((ids | lengths << 26)[order], 1 << (longest - lengths[order])).astype(np.uint32)
    table = spark.sparkContext.broadcast(np.r_[entries, np.zeros((1 << longest) - len(entries), np.uint32)])

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"], np.int64)
                data = unpack_bits(np.frombuffer(row["bits"], "<u4"), np.array(row["checkpoints"], np.int64),
                                   int(sizes.sum()), table.value, longest)
                ends = np.cumsum(sizes)
                columns = [pa.array(np.full(len(sizes), row["shard"])),
                           pa.array(row["doc_ids"], batch["doc_ids"].type.value_type),
                           pa.array(row["start"] + ends - sizes), pa.array(sizes),
                           pa.array([zlib.crc32(data[a:b].tobytes()) for a, b in zip(ends - sizes, ends)], pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)),
                                                            pa.array(data.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    names = ["shard", "doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    blocks = spark.read.parquet(f"{path}/blocks")
    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per shard, which is one per task that wrote.
    before = (blocks.groupBy("shard").agg(F.sum(total).alias("n"))
              .select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before")))
    return (blocks.mapInArrow(read, f"shard long, doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
                              + ", ids array<int>" * with_ids)
            .join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))
