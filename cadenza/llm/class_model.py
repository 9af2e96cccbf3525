"""A class-based word model: how likely is a text, given its corpus?

Words fall into classes.  Exchange clustering finds these from the most frequent
words: each moves to the class where it best explains which classes follow which.
Every other word then joins the class that best explains its neighbours.  A word's
probability is that of its class after the class before, times that of the word in
its class.

Every word of the training texts is counted and has a class.  The more frequent
ones, a bounded number, are known to every task; the counts and classes of the
rest, the long tail, reach the documents through a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import small_batches, text_bytes, word_hashes, word_spans

KNOWN = 500_000     # most words that every task holds
CLUSTERED = 1500    # most frequent words, from which the classes are found
CLASSES = 48
REST = 1            # holds all other words while classes are found, and then those never seen
TURNS = 8           # rounds of exchange at most
END = np.uint64(0)  # stands for the end of a text


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all rows, each row closed by END, and the rows' offsets."""
    data, rows = text_bytes(column)
    starts, ends, first = word_spans(data, rows)
    out = np.full(len(starts) + len(column), END)
    out[np.arange(len(starts)) + np.searchsorted(first[1:], np.arange(len(starts)), "right")] = word_hashes(data, starts, ends) | np.uint64(1)
    return out, first + np.arange(len(first))


def _find(tokens: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Each token's place in the sorted ``known``, or its length where it is missing."""
    at = np.searchsorted(known, tokens)
    return np.where(known[np.minimum(at, len(known) - 1)] == tokens, at, len(known))


def word_counts(docs: DataFrame) -> DataFrame:
    """All words of ``docs`` (text) as 64-bit hashes with their counts: (word, n)."""
    def count(batches):
        for batch in small_batches(batches):
            words, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])
    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent_pairs(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often one frequent word follows another; all others share the last place."""
    size = len(words) + 1

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in small_batches(batches):
            at = _find(_tokens(batch["text"])[0], words)
            # The token before a text's first is the end of another text.
            total += np.bincount(np.r_[np.searchsorted(words, END), at[:-1]] * size + at, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    found = (docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def exchange_classes(pairs: np.ndarray, fixed: list[int], classes: int = CLASSES, turns: int = TURNS) -> np.ndarray:
    """A class for each word, given how often word follows word.

    Words in ``fixed`` keep classes of their own.  Each turn moves every other word
    to the class that raises the likelihood of the text most, until none moves.
    """
    size = len(pairs)
    frequency = pairs.sum(0) + pairs.sum(1)
    free = [w for w in np.argsort(-frequency, kind="stable") if w not in fixed]
    group = np.empty(size, np.int64)
    group[fixed] = np.arange(len(fixed))
    room = max(1, classes - len(fixed))
    group[free] = len(fixed) + np.arange(len(free)) % room
    total = len(fixed) + room
    member = np.eye(total)[group]
    after, before = pairs @ member, pairs.T @ member     # by word and class: what follows it, what it follows
    joint = member.T @ after
    xlogx = lambda x: x * np.log(np.maximum(x, 1))
    options = np.arange(len(fixed), total)
    for _ in range(turns):
        moved = 0
        for w in free:
            old, out, into, self_pairs = group[w], after[w].copy(), before[w].copy(), pairs[w, w]
            joint[old] -= out
            joint[:, old] -= into
            joint[old, old] += self_pairs
            out[old] -= self_pairs
            into[old] -= self_pairs
            # Likelihood gained by adding the word to each class.
            rows, columns = joint[options], joint[:, options].T
            gain = (xlogx(rows + out) - xlogx(rows)).sum(1) + (xlogx(columns + into) - xlogx(columns)).sum(1)
            diagonal = joint[options, options]
            gain += (xlogx(diagonal + out[options] + into[options] + self_pairs) + xlogx(diagonal)
                     - xlogx(diagonal + out[options]) - xlogx(diagonal + into[options]))
            # What other words have to do with this one counts for their classes whichever it joins.
            for side, own in (((joint.sum(1) + into)[options], out.sum() + self_pairs),
                              ((joint.sum(0) + out)[options], into.sum() + self_pairs)):
                gain -= xlogx(side + own) - xlogx(side)
            new = options[gain.argmax()]
            joint[new] += out
            joint[:, new] += into
            joint[new, new] += self_pairs
            if new != old:
                moved += 1
                group[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return group


def _neighbour_counts(docs: DataFrame, words: np.ndarray, group: np.ndarray, classes: int) -> DataFrame:
    """How often each word not in ``words`` stands between which classes: (word, beside, n).

    ``beside`` is the class before the word times ``classes``, plus the class after it.
    """
    def count(batches):
        for batch in small_batches(batches):
            tokens = _tokens(batch["text"])[0]
            at = _find(tokens, words)
            place, near = np.flatnonzero(at == len(words)), group[at]
            found, word = np.unique(tokens[place], return_inverse=True)
            # The last token is the end of a text, which also stands for what comes before the first.
            keys, n = np.unique((word * classes + near[place - 1]) * classes + near[place + 1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found[keys // classes ** 2].view(np.int64)),
                                              pa.array((keys % classes ** 2).astype(np.int32)), pa.array(n)], ["word", "beside", "n"])
    return (docs.select("text").mapInArrow(count, "word long, beside int, n long")
            .groupBy("word", "beside").agg(F.sum("n").alias("n")))


def _join_classes(beside: DataFrame, moves: np.ndarray) -> DataFrame:
    """Each word's count and the class whose neighbours are most like its own: (word, n, class)."""
    classes = len(moves)
    before = np.log((moves + 0.5) / (moves.sum(0) + 0.5 * classes))
    after = np.log((moves.T + 0.5) / (moves.sum(1) + 0.5 * classes))

    def choose(batches):
        for batch in batches:
            lists = batch["beside"]
            rows = lists.offsets.to_numpy()
            pairs = lists.flatten()
            beside, n = pairs.field("beside").to_numpy(), pairs.field("n").to_numpy()
            row = np.repeat(np.arange(len(batch)), np.diff(rows)) * classes
            follows, leads = (np.bincount(row + near, n, len(batch) * classes).reshape(len(batch), classes)
                              for near in (beside // classes, beside % classes))
            best = np.full(len(batch), REST + 1)
            most = np.full(len(batch), -np.inf)
            for c in range(REST + 1, classes):
                fit = follows @ before[:, c] + leads @ after[:, c]
                best, most = np.where(fit > most, c, best), np.maximum(fit, most)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(follows.sum(1).astype(np.int64)),
                                              pa.array(best.astype(np.int8))], ["word", "n", "class"])
    return (beside.groupBy("word").agg(F.collect_list(F.struct("beside", "n")).alias("beside"))
            .mapInArrow(choose, "word long, n long, class byte"))


def _beyond(at: np.ndarray, own: np.ndarray, rows: np.ndarray, known: int) -> pa.ListArray:
    """Each row's places of words that not every task holds, and the classes beside them, or -1."""
    missing = at == known
    place, near = np.flatnonzero(missing), np.where(missing, -1, own).astype(np.int32)
    ends = np.r_[0, np.cumsum(missing)][rows].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
        [pa.array(place.astype(np.int32)), pa.array(near[place - 1]), pa.array(near[place + 1])], ["place", "before", "after"]))


def _look_up(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Counts and classes for the words in ``beyond`` and ``rare``: (row, beyond), in the order of the text."""
    found = F.struct("at.place", "at.before", "at.after", F.coalesce("n", F.lit(0)).alias("n"),
                     F.coalesce("class", F.lit(REST)).alias("class"))
    return (texts.select("row", F.inline(F.arrays_zip(F.col("beyond").alias("at"), F.col("rare").alias("word"))))
            .join(words, "word", "left").groupBy("row").agg(F.array_sort(F.collect_list(found)).alias("beyond")))


def _steps(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all words looked up: the class before, their own, the one after or -1 if that is looked up too, and the count."""
    before, after, n, own = (batch["beyond"].flatten().field(k).to_numpy() for k in ("before", "after", "n", "class"))
    return np.where(before < 0, np.r_[0, own[:-1]], before), own, after, n


def _class_pairs(docs: DataFrame, words: DataFrame, known: np.ndarray, class_of: np.ndarray, classes: int) -> np.ndarray:
    """How often one class follows another, over all words of ``docs``."""
    model = docs.sparkSession.sparkContext.broadcast((known, class_of))

    def split(batches):
        known, class_of = model.value
        total = np.zeros(classes * classes, np.int64)
        row = TaskContext.get().partitionId() << 40
        schema = ["row", "beyond", "rare", "pairs"]
        for batch in small_batches(batches):
            tokens, rows = _tokens(batch["text"])
            at = _find(tokens, known)
            own, missing = class_of[at], at == len(known)
            both = ~(missing | np.r_[False, missing[:-1]])
            total += np.bincount((np.r_[class_of[0], own[:-1]] * classes + own)[both], minlength=classes * classes)
            beyond = _beyond(at, own, rows, len(known))
            rare = pa.ListArray.from_arrays(beyond.offsets, pa.array(tokens[missing].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(row + np.arange(len(batch))), beyond, rare,
                                              pa.nulls(len(batch), pa.list_(pa.int64()))], schema)
            row += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array([row]), pa.nulls(1, beyond_type), pa.nulls(1, pa.list_(pa.int64())),
                                          pa.array([total.tolist()], pa.list_(pa.int64()))], schema)

    def count(batches):
        total = np.zeros(classes * classes, np.int64)
        for batch in batches:
            before, own, after, _ = _steps(batch)
            total += np.bincount(before * classes + own, minlength=classes * classes)
            total += np.bincount((own * classes + after)[after >= 0], minlength=classes * classes)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    beyond_type = pa.list_(pa.struct([(k, pa.int32()) for k in ("place", "before", "after")]))
    texts = docs.select("text").mapInArrow(split, f"row long, {_BEYOND}, pairs array<long>").checkpoint()
    pairs = (texts.select(F.posexplode("pairs").alias("pair", "n"))
             .unionByName(_look_up(texts, words).mapInArrow(count, "pair long, n long")))
    out = np.zeros(classes * classes)
    for pair, n in pairs.groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(classes, classes)


_BEYOND = "beyond array<struct<place: int, before: int, after: int>>, rare array<long>"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """How likely each text of ``docs`` (doc_id, text) is, learned from ``training`` (text).

    Tokens are the words, runs of anything but ASCII white space with A-Z read as
    a-z, and the end of the text.  Returns doc_id, n_tokens, n_known (tokens that
    occur in the training texts), train_tokens, base_score (the log10 probability
    from smoothed word counts alone), score (that of the class model) and
    perplexity.  A null text is an empty one; without training texts all tokens are
    equally likely.  Other columns are ignored.
    """
    spark = docs.sparkSession
    counts = word_counts(training).checkpoint()
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The least count that at most KNOWN words reach.
    sizes = counts.groupBy(F.least("n", F.lit(1_000_000)).alias("n")).agg(F.count("*").alias("words")).orderBy(F.desc("n")).collect()
    held, least = 0, 1 << 62
    for n, words in sizes:
        if held + words > KNOWN:
            break
        held, least = held + words, n

    top = {END: 0} | {np.int64(w).view(np.uint64): n for w, n in counts.orderBy(F.desc("n"), "word").limit(CLUSTERED).collect()}
    frequent = np.sort(np.array(list(top), np.uint64))
    pairs = _frequent_pairs(training, frequent)
    group = exchange_classes(pairs, fixed=[0, len(frequent)])
    classes = int(group.max()) + 1
    member = np.eye(classes)[group]
    joined = _join_classes(_neighbour_counts(training, frequent, group, classes), member.T @ pairs @ member)
    words = joined.union(spark.createDataFrame(
        [(w, top[f], g) for w, f, g in zip(frequent.view(np.int64).tolist(), frequent, group.tolist()) if top[f]],
        "word long, n long, class byte")).checkpoint()

    held_words = words.where(F.col("n") >= least).toArrow()
    known, known_n, class_of = (held_words[k].to_numpy() for k in ("word", "n", "class"))
    known = known.view(np.uint64)
    if END not in known:
        known, known_n, class_of = np.r_[known, END], np.r_[known_n, 0], np.r_[class_of, 0]
    order = np.argsort(known)
    known, known_n, class_of = known[order], known_n[order], np.r_[class_of[order], REST].astype(np.int64)
    rarer = words.where(F.col("n") < least)

    moves = _class_pairs(training, rarer, known, class_of, classes)
    inside = np.ones(classes)
    for c, n, kinds in words.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        inside[c] = n + kinds + (c > 0)  # one more for words never seen, which any class but that of the end may hold
    # After a word never seen, classes are as likely as anywhere.
    moves[REST] = moves.sum(0)
    seen = np.arange(classes) != REST
    chance = (moves + 0.5) * seen / (moves.sum(1, keepdims=True) + 0.5 * seen.sum())
    chance[:, REST] = (chance / inside)[:, 1:].sum(1)
    inside[REST] = 1
    follows, inside = np.log10(np.maximum(chance, 1e-300)), np.log10(inside)
    emits = np.r_[np.log10(known_n + 1), 0] - inside[class_of]
    spread = np.log10(total + types + 1)
    model = spark.sparkContext.broadcast((known, known_n, class_of, follows, emits))

    def score(batches):
        known, known_n, class_of, follows, emits = model.value
        n_of, plain = np.r_[known_n, 0], np.r_[np.log10(known_n + 1), 0]
        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            tokens, rows = _tokens(batch["text"])
            at = _find(tokens, known)
            own, missing = class_of[at], at == len(known)
            before = np.r_[class_of[0], own[:-1]]
            sums = lambda x: np.add.reduceat(x, rows[:-1]) if len(x) else np.zeros(0)
            step = np.where(missing | np.r_[False, missing[:-1]], 0, follows[before, own])
            beyond = _beyond(at, own, rows, len(known))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(batch))), batch["doc_id"], pa.array(np.diff(rows)), pa.array(sums((n_of[at] > 0).astype(np.int64))),
                 pa.array(sums(plain[at]) - np.diff(rows) * spread), pa.array(sums(step + np.where(missing, 0, emits[at]))),
                 beyond, pa.ListArray.from_arrays(beyond.offsets, pa.array(tokens[missing].view(np.int64)))],
                ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "beyond", "rare"])
            row += len(batch)

    def add(batches):
        for batch in batches:
            before, own, after, n = _steps(batch)
            plain = np.log10(n + 1)
            gain = follows[before, own] + plain - inside[own] + np.where(after < 0, 0, follows[own, after])
            first = batch["beyond"].offsets.to_numpy()[:-1]
            sums = lambda x: pa.array(np.add.reduceat(x, first) if len(x) else np.zeros(0, x.dtype))
            yield pa.RecordBatch.from_arrays([batch["row"], sums((n > 0).astype(np.int64)), sums(plain), sums(gain)],
                                             ["row", "more", "base_gain", "gain"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {id_type}, n_tokens long, n_known long, base_score double, score double, {_BEYOND}").checkpoint()
    rare = _look_up(scored, rarer).mapInArrow(add, "row long, more long, base_gain double, gain double")
    plus = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return (scored.drop("beyond", "rare").join(rare, "row", "left")
            .select("doc_id", "n_tokens", plus("n_known", "more"), F.lit(total).cast("long").alias("train_tokens"),
                    plus("base_score", "base_gain"), plus("score", "gain"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
