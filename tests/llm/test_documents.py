"""Document operators against plain versions, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.class_model import exchange_classes, score_texts
from cadenza.llm.contamination import find_contamination
from cadenza.llm.language_id import identify_languages
from cadenza.llm.license_scan import blocks, find_licenses
from cadenza.llm.merge_dropout import _encode, _skips, decode_pieces, encode_pieces, load_vocabulary, segment
from cadenza.llm.near_duplicates import near_duplicates
from cadenza.llm.personal_data import KINDS, find_disguised, find_personal_data, find_plain
from cadenza.llm.token_files import _WordIds, canonical_codes, code_lengths, read_token_files, write_token_files
from cadenza.llm.words import mix
from cadenza.session import scratch_path

# Texts made up for these tests: null, empty, repeated, very long and non-ASCII ones.
WORDS = [f"w{k}" for k in range(60)]


def _texts(seed=1):
    r = random.Random(seed)
    texts = [" ".join(r.choices(WORDS, k=r.randint(30, 60))) for _ in range(25)]
    near = [" ".join(w if r.random() > 0.02 * (k % 6) else "x" for w in texts[k % 5].split()) for k in range(40)]
    return texts + near + [None, "", " \n ", "one", "ONE", "one two", texts[0], texts[0].upper(), "é ß ñ ", "ab " * 60_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash", 1.5) for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double").repartition(3)


def _empty(docs):
    return docs.where("false")


def _bytes(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_equal_brute_force(docs):
    texts = _texts()
    sets = []
    for t in texts:
        w = _bytes(t)
        sets.append({tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 2).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates(_empty(docs)).count() == 0


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    from cadenza.llm import near_duplicates as module
    monkeypatch.setattr(module, "CROWD", 3)
    monkeypatch.setattr(module, "BLOCK", 4)
    r = random.Random(5)
    base = [f"v{k}" for k in range(60)]
    texts = [" ".join(w if r.random() > 0.08 else f"y{r.randrange(900)}" for w in base) for _ in range(60)]
    few = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in (t.split() for t in texts)]
    root = list(range(60))
    for i in range(60):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                x, y = sorted((root[i], root[j]))
                root = [x if k == y else k for k in root]
    assert [x.component_id for x in near_duplicates(few, 2).orderBy("doc_id").collect()] == root


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "test-tokens")
    write_token_files(docs, file, path, end_id=2)
    tokenizer, start = Tokenizer.from_file(file), 0
    for row, text in zip(read_token_files(spark, path).orderBy("doc_id").collect(), _texts()):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    path = scratch_path(spark, "test-tokens")
    write_token_files(_empty(docs), file, path, end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_every_letter_is_encoded_as_by_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    letters = [c for c in map(chr, range(0x80, 0x300)) if c.isalpha()]
    texts = ["İstanbul", "DİYARBAKIR'da İzmir"] + [f"ka{c}lo {c} {c.upper()}{c}" for c in letters]
    words = _WordIds(whole.to_str())
    for text in texts:
        got = b"".join(words[w] for w in text.split(" "))
        assert np.frombuffer(got, np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_code_lengths_are_limited_and_complete():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    lengths = code_lengths(counts, 5)
    assert lengths.max() == 5 and (0.5 ** lengths).sum() == 1
    assert (code_lengths(counts, 20) * counts).sum() <= (lengths * counts).sum()
    codes = [f"{c:0{n}b}" for c, n in zip(canonical_codes(lengths).tolist(), lengths)]
    assert not any(a != b and b.startswith(a) for a in codes for b in codes)


def test_contamination_equals_brute_force(spark, docs):
    texts = _texts()
    items = [(1, " ".join(texts[0].split()[5:25])), (2, "one"), (10, None), (11, "W3, no such words"), (12, " ".join(texts[1].split()[:13]))]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").lower())
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            w = split(item)
            for k in range(max(1, len(w) - 12) if w else 0):
                window = w[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(name))
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(names))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        assert sum(len(split(text[p.start:p.end])) for p in row.passages) == len(hit)


def test_large_benchmarks_are_searched_in_parts(spark, docs, monkeypatch):
    from cadenza.llm import contamination
    texts = _texts()
    benchmark = spark.createDataFrame([(k, texts[k]) for k in range(8)] + [(9, texts[0]), (10, "one"), (11, None)], "item_id long, text string")
    whole = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(contamination, "MOST_CHARACTERS", 3000)
    assert len(contamination.share_patterns(benchmark)) > 2
    assert find_contamination(docs, benchmark).orderBy("doc_id").collect() == whole
    assert any(r.n_items > 1 for r in whole)


def _plain_spans(text):
    """Straight from the patterns, for comparison."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(x) <= 255 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 12 <= len(d) <= 19 and sum(d[::2] + [2 * x - 9 * (x > 4) for x in d[1::2]]) % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def test_plain_personal_data_equals_the_patterns(docs):
    r = random.Random(1)
    parts = ["1", "2", "a.b", "@", ".", "-", "+", " ", "(", "192.168.1.1", "4111 1111 1111 1111", "x@y.z", "0"]
    for _ in range(20_000):
        text = "".join(r.choices(parts, k=r.randrange(12)))
        assert find_plain(text) == _plain_spans(text)
    assert find_personal_data(docs).where(F.size("spans") > 0).count() == 0


@pytest.mark.parametrize("text, kind, found", [  # addresses and numbers made up for the test
    ("write to john at mail dot example dot com now", "email", "john at mail dot example dot com"),
    ("john [at] mail [dot] com", "email", "john [at] mail [dot] com"),
    ("an jоhn＠example.com!", "email", "jоhn＠example.com"),
    ("call plus one five five five zero one two three four five six", "phone", "plus one five five five zero one two three four five six"),
])
def test_disguised_personal_data_maps_back(text, kind, found):
    assert [(k, text[a:b]) for k, a, b in find_disguised(text, find_plain(text))] == [(kind, found)]


def test_long_runs_of_blanks_are_read_once():
    text = "\u00ad" + " " * 300_000 + "made.up [at] example [dot] org"
    assert [text[a:b] for _, a, b in find_disguised(text, [])] == ["made.up [at] example [dot] org"]


def test_clean_text_has_no_disguised_data():
    for text in ("we met at the dot com boom", "one two three", "look at point one", "Haus an der Straße"):
        assert find_disguised(text, []) == []


def test_languages_on_held_out_text(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    test = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs.where(test), docs.where(~test)).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, "12 ..!"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_languages(odd, docs).collect()} == {("und", 0.0)}
    assert {r.lang_pred for r in identify_languages(odd, docs.where("false")).collect()} == {"und"}


def test_segmentations_vary_and_decode(spark, docs):
    from sentencepiece import SentencePieceProcessor
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(spark, file)
    text = F.concat(F.col("text"), F.lit("  Grüße,\n▁ \U0001f600 tail "))
    ids = lambda dropout, seed: encode_pieces(F.col("full"), F.col("doc_id"), vocabulary, dropout, seed)
    rows = (docs.select("doc_id", text.alias("full")).select("full", ids(0.0, 0).alias("usual"), ids(0.3, 1).alias("a"), ids(0.3, 2).alias("b"))
            .withColumn("back", decode_pieces(F.col("a"), vocabulary)).collect())
    model = SentencePieceProcessor(model_file=file)
    for r in rows:
        assert r.back == r.full
        if r.full is not None:
            assert r.usual == model.encode(r.full.replace("▁", "")) or "▁" in r.full
    assert any(r.a != r.b for r in rows)


def test_a_word_is_cut_anew_at_each_place(spark):
    vocabulary = load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = "information"
    rows = spark.createDataFrame([(k, " ".join([word] * 500)) for k in range(4)], "doc_id long, text string")
    ids = lambda dropout: encode_pieces(F.col("text"), F.col("doc_id"), vocabulary, dropout)
    found = rows.select(ids(0.1).alias("a"), ids(0.1).alias("again"), ids(0.0).alias("usual")).collect()
    whole = found[0].usual[0]
    assert all(r.a == r.again and r.usual == [whole] * 500 for r in found)
    assert len({tuple(r.a) for r in found}) == 4
    # Nearly each of its merges is skipped somewhere, so there are many cuts in one text.
    for r in found:
        assert 50 < r.a.count(whole) < 450 and len(set(r.a)) > 12


def test_license_phrases_and_notices(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
              "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
              "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
    rows = [(1, None), (2, "a MIT-License, the mit license"), (3, "x " * 50 + notice), (4, "licensed under the free terms of general public")]
    got = {r.doc_id: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (2, 1, 4, "mit")
    assert (got[3].n_base, got[3].labels, got[3].first_word) == (0, "mit", None) and got[3].score >= 0.9
    assert got[3].blocks[0].first_word >= 50
    assert got[1].n_words == 0 and got[4].labels == ""


def test_all_license_blocks_are_found(spark):
    short, long = "released under the mit license", "licensed under the apache license version 2 0"
    rows = [(1, f"{short} {short}"), (2, f"the license x {short} x {short}"), (3, f"{long} {long} {'x ' * 90} {long}")]
    got = {r.doc_id: r.blocks for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(b.first_word, b.last_word, b.share) for b in got[1]] == [(0, 4, 1.0), (5, 9, 1.0)]
    assert [(b.first_word, b.last_word) for b in got[2]] == [(3, 7), (9, 13)]
    assert [b.first_word for b in got[3] if b.label == "apache"] == [0, 8, 106]


def test_words_before_a_notice_do_not_shorten_it():
    words = np.array([3, 4, 5, 6, *range(20)])
    at = np.r_[0, 4, 8, 11, np.arange(12, 32)]
    assert blocks(words, at, np.arange(20), {0, 1, 2}, 0.9) == [(12, 31, 1.0)]


def test_word_counts_and_class_model(spark, docs, monkeypatch):
    from cadenza.llm import class_model
    monkeypatch.setattr(class_model, "KNOWN", 20)
    monkeypatch.setattr(class_model, "CLUSTERED", 10)
    training = docs.where("doc_id % 3 > 0")
    tokens = [[*_bytes(t), None] for t in _texts()]
    counts: dict = {}
    for k, t in enumerate(tokens):
        for w in t if k % 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for r, t in zip(score_texts(docs, training).orderBy("doc_id").collect(), tokens):
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in t))
        assert r.score < 0
    assert score_texts(docs, _empty(docs)).count() == len(tokens)


def test_rare_words_have_classes_too(spark, monkeypatch):
    from cadenza.llm import class_model
    monkeypatch.setattr(class_model, "CLUSTERED", 11)
    r = random.Random(3)
    # Made-up texts of two kinds, which share no words; each rare word occurs once.
    texts = [" ".join([*r.choices([f"{kind}{i}" for i in range(5)], k=20), f"rare{kind}{k}", *r.choices([f"{kind}{i}" for i in range(5)], k=20)])
             for k in range(60) for kind in "ab"]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = [(1, "a1 a2 rarea7 a3"), (2, "a1 a2 rareb7 a3"), (3, "b1 rareb1 rareb2 b3"), (4, "b1 rarea1 rarea2 b3"), (5, "a1 new a2")]
    scores = []
    for known in (12, 1000):
        monkeypatch.setattr(class_model, "KNOWN", known)
        found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), training).orderBy("doc_id").collect()
        assert found[0].base_score == pytest.approx(found[1].base_score) and found[0].score > found[1].score + 1
        assert found[2].score > found[3].score + 1
        scores.append([x.score for x in found])
    assert scores[0] == pytest.approx(scores[1])


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((9, 9))
    for a in (1, 2, 3):
        for b in (4, 5, 6, 7, 8):
            pairs[a, b] = pairs[b, a] = 10 * a + b
    group = exchange_classes(pairs, fixed=[0], classes=3)
    assert len(set(group[1:4])) == len(set(group[4:])) == 1 and group[1] != group[4]


def test_each_place_is_cut_as_its_skipped_merges_say(spark):
    vocabulary = load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).value
    r = random.Random(2)
    letters = "etaoinshrdluaeiou,.-'ßüжы字\U0001f600▁"
    words = ["".join(r.choices(letters, k=r.randint(1, r.choice([3, 12, 60])))) for _ in range(3000)]
    for dropout in (0.0, 0.3, 1.0):
        got = _encode(pa.array([" ".join(words)]), pa.array([77]), vocabulary, dropout)[0].as_py()
        want = []
        for k, word in enumerate(words):
            place = mix(np.uint64([77]) + mix(np.uint64([k + 1])))
            skipped = set(np.flatnonzero(_skips(place, np.arange(300, dtype=np.uint64), dropout)).tolist())
            rank = lambda p: x if (x := vocabulary.symbols.get(p, 1 << 30)) < len(vocabulary.ids) else None
            for piece in segment("▁" + word.replace("▁", "\udc81"), rank, skipped)[0]:
                want += [vocabulary.pieces[piece]] if piece in vocabulary.pieces else [
                    vocabulary.of_byte[b] for b in piece.replace("\udc81", "▁").encode()]
        assert got == want
