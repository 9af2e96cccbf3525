"""The corpus pipeline's stages on small corpora with odd rows."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as corpus
from cadenza.llm.near_duplicates import maybe_among

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = "the river runs past the old mill and the children wave from the bridge every single morning of the summer"
GERMAN = "der fluss fliesst an der alten mühle vorbei und die kinder winken jeden morgen im sommer von der brücke herunter"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("benchmark"))
    question = "which planet has the shortest day of all the planets that circle our sun"
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, question


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "made up", None if t is None else len(t)) for i, t, lang in rows], SCHEMA)


def test_near_duplicates_keep_every_text_once(spark, folder):
    other = "a quite different text about clocks and watches that nobody wound for many long years in the attic"
    rows = [(1, ENGLISH, "en"), (1, ENGLISH, "en"), (1, GERMAN, "de"), (2, ENGLISH, "en"), (None, other, "en"),
            (None, GERMAN + " dort", "de"), (None, None, None), (5, "", None), (6, None, None)]
    docs = _docs(spark, rows).withColumn("kept_id", F.lit(1)).withColumn("key", F.lit("x")).withColumn("kept", F.lit(False))
    out = corpus.drop_near_duplicates(spark, docs, folder[0])
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert sorted(t for t in texts if t in (ENGLISH, other)) == sorted([ENGLISH, other])
    assert sum(t is not None and t.startswith("der fluss") for t in texts) == 1
    assert texts.count(None) == 2 and texts.count("") == 1


def test_only_rows_with_copies_are_moved_to_drop_the_others(spark, folder):
    docs = _docs(spark, [(1, ENGLISH, "en"), (2, ENGLISH, "en"), (3, GERMAN, "de")])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list of dropped rows were long
    try:
        out = corpus.drop_near_duplicates(spark, docs, folder[0])
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert sorted(r.lang for r in out.collect()) == ["de", "en"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert len([line for line in joins if "rightHint=(strategy=broadcast)" not in line]) == 1
    assert plan.count("getbit") >= 2


def test_steps_leave_no_shuffle_files(spark, folder):
    def files():
        found = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in found.split("\n") if "/shuffle_" in name}

    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    docs, before, value = _docs(spark, [(1, ENGLISH, "en"), (2, ENGLISH, "en"), (3, GERMAN, "de")]), files(), spark.conf.get(setting)
    out = corpus.drop_near_duplicates(spark, docs, folder[0])
    end = time.monotonic() + 10  # files are deleted in the background
    while files() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not files() - before
    assert spark.conf.get(setting) == value
    assert out.count() == out.count() == 2


def test_rows_are_told_from_those_not_among_the_keys(spark):
    rows = spark.range(20_000).selectExpr("if(id = 0, null, cast(id as string)) as name", "id")
    keys = rows.where("id % 100 = 7").union(rows.where("id < 50"))
    out = maybe_among(rows, keys, "name")
    assert out.columns == ["name", "id", "listed"] and out.count() == 20_000
    assert out.where("not listed and (id % 100 = 7 or id < 50)").count() == 0
    assert out.where("listed").count() < 260
    assert maybe_among(rows, keys.where("false"), "name").where("listed").count() == 0


def test_language_is_identified_once_per_row(spark, folder):
    docs = _docs(spark, [(k, ENGLISH if k % 2 else GERMAN, "en" if k % 2 else "de") for k in range(20)]
                 + [(50, GERMAN, None), (51, "12 34", "en"), (52, None, "en"), (52, GERMAN, None)])
    out = corpus.keep_languages(spark, docs, folder[0])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1
    assert sorted((r.doc_id, r.lang) for r in out.where("doc_id >= 50").collect()) == [(50, "de"), (52, "de")]
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus.keep_languages(spark, unlabelled, folder[0]).count() == docs.count()


def test_all_stages_in_a_row(spark, folder, monkeypatch):
    path, question = folder
    rows = [(k, f"{ENGLISH} number {k} " + " ".join(f"w{k}x{j}" for j in range(60)), "en") for k in range(8)]
    rows += [(20, f"Question: {question.upper()}?", "en"), (21, ENGLISH + " write to made.up@example.org", "en"),
             (21, ENGLISH + " write to made.up@example.org", "en"), (22, None, "en"), (23, "", "en"), (None, GERMAN, "de")]
    docs = _docs(spark, rows)
    for name, stage in corpus.STAGES:
        out = stage(spark, docs, path)
        if name != "subword ids":
            assert out.columns == docs.columns, name
        assert stage(spark, docs.where("false"), path).count() == 0, name
        docs = out.checkpoint()
        if name == "personal data":
            assert docs.where("text like '%made.up@%'").count() == 0
            assert docs.where("n_chars <> length(text)").count() == 0
    ids = [r.doc_id for r in docs.collect()]
    assert sorted(i for i in ids if i is not None) == [*range(8), 21] and ids.count(None) == 1
