"""Clean a document corpus and turn it into subword ids, stage by stage.

Every stage reads what the one before has written, so a lost executor costs a few
tasks and never an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.contamination import contamination, share_patterns
from cadenza.llm.language_id import UNKNOWN, language, learn_languages
from cadenza.llm.merge_dropout import encode_pieces, load_vocabulary
from cadenza.llm.near_duplicates import maybe_among, near_duplicates
from cadenza.llm.personal_data import redacted
from cadenza.llm.words import prepare_session
from cadenza.session import brief_shuffles, scratch_path


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the identified language into ``lang``; drop documents without any.

    Those are null texts and texts without letters.  The languages are learned from
    the labelled documents; if none is labelled, all documents stay as they are.
    Repeated rows all stay.
    """
    prepare_session(spark)
    model = learn_languages(docs)
    if not model.value[0]:
        return docs
    found = language(F.col("text"), model)["lang_pred"]
    return docs.withColumn("lang", found).where(F.col("lang") != UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Rows are told apart by a key made of all their columns, so different texts under
    one doc_id, or under none, are separate documents; of exact copies one row stays.
    Null texts and texts without words are near duplicates of nothing.
    """
    prepare_session(spark)
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.md5(F.to_json(F.struct("*")))).alias("key"))
    groups = (near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
              .groupBy(F.col("doc_id").alias("key")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("copies")))
    path = scratch_path(spark, "groups")
    with brief_shuffles(spark):
        groups.where("not kept or copies > 1").write.parquet(path)
    groups = spark.read.schema(groups.schema).parquet(path)
    # Most rows are alone in their group and stay where they are; only the others are moved to find the one to keep.
    rows = maybe_among(rows, groups, "key")
    one_each = rows.where("listed").join(groups, "key", "left").where("kept is null or kept").dropDuplicates(["key"])
    return rows.where("not listed").select("row.*").union(one_each.select("row.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of, or more.

    Null texts, texts without words and all repeated rows that are clean stay.
    """
    prepare_session(spark)
    patterns = share_patterns(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return contamination(docs, patterns).where(~F.col("found.contaminated")).select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in all texts by its kind, and correct ``n_chars``.

    A null text stays null, with null ``n_chars``; an empty one stays empty.  Every
    row is kept.
    """
    prepare_session(spark)
    return docs.withColumn("text", redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def encode_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's subword ids, with its language and source.

    A null text has null ids and an empty one none.  Every row is kept; rows that
    share id and text get the same ids.
    """
    prepare_session(spark)
    vocabulary = load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", "lang", "source", encode_pieces(F.col("text"), F.col("doc_id"), vocabulary).alias("piece_ids"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("personal data", redact_personal_data),
    ("subword ids", encode_text),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the last one's rows."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{k}")
        docs = spark.read.parquet(f"{root}/{k}")
    return docs
