"""Each operator applied to the whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.class_model import score_texts
from cadenza.llm.contamination import find_contamination
from cadenza.llm.language_id import identify_languages
from cadenza.llm.license_scan import find_licenses
from cadenza.llm.merge_dropout import decode_pieces, encode_pieces, load_vocabulary
from cadenza.llm.near_duplicates import near_duplicates
from cadenza.llm.personal_data import KINDS, find_personal_data, span_text
from cadenza.llm.token_files import read_token_files, write_token_files
from cadenza.llm.vector_duplicates import near_vector_groups
from cadenza.llm.vector_search import nearest_vectors
from cadenza.llm.words import prepare_session
from cadenza.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and read them back."""
    path = scratch_path(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path, end_id=2)
    return read_token_files(spark, path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on sets of two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("passages")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return near_vector_groups(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learned from two thirds of those with a label."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts per kind, and where it stands."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return (find_personal_data(_table(spark, folder, "documents"))
            .select("doc_id", *counts, F.sha2(span_text(plain), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")))


def subword_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as varied piece ids, and whether these decode to the text."""
    vocabulary = load_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents")
    encoded = docs.select("doc_id", "text", encode_pieces(F.col("text"), F.col("doc_id"), vocabulary).alias("piece_ids"))
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          decode_pieces(F.col("piece_ids"), vocabulary).eqNullSafe(F.col("text")).alias("lossless"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return find_licenses(_table(spark, folder, "documents")).drop("blocks")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely all documents are, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = _table(spark, folder, "documents")
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
