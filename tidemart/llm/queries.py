"""Queries that apply the corpus operators to a folder's tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (
    exact, language, minhash, mixing, passages, quality_model, quality_rules, resampling, scoring, secrets, simhash, tokens,
)
from tidemart.sources.tables import read_table


def remainder_of_id(divisor: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo a number."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def rank_file() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by fingerprints of three-word shingles."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of all with the same text stays."""
    return exact.exact_duplicates(read_table(spark, folder, "documents"))


def mix_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of half as many words again, with sources weighing 3, 1, 2."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most_copies=2)
    return mixed.withColumn("taken", F.col("size") * F.col("copies"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    encoded = tokens.encode_documents(read_table(spark, folder, "documents"), rank_file())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = remainder_of_id(3) == 1
    found = language.language(docs, training=~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document, and whether it is kept without the common lines of its source."""
    return quality_rules.quality_rules(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds what looks like a secret."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))

    def of_kind(kind: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")

    return found.select("doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
                        F.sha2(secrets.join_spans(F.col("base")), 256).alias("base_sha256"),
                        secrets.join_spans(F.col("spans")).alias("spans"), F.size("live").cast("long").alias("n_live"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a model learned from six sevenths of them."""
    scored = scoring.score_documents(read_table(spark, folder, "documents"), training=remainder_of_id(7) != 2)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "bits_per_byte")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones, with their source and language as site and path."""
    return quality_model.classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of a twentieth of the documents that look most like the benchmark's texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, by the four-word shingles that they share."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))
