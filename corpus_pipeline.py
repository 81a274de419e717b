"""From raw documents to token ids: languages, exact and near copies, the mix of sources, tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame.  run() stores what a stage returns as
Parquet below the shared checkpoint folder and gives it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemart.llm import exact, language, mixing, simhash, tokens
from tidemart.llm.queries import rank_file
from tidemart.session import scratch_dir
from tidemart.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language: null texts and those without a letter."""
    return language.keep_known_languages(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints are linked."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or leaves out documents so that each source has its share of the words."""
    return mixing.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as token ids: doc_id, token_ids and the bytes that they decode to."""
    return tokens.encode_documents(docs, rank_file())


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources", mixed_sources),
    ("BPE tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
