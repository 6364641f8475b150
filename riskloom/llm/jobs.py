"""End-to-end jobs over a table folder: ``job(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import (
    bpe, centroids, decontaminate, language, neardup, packing, pages, passages, sharding, substrings, vectors,
)
from riskloom.sources.tables import load

RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip_digests(load(spark, root, "documents"), ranks_path())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(load(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, equal texts together."""
    return sharding.shard_documents(load(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on sets of four-word shingles."""
    return neardup.near_duplicates(load(spark, root, "documents"), words=4)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95."""
    return vectors.near_vectors(load(spark, root, "embeddings"))


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the bytes of 100-byte strings that also start earlier."""
    return substrings.removal_digests(load(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(load(spark, root, "pages"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, paraphrases included."""
    return decontaminate.find_leaks(load(spark, root, "documents"), load(spark, root, "benchmark"))


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Fuzzy passages that documents share."""
    return passages.shared_passages(load(spark, root, "documents"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in 16 clusters, with the spread of each."""
    return centroids.cluster_vectors(load(spark, root, "embeddings"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE)
    return packing.piece_digests(packing.pack_documents(load(spark, root, "documents"), tokenizer))
