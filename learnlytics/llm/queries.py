"""Jobs over a folder of Parquet tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm import (block_labeller, contextual_pii, hash_ring, line_rules, mixture_packing,
                             near_duplicates, piece_tokenizer, rule_ensemble, stream_dedup, url_models,
                             vantage_trees)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the line-first cleaning verdict of every document."""
    return line_rules.quality_report(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain-rule or language-model verdict of every page's URL."""
    return url_models.judge_urls(_table(spark, data_dir, "pages"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document on the consistent-hash ring."""
    return hash_ring.shard_report(_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    return vantage_trees.neighbour_report(_table(spark, data_dir, "embeddings"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by the sparse rule ensemble."""
    return rule_ensemble.score_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return block_labeller.extract_text(_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return contextual_pii.pii_report(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens, mixed by source."""
    return mixture_packing.pack_documents(_table(spark, data_dir, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return piece_tokenizer.encode_documents(_table(spark, data_dir, "documents"),
                                            tokenizer_file("piece_bpe_32k.model"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies of every document, and which of them stays."""
    return stream_dedup.copy_report(spark, f"{data_dir.rstrip('/')}/documents.parquet")


DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
      FROM documents)
WINDOW same AS (PARTITION BY text)
"""
