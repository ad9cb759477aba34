"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the stage before it kept; its
result is written as a table in the shared work folder and read back for the next stage.
All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm import contextual_pii, line_rules, mixture_packing, near_duplicates, rule_ensemble
from learnlytics.llm.queries import tokenizer_file
from learnlytics.session import new_run_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly failing lines."""
    return line_rules.clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rule ensemble scores as poor."""
    return rule_ensemble.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return near_duplicates.keep_one(docs)


def personal_data_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers by their kind."""
    return contextual_pii.mask_pii(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 2048, mixed by source."""
    return mixture_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [("quality rules", quality_rules), ("quality classifier", quality_classifier),
          ("near-duplicate removal", near_duplicate_removal),
          ("personal-data masking", personal_data_masking), ("sequence packing", sequence_packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    path = new_run_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
