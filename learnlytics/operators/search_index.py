"""An inverted index of subtitle words: for each word, the files and lines in which it is said.

Postings are stored by a hash of the word and sorted by word, so a lookup opens one folder and, in
its files, only the blocks that can hold the word. A word said in very many files is spread over
several files of its folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.text import normalize_token

FOLDERS = 64


def postings(words: DataFrame) -> DataFrame:
    """Per word, course and file: occurrences and the ascending ``line_nos`` that hold the word.

    Occurrences are summed per line first, so a common word of a long file is not gathered whole.
    """
    per_line = words.groupBy("word", "course_id", "track_id", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "course_id", "track_id").agg(
        F.sum("n").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def _folder(word: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(folders)).cast("int")


def write_index(index: DataFrame, path: str, folders: int = FOLDERS) -> None:
    """Store ``postings`` for lookup by word."""
    placed = index.withColumn("folder", _folder(F.col("word"), folders))
    (placed.repartitionByRange("folder", "word", "track_id").sortWithinPartitions("folder", "word", "track_id")
     .write.partitionBy("folder").parquet(path))


def look_up(spark: SparkSession, path: str, word: str, folders: int = FOLDERS) -> DataFrame:
    """Postings of one word, written in any case; reads its folder only."""
    key = spark.range(1).select(normalize_token(F.lit(word)).alias("word")).select(
        "word", _folder(F.col("word"), folders)).first()
    return spark.read.parquet(path).where((F.col("folder") == key[1]) & (F.col("word") == key[0])).drop("folder")
