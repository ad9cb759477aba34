"""Exact deduplication of a growing document folder, with its memory in Spark's state store.

Two streams follow the folder. The first reads every text once and logs its fingerprint: the
digest, the document's id and the locator (file and row) of its content. The second keeps one
state entry for each digest without expiry, on disk in RocksDB: how many rows had it, and id and
locator of the row that stays. Both continue where they stopped, so new files cost only their own
rows and late copies still meet the first ones.

A digest only proposes copies. ``decisions`` fetches the texts of all proposed copies through
their locators and compares them byte for byte; should different texts share a digest, they are
told apart by the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.row_filter import may_match
from learnlytics.session import new_run_path
from learnlytics.sources.streams import only_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Else every store sets aside megabytes for its logs, however small it is.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: A digest with more than this share of all rows is looked up without a shuffle.
HOT_SHARE = 1000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalized(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _located(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(*columns, F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.row_index").alias("row"))


def follow(spark: SparkSession, source: str, memory: str,
           digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None) -> None:
    """Take in the files of Parquet table ``source`` (a file or a folder) that ``memory`` has not seen, and stop.

    ``memory`` is a folder on shared storage that holds fingerprints, state and progress. A run
    that was cut off is completed by the next one; no row is counted twice.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    prints = _located(reader.parquet(only_path(source)), F.col("doc_id").cast("long").alias("doc_id"),
                      digest(normalized(F.col("text"))).alias("digest"))
    (prints.writeStream.format("parquet").option("path", f"{memory}/fingerprints")
     .option("checkpointLocation", f"{memory}/fingerprints-progress")
     .trigger(availableNow=True).start().awaitTermination())
    kept = spark.readStream.schema(prints.schema).parquet(f"{memory}/fingerprints").groupBy("digest").agg(
        F.count("*").alias("rows"), F.max(F.struct("doc_id", "path", "row")).alias("keep"))
    with _settings(spark, STATE_STORE):
        (kept.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", f"{memory}/state")
         .trigger(availableNow=True).start().awaitTermination())


def digest_groups(spark: SparkSession, memory: str) -> DataFrame:
    """What the state knows: digest, group_size and ``keep`` (doc_id, path, row) of each digest."""
    return spark.read.format("statestore").load(f"{memory}/state").select(
        "key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("keep"))


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Each row with its digest's group; digests with very many rows stay where they are."""
    hot = (F.col("group_size") * HOT_SHARE > rows.count())  # fewer than HOT_SHARE digests
    few = F.broadcast(groups.where(hot))
    return rows.join(few, "digest").unionByName(
        rows.join(few, "digest", "left_anti").join(groups.where(~hot), "digest"))


def decisions(spark: SparkSession, source: str, memory: str) -> DataFrame:
    """One row per document taken in: doc_id, keep_id, group_size, kept, digest, path and row.

    Of equal texts (A-Z lower-cased, null as empty) the row with the largest doc_id stays; rows
    that repeat this id are told apart by their locators, so exactly one stays. Null ids are
    least. An empty folder gives no rows. Other columns of the documents are not read.
    """
    run = new_run_path(spark, "exact-copies")
    digest_groups(spark, memory).write.parquet(run + "/groups")
    prints = spark.read.parquet(f"{memory}/fingerprints")
    _with_groups(prints, spark.read.parquet(run + "/groups")).write.parquet(run + "/rows")
    rows = spark.read.parquet(run + "/rows")

    copies = rows.where("group_size > 1").select("path", "row", "digest")
    place = F.xxhash64("path", "row")
    texts = may_match(_located(spark.read.parquet(source), F.col("text")), place, copies, place)
    found = texts.join(copies, ["path", "row"]).select(
        "path", "row", "digest", normalized(F.col("text")).alias("text"))
    # Copies within a task become one text before the shuffle, however many there are.
    clashes = found.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("most")).where(
        "least != most").select("digest")
    clashes.write.parquet(run + "/clashes")
    clashes = spark.read.parquet(run + "/clashes")
    if not clashes.isEmpty():
        members = found.join(clashes, "digest").join(rows.select("path", "row", "doc_id"), ["path", "row"])
        groups = members.groupBy("digest", "text").agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "path", "row")).alias("keep"))
        rows = rows.join(clashes, "digest", "left_anti").unionByName(
            members.join(groups, ["digest", "text"]).drop("text"))
    return rows.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.struct("path", "row") == F.struct("keep.path", "keep.row")).alias("kept"), "digest", "path", "row")


def copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Decisions on all documents of a folder, from an empty memory, with the texts' SHA-256."""
    memory = new_run_path(spark, "document-memory")
    follow(spark, source, memory)
    return decisions(spark, source, memory).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
