"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A signature holds ``CHUNKS * CHUNK`` b-bit MinHash values of the document's word shingles.
If two signatures differ in at most ``2 * CHUNKS - 1`` values, one of the chunks holds at
most one difference (pigeonhole), so they share a key once every single value of every
chunk has been left out in turn. Keys gather documents into candidate groups; inside a
group the full shingle sets decide.

Documents with equal sets are one class from the start. Classes of a candidate group are
compared class by class until nothing but one component is left to compare, so a large
group of copies costs its size times the number of members that are not yet linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.chunk_encoder import Remembered
from learnlytics.llm.components import connected_components
from learnlytics.llm.row_filter import may_match, with_match
from learnlytics.session import new_run_path

CHUNKS, CHUNK = 10, 6
VALUE_BITS = 16
#: Shingles that one comparing task holds; larger candidate groups are split into blocks.
TASK_SHINGLES = 20_000_000

_RNG = np.random.default_rng(20)
_FACTORS = _RNG.integers(0, 2**63, CHUNKS * CHUNK, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RNG.integers(0, 2**63, CHUNKS * CHUNK, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingler:
    """Sets of hashed word shingles; A-Z is lower-cased and words end at ASCII white space."""

    def __init__(self, size: int):
        from xxhash import xxh3_64_intdigest

        self._size, self._hash = size, Remembered(xxh3_64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct 64-bit hashes; a text with fewer words is one shingle."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        h = np.fromiter(map(self._hash.__getitem__, words), np.uint64, len(words))
        if not len(h):
            return h
        n = max(1, len(h) - self._size + 1)
        out = np.full(n, min(len(h), self._size), np.uint64)
        for k in range(min(self._size, len(h))):
            out = (out ^ h[k:k + n]) * _MIX
            out ^= out >> np.uint64(29)
        return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """b-bit MinHash values, one per hash function."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for low in range(0, len(shingles), 8192):
        part = shingles[low:low + 8192]
        least = np.minimum(least, (part[None, :] * _FACTORS[:, None] + _TERMS[:, None]).min(1))
    return (least * _MIX) >> np.uint64(64 - VALUE_BITS)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row of signatures, a 64-bit key for every value left out of every chunk."""
    rest = [[k for k in range(CHUNK) if k != skip] for skip in range(CHUNK)]
    parts = signatures.reshape(-1, CHUNKS, CHUNK)[:, :, rest]
    key = np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK) * _MIX
    for k in range(CHUNK - 1):
        key = (key ^ parts[..., k]) * _MIX
        key ^= key >> np.uint64(31)
    return key.reshape(len(signatures), -1).view(np.int64)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first member of its component, linking at ``percent`` similarity.

    Sets are taken in turn, the one with the most common shingles first, and compared with
    all sets at once; those already in the largest component need not be taken.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    starts = np.append(0, np.cumsum(sizes))
    shared = np.add.reduceat((seen[ids] > 1).astype(np.int64), starts[:-1])
    common = np.add.reduceat(seen[ids].astype(np.float64), starts[:-1]) / sizes
    root = np.arange(len(sets))
    mark = np.zeros(len(seen), np.int64)
    for i in np.argsort(-common, kind="stable"):
        # Shingles that no other set has bound the similarity with any other set.
        if 100 * shared[i] < percent * sizes[i] or (root == root[i]).sum() * 2 > len(sets) > 2:
            continue
        own = ids[starts[i]:starts[i + 1]]
        mark[own] = 1
        both = np.add.reduceat(mark[ids], starts[:-1])
        mark[own] = 0
        near = 100 * both >= percent * (sizes + sizes[i] - both)
        joined = np.isin(root, root[near])
        root[joined] = root[joined].min()
    return root


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, set_hash (null for an empty set) and keys of every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(size)
        for whole in batches:
            for low in range(0, len(whole), 2000):
                df = whole.iloc[low:low + 2000]
                sets = [shingles(t) for t in df["text"]]
                keys = chunk_keys(np.stack([signature(s) for s in sets]))
                yield pd.DataFrame({
                    "doc_id": df["doc_id"], "n_shingles": [len(s) for s in sets],
                    "set_hash": [set_hash(s) for s in sets],
                    "keys": [k if len(s) else None for k, s in zip(keys, sets)]})

    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        run, "doc_id string, n_shingles long, set_hash string, keys array<long>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def set_hash(shingles: np.ndarray) -> str | None:
    from xxhash import xxh3_128_hexdigest

    return xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None


def _compare(size: int, percent: int):
    """Links between the classes of one task's groups, read in order of group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(size)
        group, ids, hashes, sets = None, [], set(), []

        def links() -> pd.DataFrame:
            root = link_sets(sets, percent) if len(sets) > 1 else np.arange(len(sets))
            return pd.DataFrame([(ids[i], ids[r]) for i, r in enumerate(root) if i != r],
                                columns=["a", "b"], dtype="int64")

        for df in batches:
            for key, doc_id, wanted, text in zip(df["task"], df["doc_id"], df["set_hash"], df["text"]):
                if key != group:
                    if len(sets) > 1:
                        yield links()
                    group, ids, hashes, sets = key, [], set(), []
                found = shingles(text)
                # A repeated doc_id may bring in another row's text.
                if wanted not in hashes and set_hash(found) == wanted:
                    ids.append(doc_id)
                    hashes.add(wanted)
                    sets.append(found)
        if len(sets) > 1:
            yield links()

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked when their sets' Jaccard similarity is ``percent`` or more;
    ``component_id`` is the least doc_id that links lead to. A document without words is
    linked with nothing. Rows without a doc_id have no component and are kept. Rows that
    repeat a doc_id share its components. At a similarity of 0.8 a pair is missed as a candidate
    about once in 10,000 times, at 0.85 once in three million.
    """
    spark = docs.sparkSession
    run = new_run_path(spark, "near-duplicates")
    shingle_sets(docs, shingle_words).write.parquet(run + "/sets")
    sets = spark.read.parquet(run + "/sets")

    # A class is named by its least doc_id; equal ids with other sets make classes meet.
    (sets.where("set_hash IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_hash").agg(
        F.min("doc_id").alias("class"), F.max("n_shingles").alias("n"),
        F.min_by("keys", "doc_id").alias("keys")).write.parquet(run + "/classes"))
    classes = spark.read.parquet(run + "/classes")

    keyed = classes.select("class", F.explode("keys").alias("key"))
    heads = keyed.groupBy("key").agg(F.min("class").alias("head"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(
        keyed.join(heads, "key").where("class != head").select("class", "head").distinct())

    members = groups.withColumnRenamed("node", "class").join(
        classes.select("class", "set_hash", "n"), "class")
    sizes = members.groupBy("component").agg(F.sum("n").alias("total"))
    blocks = F.ceil(F.col("total") * 2 / task_shingles).cast("int")
    block = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    # Groups within the limit are one task; otherwise any two blocks meet in one.
    (members.join(sizes.withColumn("blocks", F.when(
        F.col("total") <= task_shingles, 1).otherwise(blocks)), "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(F.col("class").alias("doc_id"), "set_hash",
                F.concat_ws(":", "component", F.least("block", "other"),
                            F.greatest("block", "other")).alias("task")).write.parquet(run + "/tasks"))
    tasks, key = spark.read.parquet(run + "/tasks"), F.xxhash64("doc_id")
    # Only texts that have a candidate are shuffled.
    texts = may_match(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), key,
                      tasks.select("doc_id").distinct(), key)
    links = (tasks.join(texts, "doc_id").repartition("task").sortWithinPartitions("task")
             .mapInPandas(_compare(shingle_words, percent), "a long, b long"))
    same_id = sets.where("set_hash IS NOT NULL").join(
        classes.select("set_hash", "class"), "set_hash").where("doc_id != class").select("doc_id", "class")
    found = connected_components(links.unionAll(same_id.distinct()))
    return (sets.select("doc_id", "n_shingles").join(
        found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def keep_one(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one document of each component: the one with the least doc_id.

    Of rows that repeat this doc_id, one stays; rows without a doc_id all stay.
    """
    path = new_run_path(docs.sparkSession, "near-duplicates") + "/decisions"
    # Ids that go, or that several rows have; all other rows stay where they are.
    near_duplicates(docs, **settings).where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.bool_and("kept").alias("_stays"), F.count("*").alias("_rows")).where(
        "NOT _stays OR _rows > 1").drop("_rows").withColumnRenamed("doc_id", "_id").write.parquet(path)
    unsure = docs.sparkSession.read.parquet(path)
    key = F.xxhash64(F.col("doc_id").cast("long"))
    rows = with_match(docs, F.when(F.col("doc_id").isNotNull(), key), unsure, F.xxhash64("_id"), "_match")
    some = rows.where("_match").drop("_match")
    gone = unsure.where("NOT _stays")
    return rows.where("NOT _match").drop("_match").unionByName(
        some.join(gone, some["doc_id"] == gone["_id"], "left_anti").dropDuplicates(["doc_id"]))
