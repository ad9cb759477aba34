"""Nearest neighbours by inner product, with vantage-point trees per shard.

Rows are ranked by the inner product itself. Only pruning needs distances: a tree's vectors,
divided by the longest one's length, get one more component that makes all of them unit
vectors. The order of their distances from a query is then the order of inner products, and
distances obey the triangle inequality. Vectors of less than half the longest one's length go
to a tree of their own, so that one very long vector does not make all others look alike.
``relax`` tightens the pruning: 1 is exact, larger values visit fewer branches and may miss
neighbours.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.session import new_run_path

LEAF = 256
#: More than rounding can change a squared distance of unit vectors.
SLACK = 1e-11


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator):
    """Nested (vantage row, radius, inside, outside) with arrays of ``rows``, one per point, as leaves."""
    if len(rows) <= LEAF:
        return rows
    vantage = rng.integers(len(rows))
    away = np.linalg.norm(points - points[vantage], axis=1)
    radius = float(np.median(away))
    inside = away <= radius
    if inside.all():  # all equally far: nothing to split by
        return rows
    return (rows[vantage], radius, build_tree(points[inside], rows[inside], rng),
            build_tree(points[~inside], rows[~inside], rng))


def lengths(x: np.ndarray) -> np.ndarray:
    """Euclidean lengths of rows that are not zero; squares of large or small numbers do no harm."""
    most = np.abs(x).max(1)
    return most * np.linalg.norm(x / most[:, None], axis=1)


def lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors: ``x`` by ``longest``, and the component that is missing to length 1."""
    x = x / longest
    return np.hstack([x, np.sqrt(np.maximum(1 - (x * x).sum(1), 0))[:, None]])


def build_trees(x: np.ndarray) -> list[tuple]:
    """(longest length, tree) by falling length; within a tree lengths differ by half at most."""
    size, rng, trees = lengths(x), np.random.default_rng(len(x)), []
    left = np.arange(len(x))
    while len(left):
        longest = float(size[left].max())
        near = size[left] >= longest / 2
        rows, left = left[near], left[~near]
        trees.append((longest, build_tree(lift(x[rows], longest), rows, rng)))
    return trees


def rounded(score: np.ndarray) -> np.ndarray:
    """To 41 binary digits, so that equal vectors tie wherever they stand in a product."""
    high = score * 4097.0
    return np.where(np.isfinite(high), high - (high - score), score)


class TreeSearch:
    """The ``k`` rows of one shard with the highest inner products for a block of queries."""

    def __init__(self, x: np.ndarray, ids: np.ndarray, trees: list[tuple], k: int, relax: float):
        self.x, self.ids, self.trees, self.k, self.relax = x, ids, trees, k, relax

    def search(self, queries: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Rows (-1: none) per query; rows with the query's own id are left out."""
        self.own, self.size = own, lengths(queries)
        self.queries = queries / self.size[:, None]
        self.score = np.full((len(queries), self.k), -np.inf)
        self.rows = np.full((len(queries), self.k), -1)
        for self.longest, tree in self.trees:
            self._visit(tree, np.nonzero(self._reach(np.arange(len(queries))) >= 0)[0])
        return self.rows

    def _reach(self, active: np.ndarray) -> np.ndarray:
        """Squared distance within which a point can be among the best; below 0 if none can."""
        return 2 - 2 * (self.score[active, -1] / self.longest) + SLACK

    def _visit(self, node, active: np.ndarray) -> None:
        if not len(active):
            return
        q = self.queries[active]
        if isinstance(node, np.ndarray):
            new = rounded(q @ self.x[node].T)
            new[self.own[active][:, None] == self.ids[node]] = -np.inf
            score = np.hstack([self.score[active], new])
            rows = np.hstack([self.rows[active], np.broadcast_to(node, new.shape)])
            ids = np.where(rows < 0, np.iinfo(np.int64).max, self.ids[rows])
            best = np.lexsort((ids, -score), axis=1)[:, :self.k]
            self.score[active] = np.take_along_axis(score, best, 1)
            self.rows[active] = np.where(np.isinf(self.score[active]), -1, np.take_along_axis(rows, best, 1))
            return
        vantage, radius, inside, outside = node
        point = lift(self.x[vantage][None], self.longest)[0]
        gap = np.sqrt(((q - point[:-1]) ** 2).sum(1) + point[-1] ** 2) - radius
        near = gap <= 0
        self._visit(inside, active[near])
        self._visit(outside, active[~near])
        # No point beyond the border is nearer than the gap.
        reach = np.abs(gap) * self.relax <= np.sqrt(np.maximum(self._reach(active), 0))
        self._visit(outside, active[near & reach])
        self._visit(inside, active[~near & reach])


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors that are finite and not zero."""
    v = F.col("embedding").cast("array<double>")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.25,
            shard_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest of ``vectors`` per row of ``queries``.

    Both tables have vec_id and embedding, all of one length. Score is the inner product, ties
    go to the smaller vec_id, and a query does not find rows with its own id. Vectors that are
    null, zero or not finite take no part. Every shard's trees are built once; blocks of queries
    visit all shards, and each pair of a block and a shard is a task of bounded size.
    """
    spark = vectors.sparkSession
    run = new_run_path(spark, "vantage-trees")
    usable(vectors).write.parquet(run + "/vectors")
    table = spark.read.parquet(run + "/vectors")
    shards = max(1, -(-table.count() // shard_rows))
    asked = usable(queries).distinct()
    blocks = max(1, -(-asked.count() // query_rows))

    def plant(df: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(df["embedding"].to_numpy()).astype(np.float64)
        return pd.DataFrame({"shard": [int(df["shard"].iloc[0])],
                             "tree": [pickle.dumps((x, df["vec_id"].to_numpy(), build_trees(x)))]})

    # Shards by row number within input parts: repeated ids cannot fill one of them.
    order = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).cast("int")
    (table.withColumn("shard", order).groupBy("shard").applyInPandas(plant, "shard int, tree binary")
     .write.parquet(run + "/trees"))

    def search(key, trees: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        for data in trees["tree"] if len(asked) else []:
            x, ids, planted = pickle.loads(data)
            q = np.stack(asked["embedding"].to_numpy()).astype(np.float64)
            own = asked["query_id"].to_numpy()
            rows = TreeSearch(x, ids, planted, k, relax).search(q, own)
            at, place = np.nonzero(rows >= 0)
            found = rows[at, place]
            out.append(pd.DataFrame({"query_id": own[at], "vec_id": ids[found],
                                     "score": np.einsum("ij,ij->i", q[at], x[found])}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    sent = asked.select(F.col("vec_id").alias("query_id"), "embedding",
                        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    trees = spark.read.parquet(run + "/trees").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = trees.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def neighbour_report(vectors: DataFrame) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
