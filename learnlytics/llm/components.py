"""Connected components of a link table, by joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.session import new_run_path


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One contraction step over (a, b) links with a > b.

    Every node's larger (or smaller) neighbours are linked to the least node it knows.
    """
    if larger:
        near = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least"))
    moved = near.join(least, "a").where(F.col("b") > F.col("a") if larger else F.col("b") != F.col("least"))
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionAll(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it is linked with, for all linked nodes.

    ``links`` has two columns of one orderable type; the order within a link, repeated
    links and links to oneself do not matter. Links with a null are ignored. A node with
    very many links is a join key on one side only, so its rows can be split. Each round is
    written to the shared folder, so no round depends on the executors of an earlier one.
    """
    spark = links.sparkSession
    run = new_run_path(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    state = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    before = None
    round_no = 0
    while True:
        path = f"{run}/{round_no}"
        state.write.parquet(path)
        state = spark.read.parquet(path)
        # The links of two rounds are the same when count and content hash are.
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                state.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before, round_no = now, round_no + 1
        state = _stars(_stars(state, larger=True), larger=False)
