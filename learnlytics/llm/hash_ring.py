"""Consistent hashing with virtual nodes and bounded loads, in built-in functions.

Shards own nodes on a ring; a row belongs to the next node clockwise of its hash. The
shards' capacities add up to the number of rows, so their counts differ by one at most.
Rows that find a shard full go on clockwise.

Only one count per node reaches the driver: ``shards * nodes`` numbers, whatever the size
of the table. They fix which stretch of each node's rows goes to which shard and slot, and
every row then looks up its own stretch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.session import new_run_path

#: Places on the ring; rows and nodes are hashed to one of them.
PLACES = 1 << 16


def ring_nodes(shards: int, nodes: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node in ring order, at most one node to a place.

    A shard's nodes do not depend on the other shards, save where two meet in one place.
    """
    if not 0 < shards * nodes <= PLACES // 4:
        raise ValueError(f"shards * nodes must lie between 1 and {PLACES // 4}")
    taken: dict[int, int] = {}
    for shard in range(shards):
        for k in range(nodes):
            digest = hashlib.sha256(f"{shard}:{k}".encode()).digest()
            place = int.from_bytes(digest[:8], "big") % PLACES
            while place in taken:
                place = (place + 1) % PLACES
            taken[place] = shard
    return sorted(taken.items())


def place_counts(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple]:
    """Stretches (node, first rank, end rank, shard, first slot) that cover all counts.

    Each node first fills its own shard; what overflows then visits the following nodes
    until shards with room have taken all of it.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    stretches = []

    def fill(node: int, shard: int, first: int, end: int) -> int:
        take = min(end - first, room[shard] - used[shard])
        if take:
            stretches.append((node, first, first + take, shard, used[shard]))
            used[shard] += take
        return first + take

    left = {node: fill(node, owners[node], 0, n) for node, n in sorted(counts.items())}
    for node, first in left.items():
        at = node
        while first < counts[node]:
            at = (at + 1) % len(owners)
            first = fill(node, owners[at], first, counts[node])
    return stretches


def assign_shards(docs: DataFrame, shards: int = 24, nodes: int = 64) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus 8; a null text counts as empty, and a null
    doc_id is hashed like a value. Rows are ranked by input partition within their node, so
    neither repeated rows nor a hot key gather in one task. The slots of a shard run from 0
    without gaps. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ring = ring_nodes(shards, nodes)
    cells = [(place, i) for i, (place, _) in enumerate(ring)]
    last = [(-1, len(ring) - 1)] + cells
    arcs = spark.createDataFrame(
        [(low + 1, high, i) for (low, _), (high, i) in zip(last, cells)]
        + ([(cells[-1][0] + 1, PLACES - 1, 0)] if cells[-1][0] < PLACES - 1 else []),
        "low int, high int, node int")
    places = arcs.select("node", F.explode(F.sequence("low", "high")).alias("place"))

    text = F.coalesce("text", F.lit("")).cast("binary")
    path = new_run_path(spark, "hash-ring") + "/rows"
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                 (F.octet_length(text) + 8).cast("long").alias("size"),
                 F.crc32(text).alias("text_crc32"))
     .withColumn("place", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(PLACES)).cast("int"))
     .withColumn("part", F.spark_partition_id())
     .join(F.broadcast(places), "place")  # PLACES rows at any size of the input
     .write.parquet(path))
    rows = spark.read.parquet(path)

    by_part = rows.groupBy("node", "part").agg(F.count("*").alias("n"))
    counts = {r.node: r.n for r in by_part.groupBy("node").agg(F.sum("n").alias("n")).collect()}
    stretches = spark.createDataFrame(
        place_counts(counts, [s for _, s in ring], shards),
        "node int, first long, end long, shard int, first_slot long")
    before = by_part.select("node", "part", (F.sum("n").over(
        Window.partitionBy("node").orderBy("part")) - F.col("n")).alias("before"))
    in_part = Window.partitionBy("node", "part").orderBy("place", "doc_id", "text_crc32", "size")
    return (rows.withColumn("rank", F.row_number().over(in_part) - 1)
            .join(before, ["node", "part"])
            .withColumn("rank", F.col("rank") + F.col("before"))
            # At most shards * (nodes + shards) stretches.
            .join(F.broadcast(stretches), "node")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))


def shard_report(docs: DataFrame) -> DataFrame:
    """Shards of all documents under the law of equal row counts."""
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
