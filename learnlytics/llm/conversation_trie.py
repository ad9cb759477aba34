"""The trie of conversation beginnings: which openings are shared, and what sharing them saves.

A turn's id has a fixed width: digest of role and text, then the text's length, big-endian. A
conversation is the string of its turns' ids. Spark collapses equal conversations and sorts the
strings into ranges of equal size, however many conversations start alike; each range becomes
one adaptive radix tree. Only depths at which a turn ends give trie nodes.

A trie node can span ranges only if it lies on the first or the last string of a range. These
few nodes are added up afterwards. What two neighbouring ranges both counted is known from the
strings on either side of their border, and is taken off again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm import radix_tree
from learnlytics.operators.relational import lookup_join
from learnlytics.session import new_run_path

DIGEST, LENGTH = 16, 4
WIDTH = DIGEST + LENGTH
#: Turns whose tree one task holds: about 150 MB.
TASK_TURNS = 250_000

_SCHEMA = pa.schema([
    ("node_id", pa.binary()), ("parent_id", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_chars", pa.int64()), ("shared", pa.bool_()),
    ("first_key", pa.binary()), ("last_key", pa.binary())])
_DDL = ("node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_chars long, shared boolean, first_key binary, last_key binary")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_chars")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and the ids of its turns, ordered by ``turn``, nulls first.

    Equal turn numbers are ordered by turn id. Null roles and texts count as empty. Rows without a
    conv_id belong to no conversation and are left out. Texts are hashed where they lie.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_id = F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)),
                       F.lpad(F.hex(F.length(text)), 2 * LENGTH, "0"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").cast("long").alias("turn"), F.unhex(turn_id).alias("id")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["id"].alias("turns"))


def sequence_key(turns: Column) -> Column:
    """All turn ids in one binary string."""
    return F.unhex(F.array_join(F.transform(turns, F.hex), ""))


def node_id(key: Column) -> Column:
    """Id of the trie node at which the conversations with this key end."""
    return F.unhex(F.substring(F.sha2(key, 256), 1, 2 * DIGEST))


def _length(path: bytes, end: int) -> int:
    """The length field that ends at byte ``end``."""
    return int.from_bytes(path[end - LENGTH:end], "big")


def _range_nodes(keys: Iterator[tuple[bytes, int, int]]) -> Iterator[dict]:
    """Trie nodes of one range of (key, conversations, least conv_id), counted within the range."""
    root, least, most = radix_tree.Node(b""), None, b""
    for key, count, conv in keys:
        radix_tree.insert(root, key, count, conv)
        least, most = key if least is None else min(least, key), max(most, key)
    if least is None:
        return
    nodes = list(radix_tree.walk(root))
    # Members, their least conv_id, top trie nodes, leaves and savings below each tree node.
    below = [[node.count, node.least, 0, 0, 0] for node, *_ in nodes]
    levels: list[list[tuple]] = [[] for _ in nodes]
    for at in reversed(range(len(nodes))):
        node, parent, start, *_ = nodes[at]
        count, conv, tops, leaves, saved = below[at]
        end = start + len(node.path)
        # Keys part within digests only, so the length of a turn that ends here is in this path.
        for depth in range(end // WIDTH, start // WIDTH if at else -1, -1):
            leaves += tops == 0
            saved += (count - 1) * _length(node.path, depth * WIDTH - start) if depth else 0
            levels[at].append((depth, tops, leaves, saved))
            tops = 1
        if parent >= 0:
            up = below[parent]
            up[0] += count
            up[1] = conv if up[1] is None else min(up[1], conv)
            up[2:] = up[2] + tops, up[3] + leaves, up[4] + saved
        below[at][:2] = count, conv
    above: list[tuple] = []
    for at, (node, parent, start, first, last) in enumerate(nodes):
        digest, name, conv, shared = above[parent] if at else (sha256(), None, None, False)
        digest, done = digest.copy(), start
        for depth, children, leaves, saved in reversed(levels[at]):
            digest.update(node.path[done - start:depth * WIDTH - start])
            done = depth * WIDTH
            own = digest.digest()[:DIGEST]
            yield {"node_id": own, "parent_id": name if shared else None, "depth": depth,
                   "conv_id": below[at][1], "parent_conv_id": None if shared else conv,
                   "n_convs": below[at][0], "n_children": children, "n_leaves": leaves,
                   "saved_chars": saved, "shared": first or last,
                   "first_key": None if depth else least, "last_key": None if depth else most}
            name, conv, shared = own, below[at][1], first or last
        digest.update(node.path[done - start:])
        above.append((digest, name, conv, shared))


def _border_nodes(before: bytes, after: bytes) -> Iterator[dict]:
    """What the ranges on both sides of a border counted twice, for each trie node they share."""
    depth = next((d for d in range(min(len(before), len(after)) // WIDTH, 0, -1)
                  if before[:d * WIDTH] == after[:d * WIDTH]), 0)
    digest, saved = sha256(), sum(_length(before, d * WIDTH) for d in range(1, depth + 1))
    for d in range(depth + 1):
        digest.update(before[max(0, d - 1) * WIDTH:d * WIDTH])
        saved -= _length(before, (d - 1) * WIDTH) if d > 1 else 0
        yield {"node_id": digest.digest()[:DIGEST], "n_children": -(d < depth),
               "n_leaves": -(len(before) == depth * WIDTH), "saved_chars": saved, "n_convs": 0}


def _batches(rows: Iterator[dict], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    part = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_pylist(part, _SCHEMA)
            part = []
    yield pa.RecordBatch.from_pylist(part, _SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def conversation_trie(sequences: DataFrame, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turn_sequences`` form.

    node_id; conv_id (the least member) and depth, which name the node; parent_conv_id (null for
    the root); n_convs (members); n_children; n_leaves (childless nodes in the subtree, itself
    included); saved_chars (over the subtree, each node's members but one times the length of its
    last text). An empty turn list is a member of the root only; a table without rows has no nodes.
    """
    spark = sequences.sparkSession
    run = new_run_path(spark, "conversation-trie")
    (sequences.groupBy(sequence_key(F.col("turns")).alias("key")).agg(
        F.count("*").alias("n"), F.min("conv_id").alias("conv_id")).write.parquet(run + "/keys"))
    keys = spark.read.parquet(run + "/keys")
    turns = keys.agg(F.sum(F.length("key")) / WIDTH).first()[0] or 0
    tasks = max(int(turns // task_turns) + 1, spark.sparkContext.defaultParallelism)
    (keys.repartitionByRange(tasks, "key").select("key", "n", "conv_id")
     .mapInArrow(lambda batches: _batches(_range_nodes(_rows(batches))), _DDL).write.parquet(run + "/nodes"))
    nodes = spark.read.parquet(run + "/nodes")

    # One row per range, however large the table.
    borders = nodes.where("depth = 0").select(
        F.expr("lag(last_key) OVER (ORDER BY first_key)").alias("before"), F.col("first_key").alias("after"))
    twice = borders.where("before IS NOT NULL").mapInArrow(
        lambda batches: _batches(row for pair in _rows(batches) for row in _border_nodes(*pair)), _DDL)
    (nodes.where("shared").unionByName(twice).groupBy("node_id").agg(
        F.max("parent_id").alias("parent_id"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _SUMS]).write.parquet(run + "/shared"))
    shared = spark.read.parquet(run + "/shared")
    columns = ["node_id", "parent_id", "depth", "conv_id", *_SUMS]
    whole = nodes.where("NOT shared").select(*columns, "parent_conv_id").unionByName(
        shared.select(*columns, F.lit(None).cast("long").alias("parent_conv_id")))
    parents = shared.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("_parent"))
    return lookup_join(whole, parents, "parent_id", how="left").select(
        "node_id", "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), *_SUMS)
