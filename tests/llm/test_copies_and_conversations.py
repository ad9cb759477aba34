"""Growing exact deduplication, conversation tries and turn repair on small made-up rows."""

from __future__ import annotations

import glob
import heapq
import os
import random
import tempfile
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import conversation_trie, queries, radix_tree, row_filter, stream_dedup, turn_repair
from tests.oracle import assert_same_rows

DOCS = "doc_id long, text string, path string, digest string"
TURNS = "conv_id long, turn long, role string, text string, depth string"


def write(spark, folder, rows, mode="append"):
    """Documents with two columns that the operator uses as names of its own."""
    spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS).coalesce(1).write.mode(mode).parquet(folder)


def decided(spark, source, memory):
    rows = stream_dedup.decisions(spark, source, memory).select("doc_id", "keep_id", "group_size", "kept").collect()
    return sorted(map(tuple, rows), key=str)


def test_small_state_stores_take_little_disk(spark, scratch_dir):
    """A store for few digests must not set aside megabytes for logs that it never fills."""
    began = time.time() - 1
    write(spark, f"{scratch_dir}/docs", [(i, f"text {i}") for i in range(20)])
    stream_dedup.follow(spark, f"{scratch_dir}/docs", f"{scratch_dir}/memory")
    local = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    logs = [os.stat(f) for f in glob.glob(f"{local}/**/spark-*/**/MANIFEST-*", recursive=True)]
    sizes = [s.st_blocks * 512 for s in logs if s.st_mtime >= began]
    assert sizes and max(sizes) < 1_000_000


def test_copies_equal_the_window_query(spark, sf0001):
    assert_same_rows(queries.document_copies(spark, sf0001), sf0001, queries.DOCUMENT_COPIES_SQL)


def test_later_files_meet_earlier_copies(spark, scratch_dir):
    source, memory = scratch_dir + "/docs", scratch_dir + "/memory"
    write(spark, source, [])
    stream_dedup.follow(spark, source, memory)
    assert decided(spark, source, memory) == []
    write(spark, source, [(1, "Same"), (2, "sAME"), (3, "É"), (4, "é"), (5, None), (6, "")])
    stream_dedup.follow(spark, source, memory)
    first = [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True)]
    assert decided(spark, source, memory) == first
    stream_dedup.follow(spark, source, memory)  # nothing new
    assert decided(spark, source, memory) == first
    write(spark, source, [(7, "same"), (7, "SAME"), (None, "alone"), (8, "word " * 200_000)])
    stream_dedup.follow(spark, source, memory)
    rows = decided(spark, source, memory)
    assert [r for r in rows if r[1] == 7] == [(1, 7, 4, False), (2, 7, 4, False), (7, 7, 4, False), (7, 7, 4, True)]
    assert (None, None, 1, True) in rows and (8, 8, 1, True) in rows and len(rows) == 10


def test_texts_decide_where_digests_clash(spark, scratch_dir):
    source, memory = scratch_dir + "/docs", scratch_dir + "/memory"
    write(spark, source, [(1, "one"), (2, "two"), (3, "ONE"), (4, "three"), (5, "three"), (6, "")])
    stream_dedup.follow(spark, source, memory, digest=lambda text: F.length(text).cast("string"))
    assert decided(spark, source, memory) == [
        (1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True)]


def test_row_filter_keeps_every_match(spark):
    rows = spark.range(50_000)
    wanted = spark.range(0, 50_000, 100)
    found = row_filter.may_match(rows, F.xxhash64("id"), wanted, F.xxhash64("id"))
    assert wanted.join(found, "id", "left_anti").isEmpty() and found.count() < 6_000
    assert row_filter.may_match(rows, F.xxhash64("id"), wanted.where("false"), F.xxhash64("id")).isEmpty()


@pytest.mark.parametrize("fan_out", [3, 16, 17, 49, 256])
def test_radix_tree_holds_every_key_in_order(fan_out):
    rng = random.Random(fan_out)
    keys = {bytes(rng.randrange(fan_out) for _ in range(rng.randrange(6))) for _ in range(2000)}
    root = radix_tree.Node(b"")
    for key in rng.sample(sorted(keys), len(keys)):
        radix_tree.insert(root, key, 1, 7)
    found, paths = [], []
    for node, parent, start, *_ in radix_tree.walk(root):
        paths.append((paths[parent] if parent >= 0 else b"") + node.path)
        assert start == len(paths[-1]) - len(node.path)
        found += [paths[-1]] * node.count
    assert found == sorted(keys)


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node, convs in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
               sum(len(n) == len(node) + 1 for n in inside),
               sum(all(m[:-1] != n for m in members if m) for n in inside),
               sum((len(members[n]) - 1) * len(n[-1][1]) for n in inside if n))


@pytest.mark.parametrize("task_turns", [5, 250_000])
def test_trie_nodes_equal_plain_prefix_groups(spark, task_turns):
    rng = random.Random(task_turns)
    texts = ["", "a", "bb", "Ünï", "long " * 50]
    made = {c: [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 7))] for c in range(150)}
    made |= {c: made[3] for c in range(150, 250)}  # a third of all conversations are equal
    rows = [(c, t, role or None, text or None, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    sequences = conversation_trie.turn_sequences(spark.createDataFrame(rows + [(None, 1, "user", "a", "x")], TURNS))
    empty = spark.createDataFrame([(900, [])], "conv_id long, turns array<binary>")
    trie = conversation_trie.conversation_trie(sequences.unionByName(empty), task_turns).drop("node_id")
    assert sorted(map(tuple, trie.collect()), key=str) == sorted(plain_trie(made | {900: []}), key=str)
    assert conversation_trie.conversation_trie(empty.where("false")).isEmpty()


def all_repairs(turns):
    """The cheapest repair by trying edits in order of cost and audit."""
    heap, seen = [(0, "", (0, ""))], {}
    while True:
        cost, audit, node = heapq.heappop(heap)
        if node[0] == len(turns) and node[1] in turn_repair.ENDS:
            return cost, min([audit] + [a for c, a, n in heap if c == cost and n[0] == len(turns)
                                        and n[1] in turn_repair.ENDS])
        i, state = node
        made = "a" if state == "u" else "u"
        steps = [("I", 3, (i, made))]
        if i < len(turns):
            role, fault = turns[i]
            steps.append(("D", 4, (i + 1, state)))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps.append(("R", 3 + extra, (i + 1, made)))
                if role == made or (role == "s" and state == ""):
                    steps.append(("K", extra, (i + 1, role)))
        for edit, price, after in steps:
            if cost + price <= seen.get(after, 10**6):
                seen[after] = cost + price
                heapq.heappush(heap, (cost + price, audit + edit, after))


def test_repairs_are_the_cheapest_and_least():
    rng = random.Random(5)
    for _ in range(1500):
        turns = [(rng.choice("suuaax"), rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(7))]
        assert turn_repair.cheapest_edits(turns) == all_repairs(turns), turns


def test_repair_of_odd_conversations(spark):
    # Made-up chat turns: nulls, repeats, a cut text, a conversation of blanks, one without an id.
    rows = [(1, None, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "And then"),
            (2, 1, None, None), (2, 2, "user", " \n"), (None, 3, "assistant", "Yes!"), (3, 1, "user", "Why? "),
            (3, 2, "assistant", "word " * 100_000 + ".")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    plans = turn_repair.repair_plans(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 1, 1, 2, 10, "KKDR"), 2: (0, 2, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 3, "IK"), 3: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = turn_repair.repair_conversations(turns, plans).where("conv_id IS NULL OR conv_id = 1").collect()
    assert sorted(map(tuple, repaired), key=lambda r: (r[0] or 0, r[1])) == [
        (None, 1, "I", None, "user", ""), (None, 2, "K", 3, "assistant", "Yes!"),
        (1, 1, "K", None, "system", "Be kind."), (1, 2, "K", 1, "user", "Hi."), (1, 3, "R", 4, "assistant", "And then")]
    assert turn_repair.repair_plans(turns.where("false")).isEmpty()
