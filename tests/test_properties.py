"""Properties: generic operators agree with plain formulations on random inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlytics.operators.relational import blocked_running, top_k_per_group
from learnlytics.operators.windows import sliding_counts, sliding_counts_expanded


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sliding_counts_equal_expansion(spark, seed):
    rng = random.Random(seed)
    t0 = dt.datetime(2026, 3, 2)
    rows = [(rng.choice("abc"), t0 + dt.timedelta(seconds=3 * rng.randrange(0, 200)),
             rng.randrange(1, 5)) for _ in range(60)]
    panes = (spark.createDataFrame(rows, "key string, pane_start timestamp, count long")
             .groupBy("key", "pane_start").agg(F.sum("count").alias("count")))
    for size, slide in ((120, 3), (30, 3), (3, 3), (600, 3)):
        changes = sliding_counts(panes, "key", size, slide, keep_block=True).drop("_block")
        plain = sliding_counts_expanded(panes, "key", size, slide).select("window_end", "key", "count")
        expected = sorted(tuple(r) for r in plain.collect())
        assert sorted(tuple(r) for r in changes.collect()) == expected
        assert sorted(tuple(r) for r in sliding_counts(panes, "key", size, slide).collect()) == expected


@pytest.mark.parametrize("how,include", [("sum", True), ("sum", False), ("max", True), ("max", False)])
def test_blocked_running_equals_window(spark, how, include):
    rng = random.Random(7)
    rows = [(rng.randrange(3), i, rng.randrange(-50, 100)) for i in range(300)]
    df = spark.createDataFrame(rows, "p int, o long, v long")
    got = blocked_running(df, ["p"], "o", "v", how=how, include_current=include, block_size=16)
    end = 0 if include else -1
    frame = Window.partitionBy("p").orderBy("o").rowsBetween(Window.unboundedPreceding, end)
    agg = F.sum if how == "sum" else F.max
    want = df.withColumn("running", agg("v").over(frame))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_split_top_k_equals_plain(spark):
    rng = random.Random(11)
    rows = [(rng.randrange(4), f"w{rng.randrange(200)}", rng.randrange(50)) for _ in range(800)]
    df = spark.createDataFrame(rows, "g int, word string, n int").dropDuplicates(["g", "word"])
    order = [F.desc("n"), F.asc("word")]
    split = top_k_per_group(df, ["g"], order, 10, split_by="word", buckets=8)
    plain = top_k_per_group(df, ["g"], order, 10)
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in plain.collect())


def test_repartitioning_changes_no_result(spark, sf001):
    from learnlytics.operators import engagement as E
    from learnlytics.sources.tables import read_table

    views = read_table(spark, sf001, "chapter_views")
    chapters = read_table(spark, sf001, "chapters")
    titles = read_table(spark, sf001, "course_titles")
    base = E.course_ranking(views, chapters, titles).collect()
    moved = E.course_ranking(views.repartition(13, "user_id"), chapters.repartition(3), titles).collect()
    assert base == moved
    assert all(r.score % 2 == 0 for r in base)


def test_month_pivot_cells_sum_to_readable_rows(spark, sf001):
    from learnlytics.functions.logs import MONTH_NAMES
    from learnlytics.operators import logs as L
    from learnlytics.sources.tables import read_table

    logs = read_table(spark, sf001, "log_entries")
    total = L.month_pivot(logs).select(sum(F.col(m) for m in MONTH_NAMES).alias("t")).agg(F.sum("t")).first()[0]
    readable = L.with_log_time(logs).where(F.col("_t").isNotNull()).count()
    assert total == readable


@pytest.mark.parametrize("seed,k", [(4, 1), (5, 3), (6, 10)])
def test_pruned_top_k_equals_full_ranking(spark, seed, k):
    from learnlytics.operators.windows import rank_windows, sliding_top_k

    rng = random.Random(seed)
    t0 = dt.datetime(2026, 3, 2)
    keys = [f"c{i}" for i in range(12)]
    # Skewed popularity: early keys are drawn far more often.
    rows = [(keys[min(int(rng.expovariate(0.4)), 11)],
             t0 + dt.timedelta(seconds=rng.randrange(0, 400)), 1) for _ in range(300)]
    panes = (spark.createDataFrame(rows, "key string, pane_start timestamp, count long")
             .groupBy("key", "pane_start").agg(F.sum("count").alias("count")))
    full = rank_windows(sliding_counts(panes, "key", 60, 1, keep_block=True), "key", k)
    pruned = sliding_top_k(panes, "key", 60, 1, k)
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, full.collect()))


def test_top_k_of_panes_without_key_or_time(spark):
    """Panes without a key or a start never rank and leave the ranks of the others alone; repeated panes add up."""
    from learnlytics.operators.windows import rank_windows, sliding_top_k

    t0 = dt.datetime(2026, 3, 2)
    rows = [(f"c{i % 3}", t0 + dt.timedelta(seconds=7 * i), 1 + i % 4) for i in range(40)]
    schema = "key string, pane_start timestamp, count long"
    odd = spark.createDataFrame([*rows, *rows[:5], (None, t0, 1), ("c0", None, 9), (None, None, 9)], schema)
    clean = spark.createDataFrame([*rows, *rows[:5]], schema)
    expected = rank_windows(sliding_counts(clean, "key", 60, 1, keep_block=True), "key", 2)
    assert sorted(map(tuple, sliding_top_k(odd, "key", 60, 1, 2).collect())) == sorted(map(tuple, expected.collect()))
    assert sliding_top_k(clean.limit(0), "key", 60, 1, 2).count() == 0
