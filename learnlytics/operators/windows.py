"""Time windows over events: panes, sliding counts, tumbling totals and leaderboards.

Spark's ``window(ts, size, slide)`` copies every row into each overlapping window:
40 copies for a two-minute window sliding every three seconds and 3,600 copies for an
hour sliding every second. Here events are first counted per key and slide-long *pane*
(one row per key and pane, however high the event rate), and sliding counts are derived
from the panes exactly:

* a pane starting at ``p`` with count ``c`` adds ``c`` to every window ending in
  ``(p, p + size]``, i.e. ``+c`` at ``p + slide`` and ``-c`` at ``p + size + slide``;
* a running sum of these changes per key gives the count at each change point, carried
  across blocks of ``size`` seconds (``relational.blocked_running``);
* each change point's count holds until the next change point in the same block, and
  is expanded only over those window ends.

Work and output grow with the number of (key, window end) pairs that are non-empty,
never with ``size / slide`` times the event rate, and no task holds more than a block
of one key. The same functions run on batch tables and inside ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.views import floor_to
from learnlytics.operators.relational import blocked_running, top_k_per_group


def pane_counts(events: DataFrame, ts: str, key: str, pane_seconds: int,
                name: str = "count") -> DataFrame:
    """Events per (pane_start, key), panes ``pane_seconds`` long, aligned to the epoch.

    Events whose time is NULL are dropped after the aggregation, so an expensive time
    expression is evaluated once per event, as a grouping key.
    """
    return (events.groupBy(floor_to(ts, pane_seconds).alias("pane_start"), F.col(key))
            .agg(F.count(F.lit(1)).alias(name))
            .where(F.col("pane_start").isNotNull()))


def _seconds(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("long")


# Largest window overlap (size / slide) for which panes are simply copied into windows.
COPY_PANES_UP_TO = 64


def sliding_counts(panes: DataFrame, key: str, size_seconds: int, slide_seconds: int,
                   measure: str = "count", keep_block: bool = False) -> DataFrame:
    """Exact sliding-window sums of pane counts: (window_end, key, measure).

    ``panes`` has ``pane_start`` (slide-aligned timestamps), ``key`` and ``measure``.
    The window ending at ``e`` (a multiple of the slide) covers ``[e - size, e)``. One row
    per (window_end, key) with a positive sum.

    Panes are already one row per key and slide, so when a pane lies in few windows
    (up to ``COPY_PANES_UP_TO``) copying it into each of them is one cheap shuffle. For
    larger overlaps (an hour sliding every second) the change-point method below keeps
    the work proportional to the non-empty windows.

    The constant stretches are spread over ``spark.sql.shuffle.partitions`` tasks by
    their block of window ends before they are expanded, because the expansion multiplies
    rows while the stretches themselves are few bytes. With ``keep_block`` the result
    keeps that ``_block`` column and partitioning, which ``rank_windows`` reuses.
    """
    size, slide = int(size_seconds), int(slide_seconds)
    if size % slide:
        raise ValueError("the window size must be a multiple of the slide")
    if size // slide <= COPY_PANES_UP_TO and not keep_block:
        return sliding_counts_expanded(panes, key, size, slide, measure).select(
            "window_end", key, measure)
    stretches = _stretches(panes, key, size, slide, measure)
    out = _expand(stretches, key, slide, measure)
    return out if keep_block else out.drop("_block")


def _stretches(panes: DataFrame, key: str, size: int, slide: int, measure: str) -> DataFrame:
    """Constant stretches of each key's window sum: key, _block, e, _next, _value > 0.

    The sum holds ``_value`` for window ends in ``[e, _next)``; every stretch lies inside
    one block of ``size`` seconds of window ends (``_block``). The result is partitioned by key
    and block.
    """
    p = _seconds(F.col("pane_start"))
    changes = panes.select(
        F.col(key), F.explode(F.array(
            F.struct((p + slide).alias("e"), F.col(measure).cast("long").alias("d")),
            F.struct((p + size + slide).alias("e"), (-F.col(measure)).cast("long").alias("d")),
        )).alias("_c")).select(key, "_c.e", "_c.d")
    # A zero change at the start of every block a key can be active in, so that every
    # constant stretch starts inside its own block.
    pane_block = F.floor(p / size).cast("long")
    markers = (panes.select(F.col(key), pane_block.alias("_b")).distinct()
               .select(F.col(key), F.explode(F.array(*[
                   ((F.col("_b") + i) * size).alias("e") for i in (0, 1, 2)])).alias("e"))
               .withColumn("d", F.lit(0).cast("long")))
    # Without the filter, the joins that follow add it to some uses of these rows only, and
    # Spark shuffles them once for each use.
    points = (changes.unionByName(markers)
              .withColumn("_block", F.floor(F.col("e") / size).cast("long"))
              .where(F.col("_block").isNotNull())
              .groupBy(key, "_block", "e").agg(F.sum("d").alias("d")))
    running = blocked_running(points, [key], "e", "d", how="sum", block_size=size,
                              name="_value")
    next_point = F.lead("e").over(Window.partitionBy(key, "_block").orderBy("e"))
    return (running.withColumn("_next", F.coalesce(next_point, (F.col("_block") + 1) * size))
            .where(F.col("_value") > 0))


def _expand(stretches: DataFrame, key: str, slide: int, measure: str) -> DataFrame:
    """One row per window end of every stretch: _block, window_end, key, measure."""
    tasks = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = stretches.repartition(tasks, "_block")
    ends = spread.select(
        "_block", F.col(key), F.col("_value").alias(measure),
        F.explode(F.sequence(F.col("e"), F.col("_next") - slide, F.lit(slide).cast("long")))
        .alias("_end"))
    return ends.select("_block", F.timestamp_seconds("_end").alias("window_end"), key,
                       F.col(measure).cast("long").alias(measure))


def sliding_top_k(panes: DataFrame, key: str, size_seconds: int, slide_seconds: int, k: int,
                  measure: str = "count") -> DataFrame:
    """Top ``k`` keys of every sliding window: window_end, key, measure, rank.

    Exact, and it expands only keys that can reach a top ``k`` within a block of window
    ends: if ``L`` is the ``k``-th largest lowest sum of any key over the block, at least
    ``k`` keys reach ``L`` at every window end of the block, so a key whose highest sum
    in the block stays below ``L`` never ranks there. With skewed popularity most keys
    drop out before their per-second rows are made. A NULL key never ranks.
    """
    size, slide = int(size_seconds), int(slide_seconds)
    if size % slide:
        raise ValueError("the window size must be a multiple of the slide")
    stretches = _stretches(panes.where(F.col(key).isNotNull()), key, size, slide, measure)
    per_key = stretches.groupBy("_block", key).agg(
        F.max("_value").alias("_high"),
        F.min("_value").alias("_low_seen"),
        F.sum(F.col("_next") - F.col("e")).alias("_covered"))
    # A key not positive over the whole block has a lowest sum of 0.
    low = F.when(F.col("_covered") >= size, F.col("_low_seen")).otherwise(F.lit(0))
    by_low = (Window.partitionBy("_block").orderBy(F.desc("_low"))
              .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    keep = (per_key.withColumn("_low", low)
            .withColumn("_floor", F.nth_value("_low", int(k)).over(by_low))
            .where(F.col("_floor").isNull() | (F.col("_high") >= F.col("_floor")))
            .select("_block", key))
    pruned = stretches.join(keep, ["_block", key], "left_semi")
    return rank_windows(_expand(pruned, key, slide, measure), key, k, measure)


def sliding_counts_expanded(panes: DataFrame, key: str, size_seconds: int, slide_seconds: int,
                            measure: str = "count") -> DataFrame:
    """Sliding-window sums by copying each pane into the ``size / slide`` windows it lies in."""
    n = int(size_seconds) // int(slide_seconds)
    p = _seconds(F.col("pane_start"))
    copies = panes.select(
        F.col(key), F.col(measure),
        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_j"), p.alias("_p"))
    ends = copies.select(
        F.timestamp_seconds(F.col("_p") + F.col("_j") * int(slide_seconds)).alias("window_end"),
        key, measure)
    return ends.groupBy("window_end", key).agg(F.sum(measure).cast("long").alias(measure))


def window_at(panes: DataFrame, key: str, end: Column, size_seconds: int,
              measure: str = "count") -> DataFrame:
    """Sums of the panes inside the one window ending at ``end``: (key, measure)."""
    start = end - F.expr(f"INTERVAL {int(size_seconds)} SECONDS")
    inside = panes.where((F.col("pane_start") >= start) & (F.col("pane_start") < end))
    return inside.groupBy(key).agg(F.sum(measure).cast("long").alias(measure))


def tumbling_totals(events: DataFrame, ts: str, key: str, size: str = "2 minutes",
                    weight: int = 5, name: str = "total") -> DataFrame:
    """``weight`` x events per key and tumbling window: window_start, window_end, key, total.

    Works on batch and streaming DataFrames (as a stateful aggregation).
    """
    grouped = events.groupBy(F.window(ts, size).alias("w"), F.col(key))
    totals = grouped.agg((F.count(F.lit(1)) * int(weight)).cast("long").alias(name))
    return totals.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), key, name)


def rank_windows(counts: DataFrame, key: str, k: int = 10, measure: str = "count") -> DataFrame:
    """Top ``k`` keys per window end by ``measure`` descending, then key ascending.

    When ``counts`` carries the ``_block`` column of ``sliding_counts(keep_block=True)``,
    ranking groups by (block, window end) and reuses that partitioning: no new shuffle.
    """
    groups = ["_block", "window_end"] if "_block" in counts.columns else ["window_end"]
    ranked = top_k_per_group(counts, groups, [F.desc(measure), F.asc(key)], k)
    return ranked.select("window_end", key, measure, F.col("rank").cast("int").alias("rank"))
