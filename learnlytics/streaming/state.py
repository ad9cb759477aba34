"""Counts over live streams that live in Spark's state store and are read straight from there.

A stream adds its rows to counts per pane of time and key. The counts are the state of the
streaming aggregation, written with each micro-batch's progress: a stop, a restart or a lost
executor neither loses nor repeats a row, and no second table has to be kept in step. Readers
open the state of the newest finished micro-batch, also while the stream runs.

A live view must change when nothing arrives, too: its window moves on and empties. ``publish_windows``
therefore runs on a clock of its own, beside the stream that counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlytics.functions.views import floor_to
from learnlytics.operators.windows import rank_windows


def count_in_state(events: DataFrame, location: str, key: str, time_column: str, pane_seconds: int,
                   trigger: dict, lateness: str | None = None) -> StreamingQuery:
    """Count ``events`` per pane of ``time_column`` and ``key`` in the state below ``location``.

    Every row counts however late it is, and state is kept for good. With ``lateness``, panes that
    are older than the newest row by more than that are dropped, and later rows for them ignored.
    With ``{"availableNow": True}`` this takes in what is there and returns when done.
    """
    panes = events.select(key, floor_to(time_column, pane_seconds).alias("pane_start"))
    if lateness:
        panes = panes.withWatermark("pane_start", lateness)
    query = (panes.groupBy("pane_start", key).count().writeStream.format("noop")
             .outputMode("update").option("checkpointLocation", f"{location}/state")
             .trigger(**trigger).start())
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    else:
        query.processAllAvailable()  # readers find the first state
    return query


def counts_in_state(spark: SparkSession, location: str, key: str) -> DataFrame:
    """pane_start, ``key`` and count, as of the newest finished micro-batch."""
    return spark.read.format("statestore").load(f"{location}/state").selectExpr(
        "key.pane_start", f"key.{key}", "value.count").where("pane_start IS NOT NULL")


def window_now(panes: DataFrame, key: str, end: datetime, window_seconds: int, top: int | None = None) -> DataFrame:
    """Counts per ``key`` (of the ``top`` keys, ranked, if given) in the window that ends at ``end``."""
    until = F.lit(end)
    recent = panes.where((F.col("pane_start") < until) & (
        F.col("pane_start") >= until - F.expr(f"INTERVAL {int(window_seconds)} SECONDS")))
    counts = recent.groupBy(key).agg(F.sum("count").cast("long").alias("count")).withColumn("window_end", until)
    return rank_windows(counts, key, top) if top else counts.select("window_end", key, "count")


def publish_windows(spark: SparkSession, location: str, key: str, pane_seconds: int, window_seconds: int,
                    top: int | None = None) -> StreamingQuery:
    """Every ``pane_seconds``, write the window that ends now to ``location/now``, rows or no rows.

    Runs beside ``count_in_state``, whose ``lateness`` should be the window's length in a live
    deployment, so that each tick reads no more than the window. The table is replaced each time.
    """

    def publish(ticks: DataFrame, _: int) -> None:
        now = ticks.agg(F.max(floor_to("timestamp", pane_seconds))).first()[0]
        if now is not None:
            window_now(counts_in_state(ticks.sparkSession, location, key), key, now, window_seconds, top).write.mode(
                "overwrite").parquet(f"{location}/now")

    return (spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.foreachBatch(publish)
            .option("checkpointLocation", f"{location}/clock")
            .trigger(processingTime=f"{int(pane_seconds)} seconds").start())
