"""Structured Streaming jobs over the log-line stream and the view-record topic.

Every job takes a streaming DataFrame, a ``location`` folder for its tables and its
checkpoint, and a trigger. Progress is kept in the checkpoint, and every table a job
writes is keyed by micro-batch id (``sources.sinks.write_batch_partition``): a batch
that is replayed after a failure overwrites its own output, so a stop and restart
neither loses nor double-counts rows.

Window counts (levels per sliding window, the course leaderboard) are pane counts in Spark's
state store (``streaming.state``), from which windows are derived (``operators.windows``). The
tumbling view totals are emitted in update mode: exactly the groups each batch changed.

Triggers: ``{"processingTime": "3 seconds"}`` (or ``"1 second"``) for live refresh,
``{"availableNow": True}`` to drain what is there and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlytics.functions.logs import LOG_LEVELS, parse_line_date, split_log_line
from learnlytics.functions.views import decoded_text
from learnlytics.operators.windows import tumbling_totals
from learnlytics.sources.sinks import (
    compact_changelog,
    read_folded,
    read_if_written,
    read_written,
    write_batch_partition,
)

REPLAY = {"availableNow": True}
# Micro-batches between two compactions of a changelog table.
COMPACT_EVERY = 100


def _maybe_compact(spark: SparkSession, path: str, keys: list[str], batch_id: int,
                   every: int, measure: str | None = None) -> None:
    if every and batch_id % every == every - 1:
        compact_changelog(spark, path, keys, batch_id, measure)


def start_foreach_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], location: str,
                        trigger: dict, output_mode: str = "append") -> StreamingQuery:
    """Run ``handler`` on every micro-batch of ``df`` with a checkpoint in ``location``.

    With a replay trigger (``availableNow`` or ``once``) this waits until the input is
    drained.
    """
    query = (df.writeStream.foreachBatch(handler)
             .outputMode(output_mode)
             .option("checkpointLocation", f"{location}/_checkpoint")
             .trigger(**trigger)
             .start())
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------------------
# Log lines
# ---------------------------------------------------------------------------------------

def with_arrival_level(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Log lines with ``level``: the text before the first ``sep``, untrimmed."""
    level, _, _ = split_log_line("line", sep)
    return lines.withColumn("level", level)


def with_event_time(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Log lines with ``level`` and ``logged_at``: the time written after the first ``sep``.

    ``logged_at`` is NULL unless the rest of the line is exactly a java.util.Date text in
    UTC naming a real time.
    """
    level, rest, _ = split_log_line("line", sep)
    return lines.withColumn("level", level).withColumn("logged_at", parse_line_date(rest))


def ingest_log_lines(lines: DataFrame, location: str, trigger: dict = REPLAY) -> StreamingQuery:
    """Parse raw log lines into ``location/entries`` and quarantine the rest.

    A line is valid when its level is one of the known levels and the rest of the line
    is a real java.util.Date time in UTC. Valid lines land as (level, logged_at,
    received_at); all others go to ``location/quarantine`` as (line, received_at).
    """
    entries_path, quarantine_path = f"{location}/entries", f"{location}/quarantine"
    parsed = with_event_time(lines).withColumn(
        "_valid", F.col("level").isin(LOG_LEVELS) & F.col("logged_at").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_partition(batch.where("_valid").select("level", "logged_at", "received_at"),
                              entries_path, batch_id)
        write_batch_partition(batch.where(~F.col("_valid")).select("line", "received_at"),
                              quarantine_path, batch_id)
        batch.unpersist()

    return start_foreach_batch(parsed, handle, location, trigger)


def read_entries(spark: SparkSession, location: str) -> DataFrame:
    """The valid entries landed by ``ingest_log_lines``."""
    return read_written(spark, f"{location}/entries",
                        "level string, logged_at timestamp, received_at timestamp").drop("_batch")


# ---------------------------------------------------------------------------------------
# View records
# ---------------------------------------------------------------------------------------

def decode_view_events(records: DataFrame) -> DataFrame:
    """View records with ``course_name``: the UTF-8 payload; undecodable records dropped."""
    return (records.withColumn("course_name", decoded_text("value"))
            .where(F.col("course_name").isNotNull()))


def without_resent(records: DataFrame, within: str | None = None) -> DataFrame:
    """View records, each once: a producer that retries sends the same view again at a later offset.

    Records equal in key, course name and timestamp are one view; missing keys equal each other.
    What was seen is kept in the stream's state, by default for good. ``within``, such as
    ``"1 hour"``, bounds that state: copies are recognised for that long, and records that are
    older than the newest by more are ignored.
    """
    same = ["key", "course_name", "timestamp"]
    if within:
        return records.withWatermark("timestamp", within).dropDuplicatesWithinWatermark(same)
    return records.dropDuplicates(same)


def view_totals_stream(records: DataFrame, location: str, size: str = "2 minutes",
                       weight: int = 5, watermark: str | None = None,
                       trigger: dict = REPLAY, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Weighted view totals per course and tumbling window, upserted into ``location/totals``.

    Update mode: each micro-batch emits only the (window, course) groups it changed,
    with their new totals. Without ``watermark`` a late record revises its old window
    and window state is kept indefinitely; with one, windows older than the watermark
    are closed, their state dropped and later records for them ignored.
    """
    events = decode_view_events(records).select("course_name", "timestamp")
    if watermark:
        events = events.withWatermark("timestamp", watermark)
    totals = tumbling_totals(events, "timestamp", "course_name", size, weight)
    totals_path = f"{location}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, totals_path, batch_id)
        _maybe_compact(batch.sparkSession, totals_path, ["window_start", "course_name"],
                       batch_id, compact_every)

    return start_foreach_batch(totals, handle, location, trigger, output_mode="update")


def read_view_totals(spark: SparkSession, location: str) -> DataFrame:
    """The newest revision of each (window_start, course_name) total."""
    latest = read_folded(
        spark, f"{location}/totals", ["window_start", "course_name"],
        schema="window_start timestamp, window_end timestamp, course_name string, total long")
    return latest.select("window_start", "window_end", "course_name", "total")


def ingest_view_records(records: DataFrame, location: str, trigger: dict = REPLAY) -> StreamingQuery:
    """Land view records in ``location/views`` keyed by (partition, offset), exactly once.

    Each micro-batch is merged on its key: records already landed by an earlier batch
    (a re-delivered part of the topic) are skipped, so replays never add rows. Only the
    offset ranges of the batch are read back from the table. Records with a NULL or
    undecodable value go to ``location/quarantine`` with partition, offset and raw value.
    """
    views_path, quarantine_path = f"{location}/views", f"{location}/quarantine"
    tagged = records.withColumn("course_name", decoded_text("value"))

    def merge_new(batch: DataFrame, path: str, batch_id: int, columns: list[str]) -> None:
        fresh = batch.select(*columns).dropDuplicates(["partition", "offset"])
        spark = batch.sparkSession
        landed = read_if_written(spark, path)
        if landed is not None:
            landed = landed.where(F.col("_batch") < batch_id)
            ranges = (batch.groupBy("partition")
                      .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
            if ranges:
                within = F.lit(False)
                for r in ranges:
                    within = within | ((F.col("partition") == r["partition"])
                                       & F.col("offset").between(r["lo"], r["hi"]))
                landed = landed.where(within).select("partition", "offset")
                fresh = fresh.join(landed, ["partition", "offset"], "left_anti")
        write_batch_partition(fresh, path, batch_id)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("course_name").isNotNull()).withColumnRenamed("timestamp", "viewed_at")
        merge_new(good, views_path, batch_id, ["partition", "offset", "course_name", "viewed_at"])
        bad = batch.where(F.col("course_name").isNull())
        merge_new(bad, quarantine_path, batch_id, ["partition", "offset", "value"])
        batch.unpersist()

    return start_foreach_batch(tagged, handle, location, trigger)


LANDED_VIEWS = {
    "views": "partition int, offset long, course_name string, viewed_at timestamp",
    "quarantine": "partition int, offset long, value binary",
}


def read_landed(spark: SparkSession, location: str, table: str = "views") -> DataFrame:
    """A table landed by ``ingest_view_records`` (``views`` or ``quarantine``)."""
    return read_written(spark, f"{location}/{table}", LANDED_VIEWS[table]).drop("_batch")
