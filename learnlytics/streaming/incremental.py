"""Course scores kept current as view files arrive, without recomputing history.

Each micro-batch of new views is merged in three steps. Chapters that a user had not watched
before are added to ``watched``, where every (course, user, chapter) stands once. The progress
of the (course, user) keys that gained a chapter is written anew: chapters watched, course size,
percent and points. The score of each of their courses moves by the change in these points.
Views already seen (a re-sent file, a rewatch) add no chapter and so change no score.

All three tables are changelogs keyed by micro-batch id: a batch reads only what earlier
batches wrote and overwrites its own partition, so a replay after a failure or restart
gives the same result as a single run. Every ``compact_every`` batches they are folded into
snapshots, so a batch reads the newest snapshot and the few batches after it.

Earlier rows and new ones are laid together and aggregated as plain numbers, with partial sums
before the shuffle; nothing is gathered per user and no two large tables are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from learnlytics.functions.engagement import completion_percent, completion_points
from learnlytics.operators.engagement import chapters_per_course, known_viewer_views
from learnlytics.operators.relational import is_small, lookup_join
from learnlytics.sources.sinks import (
    BATCH_COLUMN,
    compact_changelog,
    read_folded,
    read_if_written,
    read_revisions,
    write_batch_partition,
)
from learnlytics.streaming.jobs import COMPACT_EVERY, REPLAY, start_foreach_batch

PROGRESS_KEYS = ["course_id", "user_id"]
WATCHED_KEYS = [*PROGRESS_KEYS, "chapter_id"]


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows of a changelog that the batches before ``batch_id`` wrote, if any."""
    if batch_id == 0 or read_if_written(spark, path) is None:
        return None
    return read_revisions(spark, path, upto_batch=batch_id - 1)


def newly_watched(pairs: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Distinct (course_id, user_id, chapter_id) of ``pairs`` that ``earlier`` does not hold."""
    rows = pairs.select(*WATCHED_KEYS, F.lit(False).alias("_known"))
    if earlier is not None:
        rows = rows.unionByName(earlier.select(*WATCHED_KEYS, F.lit(True).alias("_known")))
    return rows.groupBy(*WATCHED_KEYS).agg(F.max("_known").alias("_known")).where("NOT _known").drop("_known")


def merge_progress(watched: DataFrame, earlier: DataFrame | None, totals: DataFrame,
                   inclusive: bool = False, small_totals: bool | None = None) -> DataFrame:
    """New progress of the (course, user) keys in ``watched``, the chapters added in this batch.

    ``earlier``: progress rows of earlier batches, if any; of several rows of a key the newest
    counts. Returns course_id, user_id, watched, total, percent, points and old_points (0 for a
    new key).
    """
    nothing = F.lit(None).cast("long")
    rows = watched.select(*PROGRESS_KEYS, F.lit(1).cast("long").alias("_new"), nothing.alias("_old"),
                          nothing.alias("_revision"))
    if earlier is not None:
        # Batch and points in one number, whose maximum is the newest revision.
        revision = F.col(BATCH_COLUMN).cast("long") * 100 + F.col("points")
        rows = rows.unionByName(earlier.select(*PROGRESS_KEYS, nothing.alias("_new"),
                                               F.col("watched").alias("_old"), revision.alias("_revision")))
    merged = rows.groupBy(*PROGRESS_KEYS).agg(
        F.sum("_new").alias("_new"), F.max("_old").alias("_old"),
        F.max("_revision").alias("_revision")).where("_new > 0")
    return (lookup_join(merged, totals, "course_id", small=small_totals)
            .withColumn("watched", F.col("_new") + F.coalesce("_old", F.lit(0)))
            .withColumn("percent", completion_percent("watched", "total"))
            .withColumn("points", completion_points("percent", inclusive=inclusive))
            .select(*PROGRESS_KEYS, "watched", "total", "percent", "points",
                    F.coalesce(F.col("_revision") % 100, F.lit(0)).cast("int").alias("old_points")))


def course_scores_stream(views: DataFrame, chapters: DataFrame, location: str,
                         trigger: dict = REPLAY, inclusive: bool = False,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Keep the scores below ``location`` current as views stream in; see ``read_course_scores``.

    ``views`` is a stream of (user_id, chapter_id, ...) rows; ``chapters`` the catalogue.
    """
    watched_path, progress_path, scores_path = (f"{location}/{t}" for t in ("watched", "progress", "scores"))
    catalogue = chapters.select("chapter_id", "course_id")
    totals = chapters_per_course(chapters, name="total")
    # The catalogue does not change while the stream runs: check its size once.
    small = is_small(catalogue)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pairs = lookup_join(known_viewer_views(batch).select("user_id", "chapter_id"),
                            catalogue, "chapter_id", small=small)
        write_batch_partition(newly_watched(pairs, _earlier(spark, watched_path, batch_id)),
                              watched_path, batch_id)
        written = read_if_written(spark, watched_path)
        if written is None:  # no view of a known user and chapter so far
            return
        merged = merge_progress(written.where(F.col(BATCH_COLUMN) == batch_id),
                                _earlier(spark, progress_path, batch_id), totals, inclusive,
                                small_totals=small).persist()
        changes = merged.groupBy("course_id").agg(
            F.sum(F.col("points") - F.col("old_points")).cast("long").alias("score"))
        write_batch_partition(changes, scores_path, batch_id)
        # Last: writing to a table makes Spark drop what it has cached from reading that table.
        write_batch_partition(merged.drop("old_points"), progress_path, batch_id)
        merged.unpersist()
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_changelog(spark, watched_path, WATCHED_KEYS, batch_id)
            compact_changelog(spark, progress_path, PROGRESS_KEYS, batch_id)
            compact_changelog(spark, scores_path, ["course_id"], batch_id, measure="score")

    return start_foreach_batch(views, handle, location, trigger)


def read_course_scores(spark: SparkSession, location: str) -> DataFrame:
    """Current score of every course seen so far: (course_id, score)."""
    return read_folded(spark, f"{location}/scores", ["course_id"], measure="score").select("course_id", "score")
