"""Time to complete a course on built rows with odd cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.operators.engagement import time_to_complete
from learnlytics.plans import engagement


def test_completion_is_the_latest_first_view(spark):
    chapters = spark.createDataFrame([(1, 100), (2, 100), (3, 200)], "chapter_id bigint, course_id bigint")
    views = spark.createDataFrame([
        (7, 1, "2026-01-01 10:00:00"),
        (7, 2, "2026-01-01 12:00:00"),   # complete after 2 hours
        (7, 1, "2026-01-09 10:00:00"),   # a later rewatch changes nothing
        (8, 2, "2026-01-01 00:00:00"),
        (8, 1, None),                    # no time: does not count, so 8 never completes
        (9, 2, "2026-01-02 00:00:00"),
        (9, 1, "2026-01-03 06:00:00"),   # complete after 30 hours
        (None, 3, "2026-01-02 00:00:00"),  # anonymous: left out
        (9, 4, "2026-01-02 00:00:00"),   # chapter missing from the catalogue
    ], "user_id bigint, chapter_id bigint, date_and_time string")
    got = sorted(tuple(r) for r in time_to_complete(views, chapters).collect())
    assert got == [(100, 2, 16.0, 30.0)]


def test_completers_exist_in_the_tables(spark, sf001):
    result = engagement.course_time_to_complete(spark, sf001)
    assert result.agg(F.sum("completers")).first()[0] > 0
    assert result.where(F.col("mean_hours") > F.col("longest_hours")).count() == 0
