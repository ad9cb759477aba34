"""Rewatch rates per course on built rows with odd cases."""

from __future__ import annotations

from learnlytics.operators.engagement import course_rewatch_rates


def test_rewatches_count_views_beyond_the_first_per_pair(spark):
    chapters = spark.createDataFrame([(1, 100), (2, 100), (3, 200)], "chapter_id bigint, course_id bigint")
    views = spark.createDataFrame([
        (7, 1, "2026-01-01 10:00:00"),
        (7, 1, "2026-01-01 10:00:00"),  # an exact copy is a repeat view too
        (7, 1, "2026-01-03 10:00:00"),
        (7, 2, None),                    # a view without a time still counts
        (8, 1, "2026-01-02 10:00:00"),
        (None, 1, "2026-01-02 10:00:00"),  # anonymous: left out
        (8, 9, "2026-01-02 10:00:00"),   # chapter missing from the catalogue: left out
        (9, 3, "2026-01-05 10:00:00"),
    ], "user_id bigint, chapter_id bigint, date_and_time string")
    got = sorted(tuple(r) for r in course_rewatch_rates(views, chapters).collect())
    assert got == [(100, 5, 3, 2, 0.4), (200, 1, 1, 0, 0.0)]


def test_rewatch_totals_match_the_catalogued_views(spark, sf001):
    from pyspark.sql import functions as F

    from learnlytics.plans import engagement

    rates = engagement.course_rewatch_rates(spark, sf001)
    known = engagement.views_with_course(spark, sf001).where(F.col("user_id").isNotNull())
    views, pairs = rates.agg(F.sum("views"), F.sum("distinct_pairs")).first()
    assert views == known.count()
    assert pairs == known.select("user_id", "chapter_id").distinct().count()
    assert rates.where(F.col("rewatches") != F.col("views") - F.col("distinct_pairs")).count() == 0
