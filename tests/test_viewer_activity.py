"""Active viewers, next courses, centre reports and co-viewing blocks on small made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.operators.coviewing import coviewing_pairs
from learnlytics.operators.engagement import active_viewers, next_courses
from learnlytics.operators.exams import centre_report
from learnlytics.sources.tables import CHAPTER_VIEWS


def test_a_viewer_counts_until_the_span_of_their_last_day_ends(spark):
    views = spark.createDataFrame(
        [(1, 5, "2026-01-01 23:59:59"), (1, 5, "2026-01-01 23:59:59"), (1, 6, "2026-01-03 00:00:00"),
         (2, 5, "2026-01-10 10:00:00"), (None, 5, "2026-01-20 10:00:00"), (3, 5, "2026-02-30 10:00:00")],
        CHAPTER_VIEWS)
    rows = [tuple(r) for r in active_viewers(views).select(F.dayofmonth("day"), "daily", "weekly", "monthly")
            .orderBy("day").collect()]
    assert rows == [(1, 1, 1, 1), (2, 0, 1, 1), (3, 1, 1, 1), *[(d, 0, 1, 1) for d in range(4, 10)],
                    (10, 1, 1, 2)]
    assert active_viewers(views.limit(0)).isEmpty()


def test_next_courses_follow_the_order_of_first_views(spark):
    chapters = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "chapter_id long, course_id long")
    views = spark.createDataFrame(
        [(7, 2, "2026-01-01 10:00:00"), (7, 1, "2026-01-01 10:00:00"), (7, 3, "2026-01-02 10:00:00"),
         (7, 1, "2026-01-03 10:00:00"), (8, 1, "2026-01-01 10:00:00"), (8, 9, "2026-01-01 11:00:00")],
        CHAPTER_VIEWS)
    assert {tuple(r) for r in next_courses(views, chapters).collect()} == {
        (10, 20, 1, 0.5), (10, None, 1, 0.5), (20, 30, 1, 1.0), (30, None, 1, 1.0)}


def test_spellings_of_a_subject_share_a_column(spark):
    exams = spark.createDataFrame(
        [("A", "Math", "10"), ("A", "math ", "20"), ("A", "Modern Art", "ABS"), ("B", "Modern Art", " 7"),
         ("B", None, "50")], "exam_center_id string, subject string, score string")
    wide = centre_report(exams)
    assert wide.columns == ["exam_center_id", "Math", "Modern Art"]
    assert {tuple(r) for r in wide.collect()} == {("A", 15.0, None), ("B", None, 7.0)}


def test_more_courses_than_a_block_holds_lose_no_pair(spark):
    viewers = spark.createDataFrame(
        [(user, course) for user in range(1, 12) for course in range(0, 40, user)],
        "user_id long, course_id long")
    both = (viewers.alias("a").join(viewers.alias("b"), "user_id").where("a.course_id < b.course_id")
            .groupBy("a.course_id", "b.course_id").count())
    expected = sorted(tuple(r) for r in both.collect())
    for size in (1, 7, 1024):
        assert sorted(tuple(r) for r in coviewing_pairs(viewers, block_courses=size).collect()) == expected
