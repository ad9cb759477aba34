"""Laws the jobs promise, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.functions.views import decoded_text
from learnlytics.plans import engagement, keywords, logs, streams
from learnlytics.sources.tables import read_table


def test_view_totals_sum_to_five_per_record(spark, sf001, scratch_dir):
    totals = streams.stream_view_totals(spark, sf001, location=scratch_dir)
    decodable = read_table(spark, sf001, "view_records").where(decoded_text("value").isNotNull())
    assert totals.agg(F.sum("total")).first()[0] == 5 * decodable.count()


def test_word_count_top_ten_is_top_keywords(spark, sf001):
    counts = keywords.subtitle_word_counts(spark, sf001)
    top = [tuple(r) for r in counts.orderBy(F.desc("count"), F.asc("word")).limit(10).collect()]
    assert top == [tuple(r) for r in keywords.top_keywords(spark, sf001).collect()]


def test_shared_viewers_never_exceed_either_course(spark, sf001):
    pairs = engagement.course_coviewing_pairs(spark, sf001)
    viewers = (engagement.views_with_course(spark, sf001).where(F.col("user_id").isNotNull())
               .groupBy("course_id").agg(F.count_distinct("user_id").alias("v")))
    checked = (pairs.join(viewers.withColumnRenamed("course_id", "course_a")
                          .withColumnRenamed("v", "va"), "course_a")
               .join(viewers.withColumnRenamed("course_id", "course_b")
                     .withColumnRenamed("v", "vb"), "course_b"))
    assert checked.count() == pairs.count()
    assert checked.where((F.col("shared_viewers") > F.col("va"))
                         | (F.col("shared_viewers") > F.col("vb"))).count() == 0
    assert pairs.where(F.col("course_a") >= F.col("course_b")).count() == 0


def test_every_line_in_forty_windows(spark, sf001, scratch_dir):
    counts = streams.stream_level_counts(spark, sf001, location=scratch_dir)
    lines = read_table(spark, sf001, "log_lines").count()
    assert counts.agg(F.sum("count")).first()[0] == 40 * lines


def test_level_shares_sum_to_one(spark, sf001):
    total = logs.log_level_share(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_level_counts_sum_to_rows(spark, sf001):
    counted = logs.log_level_counts(spark, sf001).agg(F.sum("count")).first()[0]
    assert counted == read_table(spark, sf001, "log_lines").count()


def test_dropoff_counts_every_viewer_once(spark, sf001):
    stopped = (engagement.course_dropoff_points(spark, sf001).groupBy("course_id")
               .agg(F.sum("stopped").alias("stopped")))
    viewers = engagement.course_completion_summary(spark, sf001).select("course_id", "viewers")
    joined = stopped.join(viewers, "course_id", "left")
    assert joined.where(F.coalesce(F.col("viewers"), F.lit(0)) != F.col("stopped")).count() == 0
