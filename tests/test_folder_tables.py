"""Tables stored as folders, fresh data within a session, sessions, bursts and the open pivot."""

from __future__ import annotations

from pyspark.sql import functions as F

from learnlytics.operators.engagement import watch_sessions
from learnlytics.operators.logs import error_bursts
from learnlytics.operators.relational import pivot_discovered
from learnlytics.plans import engagement, streams
from learnlytics.sources.tables import CHAPTER_VIEWS, read_table


def test_streams_read_a_table_folder_like_a_file(spark, sf0001, scratch_dir):
    for name in ("log_lines", "view_records"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.stream_level_panes, streams.stream_view_totals, streams.ingest_view_records):
        one, many = job(spark, sf0001), job(spark, scratch_dir)
        assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_streams_read_no_table_of_a_similar_name(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "log_lines")
    for name in ("log_lines", "log_lines_2025", "log_lines.parquet.old"):
        lines.coalesce(1).write.parquet(f"{scratch_dir}/{name}.parquet")
    one, beside = streams.stream_level_panes(spark, sf0001), streams.stream_level_panes(spark, scratch_dir)
    assert beside.count() > 0 and beside.exceptAll(one).isEmpty()


def test_streams_without_a_valid_row_give_empty_tables(spark, sf0001, scratch_dir):
    bad = {"log_lines": {"line": F.lit("no level here")}, "view_records": {"value": F.lit(None).cast("binary")}}
    for name, columns in bad.items():
        rows = read_table(spark, sf0001, name).limit(20).withColumns(columns)
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.ingest_log_lines, streams.stream_level_counts_event_time,
                streams.stream_view_totals, streams.stream_course_leaderboard, streams.ingest_view_records):
        none, some = job(spark, scratch_dir), job(spark, sf0001)
        assert none.isEmpty() and none.dtypes == some.dtypes


def test_coviewing_sees_views_that_arrive_between_two_runs(spark, scratch_dir):
    spark.createDataFrame([(1, 1), (2, 2)], "chapter_id long, course_id long").write.parquet(
        f"{scratch_dir}/chapters.parquet")
    views = f"{scratch_dir}/chapter_views.parquet"
    spark.createDataFrame([(7, 1, None)], CHAPTER_VIEWS).write.parquet(views)
    assert engagement.course_recommendations(spark, scratch_dir).count() == 0
    assert engagement.course_coviewing_pairs(spark, scratch_dir).count() == 0
    spark.createDataFrame([(7, 2, None)], CHAPTER_VIEWS).write.mode("append").parquet(views)
    assert [tuple(r) for r in engagement.course_coviewing_pairs(spark, scratch_dir).collect()] == [(1, 2, 1)]


def test_a_gap_of_thirty_minutes_does_not_end_a_session(spark):
    views = spark.createDataFrame(
        [(1, 5, "2026-01-01 10:00:00"), (1, 5, "2026-01-01 10:00:00"), (1, 6, "2026-01-01 10:30:00"),
         (1, 5, "2026-01-01 11:00:01"), (2, 5, "2026-01-01 10:10:00"), (None, 5, "2026-01-01 10:10:00"),
         (1, 5, None)], CHAPTER_VIEWS)
    rows = watch_sessions(views).select("user_id", "session", F.date_format("session_start", "HH:mm:ss"),
                                        F.date_format("session_end", "HH:mm:ss"), "views", "chapters").collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, 1, "10:00:00", "10:30:00", 3, 2), (1, 2, "11:00:01", "11:00:01", 1, 1),
        (2, 1, "10:10:00", "10:10:00", 1, 1)]


def test_one_hour_of_errors_stands_out(spark):
    rows = [("INFO", f"2026-01-01 {h:02}:05:00") for h in range(24)] + [("ERROR", "2026-01-01 07:30:00")] * 5
    found = error_bursts(spark.createDataFrame(rows, "level string, datetime string")).collect()
    # 23 hours with 0 problems and one with 5: mean 5/24, so z = (5 - 5/24) / (5 * sqrt(23) / 24).
    assert [(r.hour.hour, r.entries, r.problems, round(r.z_score, 6)) for r in found] == [(7, 6, 5, round(23 ** 0.5, 6))]


def test_pivot_finds_its_columns(spark):
    df = spark.createDataFrame([("a", 2007, 1), ("a", 2009, 2), ("b", 2009, 5), ("b", 2009, 1)], "k string, y int, v int")
    wide = pivot_discovered(df, "k", "y", F.sum("v"))
    assert wide.columns == ["k", "2007", "2009"]
    assert sorted(tuple(r) for r in wide.collect()) == [("a", 1, 2), ("b", None, 6)]
