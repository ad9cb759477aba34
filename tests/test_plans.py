"""Plan shape: pruned scans, no Python in the hot path, no cartesian products, partial top-k."""

from __future__ import annotations

from learnlytics.operators import engagement as E
from learnlytics.operators import keywords as K
from learnlytics.plans import engagement, exams, keywords, logs, views
from learnlytics.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plan(spark, sf001):
    ranking = E.course_ranking(read_table(spark, sf001, "chapter_views"),
                               read_table(spark, sf001, "chapters"),
                               read_table(spark, sf001, "course_titles"))
    plan = _plan(ranking)
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "date_and_time" not in ranking._jdf.queryExecution().optimizedPlan().toString().split(
        "Relation")[0]


def test_views_scan_reads_only_needed_columns(spark, sf001):
    plan = engagement.course_scores(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,chapter_id:bigint>" in plan or \
        "struct<user_id:bigint,chapter_id:bigint>" in plan


def test_keyword_plan_has_no_python(spark, sf001):
    words = K.meaningful_words(read_table(spark, sf001, "subtitle_lines"),
                               read_table(spark, sf001, "boring_words"))
    plan = _plan(K.top_words(K.word_counts(words)))
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert "TakeOrderedAndProject" in plan


def test_batch_jobs_have_no_python_or_cartesian(spark, sf001):
    jobs = [engagement.user_course_progress, engagement.course_chapter_funnel,
            engagement.chapter_view_counts, exams.exam_score_stats, exams.student_exam_summary,
            keywords.course_top_keywords, keywords.course_keywords_tfidf, logs.log_hourly_profile,
            logs.log_level_share, views.course_views_hourly, views.late_view_records]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "CartesianProduct" not in plan, job.__name__


def test_newer_operators_have_no_python_or_cartesian(spark, sf001):
    from learnlytics.operators import coviewing as C
    from learnlytics.operators import windows as W
    from learnlytics.streaming.jobs import decode_view_events

    views = read_table(spark, sf001, "chapter_views")
    chapters = read_table(spark, sf001, "chapters")
    viewers = C.course_viewers(views, chapters)
    panes = W.pane_counts(decode_view_events(read_table(spark, sf001, "view_records")),
                          "timestamp", "course_name", 1)
    for df in (C.coviewing_recommendations(viewers, C.coviewing_pairs(viewers)),
               W.sliding_top_k(panes, "course_name", 3600, 1, 10),
               engagement.course_watch_sessions(spark, sf001),
               logs.log_error_bursts(spark, sf001),
               engagement.viewer_retention(spark, sf001),
               engagement.course_rewatch_rates(spark, sf001),
               engagement.course_time_to_complete(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_aggregate_reports_scan_their_table_once(spark, sf001):
    jobs = [(exams.exam_center_subject_effects, "exam_results", 1),
            (engagement.viewer_retention, "chapter_views", 1),
            (engagement.course_rewatch_rates, "chapter_views", 2)]
    for job, fact, tables in jobs:
        plan = _plan(job(spark, sf001))
        assert plan.count("Scan parquet") == tables, job.__name__
        assert plan.count(fact) == 1, job.__name__


def test_leaderboard_ranking_shuffles_its_panes_once(spark, scratch_dir):
    from learnlytics.operators.windows import sliding_top_k

    (spark.range(100).selectExpr("concat('c', id % 5) AS key", "timestamp_seconds(id * 60) AS pane_start", "id AS count")
     .write.parquet(f"{scratch_dir}/panes"))
    adaptive = "spark.sql.adaptive.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")  # so that the plan shows what is shared before it runs
    try:
        plan = _plan(sliding_top_k(spark.read.parquet(f"{scratch_dir}/panes"), "key", 3600, 1, 3))
    finally:
        spark.conf.set(adaptive, before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(key" in line and "Reused" not in line]
    # The distinct hours of each key, the changes, and these and their carried sums by key and hour.
    assert len(shuffles) <= 5
