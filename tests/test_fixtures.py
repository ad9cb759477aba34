"""Golden tests on small hand-built inputs whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from learnlytics.functions.engagement import completion_points
from learnlytics.operators import engagement as E
from learnlytics.operators import exams as X
from learnlytics.operators import keywords as K
from learnlytics.operators import logs as L
from learnlytics.operators.windows import pane_counts, sliding_counts
from learnlytics.sources.tables import CHAPTER_VIEWS, CHAPTERS, COURSE_TITLES, EXAM_RESULTS


def watched(user, *chapters):
    return [(user, chapter, None) for chapter in chapters]


@pytest.fixture()
def edge_views(spark):
    """Made-up viewers at the edges of the point bands, an anonymous one and a deleted chapter."""
    knitting = range(301, 311)
    views = (watched(1, 201, 202, 202, 203, 999) + watched(2, 201, 301, 302, 303) + watched(None, 204)
             + watched(3, *knitting[:9]) + watched(4, 204, 203, 202, 201) + watched(5, *knitting, 401)
             + watched(6, 304, 306, 308))
    chapters = [(c, 5) for c in range(201, 205)] + [(c, 6) for c in knitting] + [(401, 8)]
    return (spark.createDataFrame(views, CHAPTER_VIEWS), spark.createDataFrame(chapters, CHAPTERS),
            spark.createDataFrame([(6, "Knitting "), (5, "Knots"), (12, "Unfilmed")], COURSE_TITLES))


def test_progress_at_band_edges(edge_views):
    views, chapters, _ = edge_views
    rows = {(r.course_id, r.user_id): (r.watched, r.total, r.percent, r.points)
            for r in E.user_course_progress(views, chapters).collect()}
    assert rows == {(5, 1): (3, 4, 75, 4), (5, 2): (1, 4, 25, 0), (5, 4): (4, 4, 100, 10),
                    (6, 2): (3, 10, 30, 2), (6, 3): (9, 10, 90, 0), (6, 5): (10, 10, 100, 10),
                    (6, 6): (3, 10, 30, 2), (8, 5): (1, 1, 100, 10)}


def test_ranking_with_a_tie(edge_views):
    rows = [tuple(r) for r in E.course_ranking(*edge_views).collect()]
    assert rows == [(5, "Knots", 14), (6, "Knitting ", 14)]


def test_duplicate_views_change_nothing(edge_views):
    views, chapters, titles = edge_views
    once = E.course_ranking(views, chapters, titles).collect()
    twice = E.course_ranking(views.unionByName(views), chapters, titles).collect()
    assert once == twice


@pytest.mark.parametrize("inclusive,expected", [
    (False, [0, 0, 2, 2, 0, 4, 4, 0, 10]),
    (True, [0, 2, 2, 2, 4, 4, 4, 4, 10]),
])
def test_band_edges(spark, inclusive, expected):
    percents = [24, 25, 26, 49, 50, 51, 89, 90, 91]
    df = spark.createDataFrame([(p,) for p in percents], "percent int")
    got = [r[0] for r in df.select(completion_points("percent", inclusive)).collect()]
    assert got == expected


SUBTITLE_SAMPLE = [
    "1",
    "00:00:01,000 --> 00:00:03,000",
    "The Spark job, the spark plan.",
    "",
    "2",
    "00:00:04,000 --> 00:00:06,000",
    "It's  Spark 3.2 plan? 2147483648  ",
    "   ",
]


def test_top_keywords_sample(spark):
    lines = spark.createDataFrame([(s,) for s in SUBTITLE_SAMPLE], "line string")
    stops = spark.createDataFrame([("the",)], "word string")
    counts = K.word_counts(K.meaningful_words(lines, stops))
    rows = [tuple(r) for r in K.top_words(counts, 10).collect()]
    assert rows == [("spark", 3), ("", 1), ("2147483648", 1), ("job", 1), ("plan", 1), ("plan?", 1)]


EXAM_SAMPLE = [
    ("Biology", "2007", "90", "A+"), ("Biology", "2007", "70", "B"),
    ("Modern Art", "2006", "50", "C"), ("Modern Art", "2007", "40", "D"),
    ("Modern Art", "2007", "65", "B"),
]


@pytest.fixture()
def exams(spark):
    rows = [(f"S{i}", "EC001", s, y, "1", sc, g) for i, (s, y, sc, g) in enumerate(EXAM_SAMPLE)]
    return spark.createDataFrame(rows, EXAM_RESULTS)


def test_pass_flags(exams):
    assert [r.passed for r in X.with_pass_flag(exams).collect()] == [True, False, True, False, True]


def test_subject_year_filter(exams):
    rows = X.filter_subject_year(exams, "Modern Art", 2007).collect()
    assert [(r.subject, r.score) for r in rows] == [("Modern Art", "40"), ("Modern Art", "65")]


def test_report_sample(exams):
    report = {r.subject: r for r in X.exam_report(exams, years=["2006", "2007"]).collect()}
    bio, art = report["Biology"], report["Modern Art"]
    assert (bio["2006_score_average"], bio["2006_score_standard_deviation"]) == (None, None)
    assert (bio["2007_score_average"], bio["2007_score_standard_deviation"]) == (80.0, 14.14)
    assert (art["2006_score_average"], art["2006_score_standard_deviation"]) == (50.0, None)
    assert (art["2007_score_average"], art["2007_score_standard_deviation"]) == (52.5, 17.68)


@pytest.fixture()
def log_sample(spark):
    rows = [("INFO", "2025-06-03 08:00:00"), ("ERROR", "2025-11-30 12:00:00"),
            ("INFO", "2025-6-9 17:45:10"), ("ERROR", "2026-06-30 23:59:59"),
            ("DEBUG", "2025-11-02 00:00:01")]
    return spark.createDataFrame(rows, "level string, datetime string")


def test_month_totals_sample(log_sample):
    rows = [tuple(r) for r in L.month_totals(log_sample).collect()]
    assert rows == [("ERROR", "June", 1), ("INFO", "June", 2),
                    ("DEBUG", "November", 1), ("ERROR", "November", 1)]


def test_month_pivot_sample(log_sample):
    rows = {r.level: r.asDict() for r in L.month_pivot(log_sample).collect()}
    assert set(rows) == {"DEBUG", "ERROR", "INFO"}
    assert rows["ERROR"]["June"] == 1 and rows["ERROR"]["November"] == 1
    assert rows["INFO"]["June"] == 2 and rows["DEBUG"]["November"] == 1
    assert sum(v for r in rows.values() for k, v in r.items() if k != "level") == 5


def test_level_counts_with_colon(spark):
    lines = ["INFO: pump on", "DEBUG: valve 3 open", "INFO: pump off", "ERROR: no flow"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    assert {r.level: r["count"] for r in L.level_counts(df, ":").collect()} == {
        "INFO": 2, "DEBUG": 1, "ERROR": 1}


def test_sliding_sample(spark):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    events = [("WARN", t0), ("WARN", t0 + dt.timedelta(seconds=2)),
              ("WARN", t0 + dt.timedelta(seconds=3)), ("ERROR", t0 + dt.timedelta(minutes=2))]
    df = spark.createDataFrame(events, "level string, ts timestamp")
    counts = sliding_counts(pane_counts(df, "ts", "level", 3), "level", 120, 3)
    got = {(r.window_end, r.level): r["count"] for r in counts.collect()}
    assert len(got) == 81
    def end(seconds: int) -> dt.datetime:
        return t0 + dt.timedelta(seconds=seconds)

    assert got[(end(3), "WARN")] == 2
    assert all(got[(end(s), "WARN")] == 3 for s in range(6, 121, 3))
    assert got[(end(123), "WARN")] == 1 and got[(end(123), "ERROR")] == 1
    assert all(got[(end(s), "ERROR")] == 1 for s in range(123, 241, 3))
    assert (end(126), "WARN") not in got and (end(243), "ERROR") not in got


def test_funnel_and_gaps(spark):
    chapters = spark.createDataFrame([(1, 7), (2, 7), (5, 8)], CHAPTERS)
    titles = spark.createDataFrame([(7, "Seven"), (9, "Nine")], COURSE_TITLES)
    views = spark.createDataFrame([(1, 2, None), (2, 2, None), (None, 2, None), (1, 2, None)],
                                  CHAPTER_VIEWS)
    funnel = {r.chapter_id: (r.position, r.viewers)
              for r in E.course_chapter_funnel(views, chapters).collect()}
    assert funnel == {1: (1, 0), 2: (2, 2), 5: (1, 0)}
    gaps = {r.course_id: r.gap for r in E.catalogue_gaps(chapters, titles).collect()}
    assert gaps == {8: "untitled", 9: "no_chapters"}


def test_chapter_view_counts_keep_anonymous_views(spark):
    views = spark.createDataFrame([(None, 4, None), (None, 4, None), (3, 4, None)], CHAPTER_VIEWS)
    assert [tuple(r) for r in E.chapter_view_counts(views).collect()] == [(4, 3, 1)]
    only_anonymous = spark.createDataFrame([(None, 5, None)], CHAPTER_VIEWS)
    assert [tuple(r) for r in E.chapter_view_counts(only_anonymous).collect()] == [(5, 1, 0)]


def test_views_by_month_use_written_month(spark):
    views = spark.createDataFrame(
        [(1, 1, "2026-01-31 23:59:59"), (1, 1, "2026-02-30 10:00:00"), (2, 1, "2026-1-5 10:00:00"),
         (None, 1, "2026-03-01 00:00:00"), (3, 1, None)], CHAPTER_VIEWS)
    chapters = spark.createDataFrame([(1, 10)], CHAPTERS)
    rows = sorted(tuple(r) for r in E.course_views_by_month(views, chapters).collect())
    assert rows == [(10, 1, 1, 1), (10, 3, 1, 0)]


def test_pass_rule_as_sql_function(spark, exams):
    from learnlytics.functions.exams import register_pass_rule

    name = register_pass_rule(spark, "has_passed_test")
    with_sql = X.with_pass_flag_sql(exams, name).select("passed").collect()
    with_column = X.with_pass_flag(exams).select("passed").collect()
    assert with_sql == with_column


def test_view_ingest_splits_every_row_once(spark):
    rows = [(1, 2, "2026-01-31 23:59:59"), (None, 2, "2026-01-31 23:59:59"),
            (1, 2, "2026-02-30 10:00:00"), (1, 2, "2026-1-5 10:00:00"), (1, 2, None),
            (1, 9, "2026-03-01 00:00:60"), (1, 9, "2026-03-01 00:00:59")]
    valid, invalid = E.split_valid_views(spark.createDataFrame(rows, CHAPTER_VIEWS))
    assert [tuple(r) for r in valid.collect()] == [
        (1, 2, dt.datetime(2026, 1, 31, 23, 59, 59)), (1, 9, dt.datetime(2026, 3, 1, 0, 0, 59))]
    assert invalid.count() == 5 and invalid.columns == ["user_id", "chapter_id", "date_and_time"]


def test_subject_year_filter_in_sql_equals_column_form(exams):
    sql_rows = X.filter_subject_year_sql(exams, "Modern Art", 2007).collect()
    assert sql_rows == X.filter_subject_year(exams, "Modern Art", 2007).collect()


def test_sql_over_view(spark, log_sample):
    from learnlytics.operators.relational import sql_over_view

    out = sql_over_view(log_sample, "logs_view",
                        "SELECT level, count(*) AS n FROM logs_view GROUP BY level ORDER BY level")
    assert [tuple(r) for r in out.collect()] == [("DEBUG", 1), ("ERROR", 2), ("INFO", 2)]
