"""Named engagement jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads its inputs with declared schemas. Jobs whose result is a report (the
rankings) write it to a result table below ``spark.checkpoint.dir`` and return a reader
over that table. The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import audience as A
from learnlytics.operators import course_paths as P
from learnlytics.operators import coviewing as C
from learnlytics.operators import engagement as E
from learnlytics.operators import keywords as K
from learnlytics.operators import models as M
from learnlytics.operators.course_profiles import course_profiles as profiles
from learnlytics.operators.return_forecast import monthly_habits, return_forecast
from learnlytics.plans.keywords import COURSE_TOP_KEYWORDS_SQL
from learnlytics.session import new_run_path
from learnlytics.sources.sinks import materialize, write_result
from learnlytics.sources.tables import read_table


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapter_views")


def _chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chapters")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "course_titles")


def course_ranking(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Top ``k`` titled courses by summed completion points, written to a result table."""
    ranking = E.course_ranking(_views(spark, data_dir), _chapters(spark, data_dir),
                               _titles(spark, data_dir), k=k)
    return materialize(spark, ranking, "course_ranking",
                       order_by=[F.desc("score"), F.asc("course_id")])


def course_ranking_inclusive(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """The course ranking with continuous point bands (25, 50 and 90 percent score)."""
    ranking = E.course_ranking(_views(spark, data_dir), _chapters(spark, data_dir),
                               _titles(spark, data_dir), k=k, inclusive=True)
    return materialize(spark, ranking, "course_ranking_inclusive",
                       order_by=[F.desc("score"), F.asc("course_id")])


def course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion score of every viewed catalogued course, titled or not."""
    progress = E.user_course_progress(_views(spark, data_dir), _chapters(spark, data_dir))
    return E.course_scores(progress)


def user_course_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (course, user): watched, total, percent and points."""
    return E.user_course_progress(_views(spark, data_dir), _chapters(spark, data_dir))


def chapters_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chapters per catalogued course."""
    return E.chapters_per_course(_chapters(spark, data_dir))


def distinct_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, chapter) pairs of known users."""
    return E.distinct_views(_views(spark, data_dir))


def views_with_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view of a catalogued chapter with its course."""
    joined = E.views_with_course(_views(spark, data_dir), _chapters(spark, data_dir))
    return joined.select("user_id", "chapter_id", "date_and_time", "course_id")


def orphan_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and viewers per chapter id missing from the catalogue."""
    return E.orphan_chapter_views(_views(spark, data_dir), _chapters(spark, data_dir))


def course_completion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: viewers, completers and mean completion percent."""
    progress = E.user_course_progress(_views(spark, data_dir), _chapters(spark, data_dir))
    return E.course_completion_summary(progress)


def course_chapter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers of each catalogued chapter, in catalogue order per course."""
    return E.course_chapter_funnel(_views(spark, data_dir), _chapters(spark, data_dir))


def user_completion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: courses started and completed."""
    progress = E.user_course_progress(_views(spark, data_dir), _chapters(spark, data_dir))
    return E.user_completion_counts(progress)


def course_views_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly views and distinct viewers per course."""
    return E.course_views_by_month(_views(spark, data_dir), _chapters(spark, data_dir))


def catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untitled courses and titled courses without chapters."""
    return E.catalogue_gaps(_chapters(spark, data_dir), _titles(spark, data_dir))


def chapter_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw views and distinct viewers per chapter id."""
    return E.chapter_view_counts(_views(spark, data_dir))


def course_coviewing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course pairs with the number of viewers who watched both."""
    viewers = materialize(spark, C.course_viewers(
        _views(spark, data_dir), _chapters(spark, data_dir)), "course_viewers")
    return C.coviewing_pairs(viewers)


def course_coview_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of every viewed course in the co-viewing graph."""
    viewers = materialize(spark, C.course_viewers(
        _views(spark, data_dir), _chapters(spark, data_dir)), "course_viewers")
    vertices = viewers.select("course_id").distinct()
    ranks = C.weighted_pagerank(vertices, C.coviewing_pairs(viewers))
    return materialize(spark, ranks, "course_coview_rank")


def approx_course_viewers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct known viewers per course (HyperLogLog++ sketches)."""
    attached = E.views_with_course(
        E.known_viewer_views(_views(spark, data_dir)).select("user_id", "chapter_id"),
        _chapters(spark, data_dir))
    return attached.groupBy("course_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_viewers"))


def course_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` courses each viewer has not started, scored by co-viewing.

    Item-to-item scoring on shared viewers; on held-out started courses it finds as many
    as ranking by popularity and more than implicit-feedback ALS
    (``operators.models.course_recommendations``), which stays available.
    """
    viewers = materialize(spark, C.course_viewers(
        _views(spark, data_dir), _chapters(spark, data_dir)), "course_viewers")
    return C.coviewing_recommendations(viewers, C.coviewing_pairs(viewers), k=k)


def course_completion_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion probability of every (course, user) from the user's first three views."""
    features = M.first_view_features(_views(spark, data_dir), _chapters(spark, data_dir))
    return M.completion_predictor(features)


def ingest_chapter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed views of known users with readable times; other rows go to a quarantine table.

    Both tables are written below one run folder (``views`` and ``quarantine``); the
    typed views table is returned.
    """
    root = new_run_path(spark, "ingest_chapter_views")
    valid, invalid = E.split_valid_views(_views(spark, data_dir))
    write_result(invalid, f"{root}/quarantine")
    write_result(valid, f"{root}/views")
    return spark.read.schema(valid.schema).parquet(f"{root}/views")


def course_watch_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per user: views separated by at most ``gap_minutes``."""
    return E.watch_sessions(_views(spark, data_dir), gap_minutes)


def course_dropoff_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers who stop at each chapter: their furthest chapter watched in the course."""
    return E.course_dropoff(_views(spark, data_dir), _chapters(spark, data_dir))


def course_rewatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each course's views by known viewers that rewatch a chapter."""
    return E.course_rewatch_rates(_views(spark, data_dir), _chapters(spark, data_dir))


def course_time_to_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours completers took from their first view of a course to its last new chapter."""
    return E.time_to_complete(_views(spark, data_dir), _chapters(spark, data_dir))


def active_viewers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active viewers of every calendar day."""
    return E.active_viewers(_views(spark, data_dir))


def course_next_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which course viewers start next after starting a given one, with shares."""
    return E.next_courses(_views(spark, data_dir), _chapters(spark, data_dir))


def frequent_course_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of two or more courses in which at least 1 % of the viewers start them."""
    histories = materialize(spark, P.course_histories(_views(spark, data_dir), _chapters(spark, data_dir)),
                            "course_histories")
    return materialize(spark, P.frequent_paths(histories), "frequent_course_paths")


def course_audience_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers of each course over every span of months, from stored daily summaries."""
    daily = materialize(spark, A.daily_viewers(_views(spark, data_dir), _chapters(spark, data_dir)),
                        "daily_viewers")
    return A.month_spans(daily)


def course_payout_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's viewers divided among the courses that they watched."""
    return E.monthly_attention(_views(spark, data_dir), _chapters(spark, data_dir))


def course_profiles(spark: SparkSession, data_dir: str, tags: int = 10) -> DataFrame:
    """The public catalogue: everything known of each course in one row, written to a result table."""
    chapters, lines = _chapters(spark, data_dir), read_table(spark, data_dir, "subtitle_lines")
    words = K.meaningful_words(lines, read_table(spark, data_dir, "boring_words"), ("course_id",))
    keywords = K.top_words_per_group(K.word_counts(words, ["course_id"]), ["course_id"], tags)
    progress = E.user_course_progress(_views(spark, data_dir), chapters)
    return materialize(spark, profiles(chapters, _titles(spark, data_dir), progress, keywords, lines), "course_profiles")


def viewer_return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each viewer of the last two months is to watch again in the month after."""
    return return_forecast(materialize(spark, monthly_habits(_views(spark, data_dir)), "monthly_habits"))


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention: share of each first-view month's viewers active later."""
    return E.viewer_retention(_views(spark, data_dir))


# Per-user progress in SQL; the points use strict bands on a truncated percentage.
USER_COURSE_PROGRESS_SQL = """
WITH pairs AS (
  SELECT DISTINCT v.user_id, v.chapter_id, c.course_id
  FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL),
totals AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id),
watched AS (SELECT course_id, user_id, count(*) AS watched FROM pairs GROUP BY course_id, user_id),
pct AS (
  SELECT w.course_id, w.user_id, w.watched, t.total,
         CAST((w.watched * 100) // t.total AS INTEGER) AS percent
  FROM watched w JOIN totals t ON w.course_id = t.course_id)
SELECT course_id, user_id, watched, total, percent,
       CAST(CASE WHEN percent > 90 THEN 10
                 WHEN percent > 50 AND percent < 90 THEN 4
                 WHEN percent > 25 AND percent < 50 THEN 2
                 ELSE 0 END AS INTEGER) AS points
FROM pct
"""

COURSE_SCORES_SQL = f"""
SELECT course_id, CAST(sum(points) AS BIGINT) AS score
FROM ({USER_COURSE_PROGRESS_SQL}) p GROUP BY course_id
"""

COURSE_RANKING_SQL = f"""
SELECT s.course_id, t.title, s.score
FROM ({COURSE_SCORES_SQL}) s JOIN course_titles t ON s.course_id = t.course_id
ORDER BY s.score DESC, s.course_id ASC LIMIT 40
"""

COURSE_RANKING_INCLUSIVE_SQL = COURSE_RANKING_SQL.replace(
    "WHEN percent > 50 AND percent < 90 THEN 4", "WHEN percent >= 50 THEN 4").replace(
    "WHEN percent > 25 AND percent < 50 THEN 2", "WHEN percent >= 25 THEN 2")

CHAPTERS_PER_COURSE_SQL = """
SELECT course_id, count(*) AS chapters FROM chapters GROUP BY course_id
"""

DISTINCT_CHAPTER_VIEWS_SQL = """
SELECT DISTINCT user_id, chapter_id FROM chapter_views WHERE user_id IS NOT NULL
"""

VIEWS_WITH_COURSE_SQL = """
SELECT v.user_id, v.chapter_id, v.date_and_time, c.course_id
FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
"""

ORPHAN_CHAPTER_VIEWS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views WHERE chapter_id NOT IN (SELECT chapter_id FROM chapters)
GROUP BY chapter_id
"""

COURSE_COMPLETION_SUMMARY_SQL = f"""
SELECT course_id, count(*) AS viewers,
       CAST(sum(CASE WHEN watched = total THEN 1 ELSE 0 END) AS BIGINT) AS completers,
       avg(percent) AS avg_percent
FROM ({USER_COURSE_PROGRESS_SQL}) p GROUP BY course_id
"""

COURSE_CHAPTER_FUNNEL_SQL = """
SELECT c.course_id, c.chapter_id,
       CAST(row_number() OVER (PARTITION BY c.course_id ORDER BY c.chapter_id) AS INTEGER) AS position,
       (SELECT count(DISTINCT v.user_id) FROM chapter_views v WHERE v.chapter_id = c.chapter_id) AS viewers
FROM chapters c
"""

USER_COMPLETION_COUNTS_SQL = f"""
SELECT user_id, count(*) AS courses_started,
       CAST(sum(CASE WHEN watched = total THEN 1 ELSE 0 END) AS BIGINT) AS courses_completed
FROM ({USER_COURSE_PROGRESS_SQL}) p GROUP BY user_id
"""

COURSE_VIEWS_BY_MONTH_SQL = """
SELECT c.course_id, CAST(substr(v.date_and_time, 6, 2) AS INTEGER) AS month,
       count(*) AS views, count(DISTINCT v.user_id) AS viewers
FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
WHERE regexp_full_match(v.date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1, 2
"""

CATALOGUE_GAPS_SQL = """
SELECT course_id, 'untitled' AS gap FROM (SELECT DISTINCT course_id FROM chapters)
WHERE course_id NOT IN (SELECT course_id FROM course_titles)
UNION ALL
SELECT course_id, 'no_chapters' AS gap FROM (SELECT DISTINCT course_id FROM course_titles)
WHERE course_id NOT IN (SELECT course_id FROM chapters)
"""

CHAPTER_VIEW_COUNTS_SQL = """
SELECT chapter_id, count(*) AS views, count(DISTINCT user_id) AS viewers
FROM chapter_views GROUP BY chapter_id
"""

COURSE_COVIEWING_PAIRS_SQL = """
WITH uc AS (
  SELECT DISTINCT v.user_id, c.course_id
  FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL)
SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_viewers
FROM uc a JOIN uc b ON a.user_id = b.user_id AND a.course_id < b.course_id
GROUP BY 1, 2
"""

INGEST_CHAPTER_VIEWS_SQL = """
SELECT user_id, chapter_id, strptime(date_and_time, '%Y-%m-%d %H:%M:%S') AS viewed_at
FROM chapter_views
WHERE user_id IS NOT NULL
  AND regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

COURSE_WATCH_SESSIONS_SQL = """
WITH timed AS (
  SELECT user_id, chapter_id, CAST(epoch(strptime(date_and_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS t
  FROM chapter_views
  WHERE user_id IS NOT NULL
    AND regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
steps AS (SELECT DISTINCT user_id, t FROM timed),
marked AS (
  SELECT user_id, t,
         CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
                OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800 THEN 1 ELSE 0 END AS s
  FROM steps),
numbered AS (
  SELECT user_id, t, sum(s) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT v.user_id, CAST(n.session AS BIGINT) AS session,
       to_timestamp(min(v.t))::TIMESTAMP AS session_start, to_timestamp(max(v.t))::TIMESTAMP AS session_end,
       count(*) AS views, count(DISTINCT v.chapter_id) AS chapters
FROM timed v JOIN numbered n ON v.user_id = n.user_id AND v.t = n.t
GROUP BY v.user_id, n.session
"""

COURSE_DROPOFF_POINTS_SQL = """
WITH positions AS (
  SELECT course_id, chapter_id,
         CAST(row_number() OVER (PARTITION BY course_id ORDER BY chapter_id) AS INTEGER) AS position
  FROM chapters),
furthest AS (
  SELECT p.course_id, v.user_id, max(p.position) AS position
  FROM chapter_views v JOIN positions p ON v.chapter_id = p.chapter_id
  WHERE v.user_id IS NOT NULL GROUP BY 1, 2),
stopped AS (SELECT course_id, position, count(*) AS stopped FROM furthest GROUP BY 1, 2)
SELECT p.course_id, p.chapter_id, p.position, coalesce(s.stopped, 0) AS stopped
FROM positions p LEFT JOIN stopped s ON p.course_id = s.course_id AND p.position = s.position
"""

COURSE_REWATCH_RATES_SQL = """
WITH pairs AS (
  SELECT user_id, chapter_id, count(*) AS n FROM chapter_views
  WHERE user_id IS NOT NULL GROUP BY user_id, chapter_id)
SELECT c.course_id, CAST(sum(p.n) AS BIGINT) AS views, count(*) AS distinct_pairs,
       CAST(sum(p.n) - count(*) AS BIGINT) AS rewatches,
       (sum(p.n) - count(*)) / sum(p.n) AS rewatch_share
FROM pairs p JOIN chapters c ON p.chapter_id = c.chapter_id
GROUP BY c.course_id
"""

COURSE_TIME_TO_COMPLETE_SQL = """
WITH timed AS (
  SELECT v.user_id, v.chapter_id, c.course_id,
         epoch(strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL
    AND regexp_full_match(v.date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
firsts AS (SELECT course_id, user_id, chapter_id, min(t) AS t FROM timed GROUP BY 1, 2, 3),
per_user AS (
  SELECT course_id, user_id, count(*) AS watched, max(t) - min(t) AS secs
  FROM firsts GROUP BY 1, 2),
totals AS (SELECT course_id, count(*) AS total FROM chapters GROUP BY course_id)
SELECT p.course_id, count(*) AS completers, avg(p.secs / 3600.0) AS mean_hours,
       max(p.secs / 3600.0) AS longest_hours
FROM per_user p JOIN totals t ON p.course_id = t.course_id
WHERE p.watched = t.total
GROUP BY p.course_id
"""

# Cohort retention in SQL: months as year * 12 + month - 1, cohorts from the first month.
VIEWER_RETENTION_SQL = """
WITH timed AS (
  SELECT user_id, strptime(date_and_time, '%Y-%m-%d %H:%M:%S') AS t
  FROM chapter_views
  WHERE user_id IS NOT NULL
    AND regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
active AS (SELECT DISTINCT user_id, year(t) * 12 + month(t) - 1 AS ym FROM timed),
cohorts AS (SELECT user_id, min(ym) AS first_ym FROM active GROUP BY user_id),
cells AS (
  SELECT c.first_ym, a.ym - c.first_ym AS months_since, count(*) AS active_viewers
  FROM active a JOIN cohorts c ON a.user_id = c.user_id
  GROUP BY 1, 2),
sized AS (
  SELECT x.*, (SELECT y.active_viewers FROM cells y
               WHERE y.first_ym = x.first_ym AND y.months_since = 0) AS cohort_size
  FROM cells x)
SELECT make_date(CAST(first_ym // 12 AS INTEGER), CAST(first_ym % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since,
       CAST(active_viewers AS BIGINT) AS active_viewers,
       CAST(cohort_size AS BIGINT) AS cohort_size,
       active_viewers / cohort_size AS retention
FROM sized
"""

# Every calendar day is joined to the active days of its last 30.
ACTIVE_VIEWERS_BY_DAY_SQL = """
WITH days AS (
  SELECT DISTINCT user_id, CAST(try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM chapter_views
  WHERE user_id IS NOT NULL
    AND regexp_full_match(date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM days), (SELECT max(day) FROM days),
                                     INTERVAL 1 DAY)) AS DATE) AS day)
SELECT c.day, count(DISTINCT CASE WHEN d.day = c.day THEN d.user_id END) AS daily,
       count(DISTINCT CASE WHEN d.day > c.day - 7 THEN d.user_id END) AS weekly,
       count(DISTINCT d.user_id) AS monthly
FROM calendar c LEFT JOIN days d ON d.day > c.day - 30 AND d.day <= c.day
GROUP BY c.day
"""

COURSE_NEXT_STEPS_SQL = """
WITH starts AS (
  SELECT v.user_id, c.course_id, min(try_strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S')) AS started
  FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL
    AND regexp_full_match(v.date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2),
steps AS (
  SELECT course_id, lead(course_id) OVER (PARTITION BY user_id ORDER BY started, course_id) AS next_course_id
  FROM starts),
counts AS (SELECT course_id, next_course_id, count(*) AS viewers FROM steps GROUP BY 1, 2)
SELECT course_id, next_course_id, viewers,
       viewers / sum(viewers) OVER (PARTITION BY course_id) AS share
FROM counts
"""

COURSE_PAYOUT_SHARES_SQL = """
WITH watched AS (
  SELECT DISTINCT date_trunc('month', try_strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S')) AS m,
         v.user_id, c.course_id, v.chapter_id
  FROM chapter_views v JOIN chapters c ON v.chapter_id = c.chapter_id
  WHERE v.user_id IS NOT NULL
    AND regexp_full_match(v.date_and_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(v.date_and_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
totals AS (SELECT m, user_id, count(*) AS total FROM watched GROUP BY 1, 2)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, course_id,
       count(DISTINCT user_id) AS viewers, sum(1 / total) AS units,
       sum(1 / total) / (SELECT count(*) FROM totals t WHERE t.m = w.m) AS share
FROM watched w JOIN totals USING (m, user_id) GROUP BY m, course_id
"""

COURSE_PROFILES_SQL = f"""
SELECT course_id, t.title, coalesce(c.chapters, 0) AS chapters, coalesce(p.viewers, 0) AS viewers,
       coalesce(p.completers, 0) AS completers, coalesce(s.score, 0) AS score,
       coalesce(k.tags, []) AS tags, coalesce(l.languages, []) AS languages
FROM (SELECT course_id FROM chapters UNION SELECT course_id FROM course_titles)
LEFT JOIN course_titles t USING (course_id)
LEFT JOIN ({CHAPTERS_PER_COURSE_SQL}) c USING (course_id)
LEFT JOIN ({COURSE_COMPLETION_SUMMARY_SQL}) p USING (course_id)
LEFT JOIN ({COURSE_SCORES_SQL}) s USING (course_id)
LEFT JOIN (SELECT course_id, list(word ORDER BY rank) AS tags
           FROM ({COURSE_TOP_KEYWORDS_SQL}) GROUP BY course_id) k USING (course_id)
LEFT JOIN (SELECT course_id, list(DISTINCT lang ORDER BY lang) FILTER (lang IS NOT NULL) AS languages
           FROM subtitle_lines GROUP BY course_id) l USING (course_id)
"""
