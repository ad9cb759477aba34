"""Named exam jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

The exam export is read with its declared all-text schema. The ``*_SQL`` constants
state the same results in plain SQL for an independent check in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.functions.exams import register_pass_rule
from learnlytics.operators import exams as X
from learnlytics.operators.fair_scores import adjusted_scores
from learnlytics.sources.sinks import materialize
from learnlytics.sources.tables import read_table


def _exams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_results")


def exam_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score mean and deviation per subject, two columns per year, as a result table."""
    return materialize(spark, X.exam_report(_exams(spark, data_dir)), "exam_report")


def exam_center_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of every exam centre, one column for each subject in the results."""
    return materialize(spark, X.centre_report(_exams(spark, data_dir)), "exam_center_report")


def exam_passed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exam row with its pass flag, computed by the ``has_passed`` SQL function."""
    function = register_pass_rule(spark, "has_passed")
    return X.with_pass_flag_sql(_exams(spark, data_dir), function)


def modern_art_recent(spark: SparkSession, data_dir: str, subject: str = "Modern Art",
                      min_year: int = 2007) -> DataFrame:
    """Exam rows of one subject from ``min_year`` on."""
    return X.filter_subject_year(_exams(spark, data_dir), subject, min_year)


def exam_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct exam years, newest first."""
    return X.distinct_years(_exams(spark, data_dir))


def exam_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams, scored exams, mean and deviation per (subject, year)."""
    return X.score_stats(_exams(spark, data_dir), ["subject", "year"])


def exam_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per (subject, year), both present."""
    flagged = X.with_pass_flag(_exams(spark, data_dir)).where(
        F.col("subject").isNotNull() & F.col("year").isNotNull())
    return X.pass_rates(flagged, ["subject", "year"])


def exam_pass_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per subject and readable year with its change from the previous year."""
    return X.pass_rate_trend(_exams(spark, data_dir))


def exam_center_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass rate per exam centre."""
    flagged = X.with_pass_flag(_exams(spark, data_dir)).where(F.col("exam_center_id").isNotNull())
    return X.pass_rates(flagged, ["exam_center_id"])


def exam_center_subject_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each centre's pass rate per subject against the subject's rate, with a z-score."""
    return X.center_subject_effects(_exams(spark, data_dir))


def exam_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exams per (subject, grade)."""
    return X.grade_distribution(_exams(spark, data_dir))


def exam_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable exam rows with the reason, written to a quarantine table."""
    return materialize(spark, X.invalid_rows(_exams(spark, data_dir)), "exam_quarantine")


def approx_exam_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of counted scores per subject."""
    return X.score_quantiles(_exams(spark, data_dir))


def student_exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per student: exams, passed exams and mean counted score."""
    return X.student_summary(_exams(spark, data_dir))


def student_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each student's mean score corrected for how easy or hard the exams were."""
    return adjusted_scores(_exams(spark, data_dir))


_SCORE = ("CASE WHEN regexp_full_match(trim(score), '[0-9]+(\\.[0-9]+)?') "
          "THEN CAST(trim(score) AS DOUBLE) END")
_PASSED = ("CASE WHEN subject IS NULL OR grade IS NULL THEN NULL "
           "WHEN subject = 'Biology' THEN starts_with(grade, 'A') "
           "ELSE starts_with(grade, 'A') OR starts_with(grade, 'B') OR starts_with(grade, 'C') END")

EXAM_REPORT_SQL = "SELECT subject, " + ", ".join(
    f"CAST(round(CAST(avg(CASE WHEN year = '{y}' THEN s END) AS DECIMAL(38, 9)), 2) AS DOUBLE)"
    f" AS \"{y}_score_average\", "
    f"CAST(round(CAST(stddev_samp(CASE WHEN year = '{y}' THEN s END) AS DECIMAL(38, 9)), 2) AS DOUBLE)"
    f" AS \"{y}_score_standard_deviation\""
    for y in X.REPORT_YEARS) + f"""
FROM (SELECT subject, year, {_SCORE} AS s FROM exam_results
      WHERE year IN ({", ".join(f"'{y}'" for y in X.REPORT_YEARS)}))
GROUP BY subject
"""

EXAM_PASSED_SQL = f"""
SELECT student_id, exam_center_id, subject, year, quarter, score, grade, {_PASSED} AS passed
FROM exam_results
"""

MODERN_ART_RECENT_SQL = """
SELECT * FROM exam_results
WHERE subject = 'Modern Art' AND TRY_CAST(trim(year) AS INTEGER) >= 2007
"""

EXAM_YEARS_SQL = "SELECT DISTINCT year FROM exam_results ORDER BY year DESC NULLS LAST"

EXAM_SCORE_STATS_SQL = f"""
SELECT subject, year, count(*) AS exams, count(s) AS scored,
       avg(s) AS score_average, stddev_samp(s) AS score_stddev
FROM (SELECT subject, year, {_SCORE} AS s FROM exam_results) GROUP BY subject, year
"""

EXAM_PASS_RATES_SQL = f"""
SELECT subject, year, count(p) AS graded, count(CASE WHEN p THEN 1 END) AS passed,
       CASE WHEN count(p) > 0 THEN count(CASE WHEN p THEN 1 END) / count(p) END AS pass_rate
FROM (SELECT subject, year, {_PASSED} AS p FROM exam_results
      WHERE subject IS NOT NULL AND year IS NOT NULL)
GROUP BY subject, year
"""

EXAM_PASS_RATE_TREND_SQL = f"""
WITH rates AS (
  SELECT subject, CAST(year AS INTEGER) AS year, count(p) AS graded,
         count(CASE WHEN p THEN 1 END) / count(p) AS pass_rate
  FROM (SELECT subject, year, {_PASSED} AS p FROM exam_results
        WHERE subject IS NOT NULL AND regexp_full_match(year, '[0-9]{{4}}'))
  GROUP BY subject, year
  HAVING count(p) > 0)
SELECT subject, year, graded, pass_rate,
       lag(year) OVER (PARTITION BY subject ORDER BY year) AS previous_year,
       lag(pass_rate) OVER (PARTITION BY subject ORDER BY year) AS previous_pass_rate,
       pass_rate - lag(pass_rate) OVER (PARTITION BY subject ORDER BY year) AS change
FROM rates
"""

EXAM_CENTER_PASS_RATES_SQL = f"""
SELECT exam_center_id, count(p) AS graded, count(CASE WHEN p THEN 1 END) AS passed,
       CASE WHEN count(p) > 0 THEN count(CASE WHEN p THEN 1 END) / count(p) END AS pass_rate
FROM (SELECT exam_center_id, {_PASSED} AS p FROM exam_results WHERE exam_center_id IS NOT NULL)
GROUP BY exam_center_id
"""

EXAM_CENTER_SUBJECT_EFFECTS_SQL = f"""
WITH cells AS (
  SELECT exam_center_id, subject, count(p) AS graded, count(CASE WHEN p THEN 1 END) AS passed
  FROM (SELECT exam_center_id, subject, {_PASSED} AS p FROM exam_results
        WHERE exam_center_id IS NOT NULL AND subject IS NOT NULL)
  GROUP BY 1, 2 HAVING count(p) > 0),
subjects AS (SELECT subject, sum(passed) / sum(graded) AS p0 FROM cells GROUP BY subject)
SELECT c.exam_center_id, c.subject, c.graded, c.passed / c.graded AS pass_rate,
       s.p0 AS subject_pass_rate,
       CASE WHEN s.p0 * (1 - s.p0) > 0
            THEN (c.passed / c.graded - s.p0) / sqrt(s.p0 * (1 - s.p0) / c.graded) END AS z
FROM cells c JOIN subjects s ON c.subject = s.subject
"""

EXAM_GRADE_DISTRIBUTION_SQL = """
SELECT subject, grade, count(*) AS exams FROM exam_results GROUP BY subject, grade
"""

EXAM_INVALID_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN subject IS NULL THEN 'subject'
    WHEN year IS NULL OR NOT regexp_full_match(year, '[0-9]{4}') THEN 'year'
    WHEN score IS NULL OR NOT regexp_full_match(trim(score), '[0-9]+(\\.[0-9]+)?')
         OR CAST(trim(score) AS DOUBLE) > 100 THEN 'score'
    WHEN grade IS NULL THEN 'grade' END AS reason
  FROM exam_results) WHERE reason IS NOT NULL
"""

STUDENT_EXAM_SUMMARY_SQL = f"""
SELECT student_id, count(*) AS exams, count(CASE WHEN p THEN 1 END) AS passed, avg(s) AS score_average
FROM (SELECT student_id, {_PASSED} AS p, {_SCORE} AS s FROM exam_results) GROUP BY student_id
"""
