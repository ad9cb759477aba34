"""Exam results: score statistics, pivoted reports, pass rates and row quarantine.

Exam exports are all text. Scores are used only when, trimmed, they are a plain decimal
number; anything else ('ABS', empty, '1O0') is a missing score, never an error. All
aggregations are per small key sets (subject, year, centre, student) with map-side
partial aggregation, so skewed subjects (Math) only cost one larger partial row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.exams import (
    DECIMAL_PATTERN,
    YEAR_PATTERN,
    counted_score,
    exam_year,
    passed,
)
from learnlytics.operators.relational import pivot_discovered, pivot_fixed, round_measures

EXAM_COLUMNS = ["student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade"]
# The exam years of the report, in column order.
REPORT_YEARS = [str(y) for y in range(2005, 2017)]


def with_pass_flag(exams: DataFrame, name: str = "passed") -> DataFrame:
    """Every exam row with the subject-specific pass flag (NULL without subject or grade)."""
    return exams.withColumn(name, passed("subject", "grade"))


def with_pass_flag_sql(exams: DataFrame, function: str = "has_passed",
                       name: str = "passed") -> DataFrame:
    """Every exam row with the pass flag computed by the registered SQL function."""
    return exams.withColumn(name, F.call_function(function, F.col("grade"), F.col("subject")))


def score_stats(exams: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: exams, scored exams, mean and sample deviation of the counted scores."""
    scored = exams.withColumn("_score", counted_score("score"))
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("exams"),
        F.count("_score").alias("scored"),
        F.avg("_score").alias("score_average"),
        F.stddev_samp("_score").alias("score_stddev"))


def exam_report(exams: DataFrame, years: Sequence[str] = tuple(REPORT_YEARS),
                scale: int = 2) -> DataFrame:
    """One row per subject, two columns per year: rounded mean and sample deviation.

    Only rows whose year is one of ``years`` count, so the columns are fixed and no job
    is needed to discover pivot values.
    """
    scored = (exams.where(F.col("year").isin(list(years)))
              .withColumn("_score", counted_score("score")))
    pivoted = pivot_fixed(scored, "subject", "year", list(years),
                          F.avg("_score").alias("score_average"),
                          F.stddev_samp("_score").alias("score_standard_deviation"))
    columns = ["subject"]
    for y in years:
        columns += [f"{y}_score_average", f"{y}_score_standard_deviation"]
    return round_measures(pivoted.select(*columns), columns[1:], scale)


def centre_report(exams: DataFrame) -> DataFrame:
    """One row per exam centre with the mean counted score in a column per subject found.

    Subjects are trimmed and written in title case, so spellings of one subject share a
    column; rows without a subject are left out. A centre without a counted score in a
    subject has NULL there.
    """
    scored = exams.where(F.col("subject").isNotNull()).select(
        "exam_center_id", F.initcap(F.trim("subject")).alias("subject"),
        counted_score("score").alias("_score"))
    return pivot_discovered(scored, "exam_center_id", "subject", F.avg("_score"))


def filter_subject_year_sql(exams: DataFrame, subject: str = "Modern Art",
                            min_year: int = 2007) -> DataFrame:
    """The subject and year filter written as SQL over a temporary view."""
    query = ("SELECT * FROM exam_rows WHERE subject = :subject "
             "AND try_cast(trim(year) AS INT) >= :min_year")
    exams.createOrReplaceTempView("exam_rows")
    return exams.sparkSession.sql(query, args={"subject": subject, "min_year": int(min_year)})


def filter_subject_year(exams: DataFrame, subject: str = "Modern Art", min_year: int = 2007) -> DataFrame:
    """Rows of one subject (exact text) whose year, as a number, is at least ``min_year``."""
    return exams.where((F.col("subject") == subject) & (exam_year("year") >= int(min_year)))


def distinct_years(exams: DataFrame) -> DataFrame:
    """Distinct year texts, newest first, NULL last."""
    return exams.select("year").distinct().orderBy(F.col("year").desc_nulls_last())


def pass_rates(flagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: graded rows, passed rows and their ratio (NULL when nothing was graded)."""
    counts = flagged.groupBy(*keys).agg(
        F.count("passed").alias("graded"),
        F.count_if(F.col("passed")).cast("long").alias("passed"))
    return counts.withColumn(
        "pass_rate", F.when(F.col("graded") > 0, F.col("passed") / F.col("graded")))


def grade_distribution(exams: DataFrame) -> DataFrame:
    """Exams per (subject, grade), NULL being a value of its own."""
    return exams.groupBy("subject", "grade").agg(F.count(F.lit(1)).alias("exams"))


def invalid_rows(exams: DataFrame) -> DataFrame:
    """Rows that cannot be used, with the first failing check as ``reason``."""
    score = F.trim(F.col("score"))
    score_value = F.when(score.rlike(DECIMAL_PATTERN), score.try_cast("double"))
    reason = (F.when(F.col("subject").isNull(), F.lit("subject"))
              .when(~F.coalesce(F.col("year").rlike(YEAR_PATTERN), F.lit(False)), F.lit("year"))
              .when(score_value.isNull() | (score_value < 0) | (score_value > 100), F.lit("score"))
              .when(F.col("grade").isNull(), F.lit("grade")))
    return (exams.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*EXAM_COLUMNS, "reason"))


def score_quantiles(exams: DataFrame, accuracy: int = 10_000,
                    targets: Sequence[float] = (0.5, 0.9)) -> DataFrame:
    """Per non-NULL subject: counted scores and approximate quantiles ``p50``, ``p90``.

    Pass 1 keeps a bounded ``percentile_approx`` sketch per subject (merged across
    tasks) and reads a few candidate values around each target from it. Pass 2 counts,
    per subject, the scores at or below each candidate, and keeps the candidate whose
    rank is closest to ``target x n``. Scores repeat a lot, and the smallest value
    reaching a rank can sit many ranks past the target while the value below it is
    close; the second pass sees that.
    """
    scored = (exams.where(F.col("subject").isNotNull())
              .withColumn("_score", counted_score("score"))
              .where(F.col("_score").isNotNull())
              .select("subject", "_score"))
    offsets = (-0.0099, -0.005, 0.0, 0.005)
    probes = [min(max(q + d, 0.0), 1.0) for q in targets for d in offsets]
    sketch = (scored.groupBy("subject")
              .agg(F.count(F.lit(1)).alias("scored"),
                   F.percentile_approx("_score", probes, accuracy).alias("_c")))
    # One sketch row per subject; adaptive execution broadcasts it once its size is known.
    ranks = scored.join(sketch, "subject").groupBy("subject", "scored", "_c").agg(
        *[F.sum(F.when(F.col("_score") <= F.col("_c")[i], 1).otherwise(0)).alias(f"_r{i}")
          for i in range(len(probes))])
    columns = []
    for t, q in enumerate(targets):
        best_value, best_gap = None, None
        for j in range(len(offsets)):
            i = t * len(offsets) + j
            gap = F.abs(F.col(f"_r{i}") - F.lit(q) * F.col("scored"))
            value = F.col("_c")[i]
            if best_value is None:
                best_value, best_gap = value, gap
            else:
                better = gap < best_gap
                best_value = F.when(better, value).otherwise(best_value)
                best_gap = F.when(better, gap).otherwise(best_gap)
        columns.append(best_value.alias(f"p{int(round(q * 100))}"))
    return ranks.select("subject", "scored", *columns)


def student_summary(exams: DataFrame) -> DataFrame:
    """Per student: exams, passed exams and mean counted score."""
    flagged = with_pass_flag(exams).withColumn("_score", counted_score("score"))
    return flagged.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("exams"),
        F.count_if(F.col("passed")).cast("long").alias("passed"),
        F.avg("_score").alias("score_average"))


def pass_rate_trend(exams: DataFrame) -> DataFrame:
    """Year-over-year change of each subject's pass rate.

    Only rows with a subject and a four-digit year count; a (subject, year) appears when
    at least one of its exams was graded. One row per such pair: subject, year (int),
    graded, pass_rate, previous_year (the subject's latest earlier year with a rate),
    previous_pass_rate and change (pass_rate - previous_pass_rate); the previous
    columns are NULL for a subject's first year. The lag runs over the aggregated rates,
    one row per year of a subject, so a skewed subject costs no more than any other.
    """
    flagged = (with_pass_flag(exams)
               .where(F.col("subject").isNotNull() & F.col("year").rlike(YEAR_PATTERN))
               .withColumn("year", F.col("year").cast("int")))
    rates = pass_rates(flagged, ["subject", "year"]).where(F.col("graded") > 0)
    in_subject = Window.partitionBy("subject").orderBy("year")
    return (rates
            .withColumn("previous_year", F.lag("year").over(in_subject))
            .withColumn("previous_pass_rate", F.lag("pass_rate").over(in_subject))
            .select("subject", "year", "graded", "pass_rate", "previous_year",
                    "previous_pass_rate",
                    (F.col("pass_rate") - F.col("previous_pass_rate")).alias("change")))


def center_subject_effects(exams: DataFrame) -> DataFrame:
    """Pass rate of each exam centre in each subject against the subject's overall rate.

    One row per (exam_center_id, subject), both present, with a graded exam: graded,
    pass_rate, subject_pass_rate (over all centres) and z, the binomial z-score
    (pass_rate - subject_pass_rate) / sqrt(subject_pass_rate (1 - subject_pass_rate) /
    graded); z is NULL when the subject's rate is 0 or 1. The subject rates are summed
    from the per-centre counts (one row per centre and subject) by a window over the
    subject, so the table is scanned once and a window partition holds at most one row
    per centre.
    """
    flagged = with_pass_flag(exams).where(
        F.col("exam_center_id").isNotNull() & F.col("subject").isNotNull())
    cells = pass_rates(flagged, ["exam_center_id", "subject"]).where(F.col("graded") > 0)
    in_subject = Window.partitionBy("subject")
    subject_rate = F.sum("passed").over(in_subject) / F.sum("graded").over(in_subject)
    p0 = F.col("subject_pass_rate")
    spread = F.sqrt(p0 * (1 - p0) / F.col("graded"))
    return (cells.withColumn("subject_pass_rate", subject_rate)
            .select("exam_center_id", "subject", "graded", "pass_rate", "subject_pass_rate",
                    F.when(spread > 0, (F.col("pass_rate") - p0) / spread).alias("z")))
