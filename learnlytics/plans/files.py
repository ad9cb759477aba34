"""The main jobs over raw export files instead of a folder of tables.

Subtitles and stop words come as plain text (one line per row), chapter views as
headerless CSV files matching a glob, the chapter and title catalogues as headerless
CSV, and the exam results and log export as CSV with a header. Each function reads its
files with declared schemas, runs the same operators as the table-based jobs, and
returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.functions.exams import register_pass_rule
from learnlytics.operators import engagement as E
from learnlytics.operators import exams as X
from learnlytics.operators import keywords as K
from learnlytics.operators import logs as L
from learnlytics.sources.tables import (
    CHAPTER_VIEWS,
    CHAPTERS,
    COURSE_TITLES,
    EXAM_RESULTS,
    LOG_ENTRIES,
    read_declared,
    scan_csv_glob,
    scan_csv_positional,
    scan_text,
)


def course_ranking_from_files(spark: SparkSession, views_glob: str, chapters_path: str,
                              titles_path: str, k: int = 40, inclusive: bool = False) -> DataFrame:
    """Top ``k`` titled courses by completion points from the raw CSV files."""
    views = scan_csv_glob(spark, views_glob, CHAPTER_VIEWS)
    chapters = scan_csv_positional(spark, chapters_path, CHAPTERS)
    titles = scan_csv_positional(spark, titles_path, COURSE_TITLES)
    return E.course_ranking(views, chapters, titles, k=k, inclusive=inclusive)


def top_keywords_from_files(spark: SparkSession, subtitles_path: str, stop_words_path: str,
                            k: int = 10) -> DataFrame:
    """The ``k`` most frequent meaningful words of subtitle text files."""
    lines = scan_text(spark, subtitles_path, "line")
    stops = scan_text(spark, stop_words_path, "word")
    return K.top_words(K.word_counts(K.meaningful_words(lines, stops)), k)


def exam_report_from_file(spark: SparkSession, results_path: str) -> DataFrame:
    """Score mean and deviation per subject and year from the exam CSV export."""
    return X.exam_report(read_declared(spark, results_path, EXAM_RESULTS, fmt="csv", header=True))


def exam_passed_from_file(spark: SparkSession, results_path: str) -> DataFrame:
    """Exam rows with the pass flag of the ``has_passed`` SQL function."""
    exams = read_declared(spark, results_path, EXAM_RESULTS, fmt="csv", header=True)
    return X.with_pass_flag_sql(exams, register_pass_rule(spark, "has_passed"))


def log_month_pivot_from_file(spark: SparkSession, log_path: str) -> DataFrame:
    """Entries per level and month name from the log CSV export."""
    return L.month_pivot(read_declared(spark, log_path, LOG_ENTRIES, fmt="csv", header=True))


def log_level_counts_from_file(spark: SparkSession, lines_path: str, sep: str = ":") -> DataFrame:
    """Raw log lines per level from a text file, the level ending at ``sep``."""
    return L.level_counts(scan_text(spark, lines_path, "line"), sep)
