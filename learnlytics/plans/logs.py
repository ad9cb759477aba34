"""Named batch log jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

The log export is read with its declared (level, datetime) text schema; raw log lines
with (line, received_at). The ``*_SQL`` constants state the same results in plain SQL for
an independent check in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.functions.logs import MONTH_NAMES
from learnlytics.operators import logs as L
from learnlytics.operators.relational import row_count
from learnlytics.sources.sinks import materialize
from learnlytics.sources.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_entries")


def log_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per level and month name, written to a result table."""
    return materialize(spark, L.month_pivot(_logs(spark, data_dir)), "log_month_pivot")


def log_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per level and month name, long form, calendar then level order."""
    return L.month_totals(_logs(spark, data_dir))


def log_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of entries in the log export."""
    return row_count(_logs(spark, data_dir))


def log_year_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per level, year and month."""
    return L.year_month_counts(_logs(spark, data_dir))


def log_unparsed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with an unreadable time, written to a quarantine table."""
    return materialize(spark, L.unparsed_entries(_logs(spark, data_dir)), "log_quarantine")


def log_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and share per level."""
    return L.level_share(_logs(spark, data_dir))


def log_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per level and hour of day."""
    return L.hourly_profile(_logs(spark, data_dir))



def log_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per level and day of the week."""
    return L.weekday_profile(_logs(spark, data_dir))

def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines per level (text before the first comma)."""
    return L.level_counts(read_table(spark, data_dir, "log_lines").select("line"), ",")


def log_error_bursts(spark: SparkSession, data_dir: str, threshold_sigmas: float = 3.0) -> DataFrame:
    """Hours whose WARN, ERROR and FATAL entries stand out (z-score above the threshold)."""
    return L.error_bursts(_logs(spark, data_dir), threshold_sigmas)


_READABLE = """
  regexp_full_match(datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
  AND try_strptime(regexp_replace(regexp_replace(datetime, 'Z$', ''), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
_PARTS = "string_split_regex(datetime, '[-T :Z]')"

_READABLE_LOGS = f"""
SELECT level, CAST({_PARTS}[1] AS INTEGER) AS y, CAST({_PARTS}[2] AS INTEGER) AS m,
       CAST({_PARTS}[4] AS INTEGER) AS h
FROM log_entries WHERE {_READABLE}
"""

LOG_MONTH_PIVOT_SQL = "SELECT level, " + ", ".join(
    f"CAST(count(CASE WHEN m = {i + 1} THEN 1 END) AS BIGINT) AS {name}"
    for i, name in enumerate(MONTH_NAMES)) + f"""
FROM (SELECT l.level, r.m FROM (SELECT DISTINCT level FROM log_entries) l
      LEFT JOIN ({_READABLE_LOGS}) r ON l.level = r.level)
GROUP BY level
"""

LOG_MONTH_TOTALS_SQL = "SELECT level, month, total FROM (SELECT level, m, (" + "[" + ", ".join(
    f"'{n}'" for n in MONTH_NAMES) + f"""])[m] AS month, count(*) AS total
FROM ({_READABLE_LOGS}) GROUP BY level, m) ORDER BY m, level
"""

LOG_ROW_COUNT_SQL = "SELECT count(*) AS count FROM log_entries"

LOG_YEAR_MONTH_COUNTS_SQL = f"""
SELECT level, y AS year, m AS month, count(*) AS entries FROM ({_READABLE_LOGS}) GROUP BY 1, 2, 3
"""

LOG_UNPARSED_ENTRIES_SQL = f"""
SELECT level, datetime FROM log_entries WHERE datetime IS NULL OR NOT ({_READABLE})
"""

LOG_LEVEL_SHARE_SQL = """
SELECT level, count(*) AS entries, count(*) / (SELECT count(*) FROM log_entries) AS share
FROM log_entries GROUP BY level
"""

LOG_HOURLY_PROFILE_SQL = f"""
SELECT level, h AS hour, count(*) AS entries FROM ({_READABLE_LOGS}) GROUP BY 1, 2
"""

LOG_WEEKDAY_PROFILE_SQL = f"""
SELECT level, CAST(isodow(d) AS INTEGER) AS weekday, dayname(d) AS day_name, count(*) AS entries
FROM (SELECT level, make_date(CAST({_PARTS}[1] AS INTEGER), CAST({_PARTS}[2] AS INTEGER),
                              CAST({_PARTS}[3] AS INTEGER)) AS d
      FROM log_entries WHERE {_READABLE})
GROUP BY 1, 2, 3
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT split_part(line, ',', 1) AS level, count(*) AS count FROM log_lines GROUP BY 1
"""


LOG_ERROR_BURSTS_SQL = f"""
WITH hourly AS (
  SELECT make_timestamp(y, m, CAST({_PARTS}[3] AS INTEGER), h, 0, 0) AS hour, count(*) AS entries,
         count(CASE WHEN level IN ('WARN', 'ERROR', 'FATAL') THEN 1 END) AS problems
  FROM (SELECT level, datetime, CAST({_PARTS}[1] AS INTEGER) AS y, CAST({_PARTS}[2] AS INTEGER) AS m,
               CAST({_PARTS}[4] AS INTEGER) AS h
        FROM log_entries WHERE {_READABLE})
  GROUP BY 1),
stats AS (SELECT avg(problems) AS mu, stddev_pop(problems) AS sd FROM hourly)
SELECT hour, entries, problems, (problems - mu) / sd AS z_score
FROM hourly, stats WHERE (problems - mu) / sd > 3.0
"""
