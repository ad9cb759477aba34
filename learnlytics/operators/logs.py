"""Batch log summaries: entries per level by month, year-month and hour; level shares.

Entries whose time text is not readable (see ``functions.logs``) are kept out of the
time-based counts and can be quarantined with ``unparsed_entries``. Levels are compared
exactly, so 'warn' and 'WARN' are different levels. Every count is a grouped count with
map-side partial aggregation; the level mix is heavily skewed (half DEBUG), which
partial aggregation absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.logs import (
    MONTH_NAMES,
    extract_level,
    is_readable_log_time,
    log_time_field,
    month_name,
    parse_log_datetime,
)
from learnlytics.operators.relational import calendar_order, count_by_key, fill_missing, pivot_fixed
from learnlytics.session import new_run_path


def with_log_time(logs: DataFrame, text: str = "datetime") -> DataFrame:
    """Logs with ``_t``: the parsed (year, month, day, hour, ts) struct, NULL if unreadable."""
    return logs.withColumn("_t", parse_log_datetime(text))


# English day names in ISO order, Monday first.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def readable(logs: DataFrame, text: str = "datetime") -> DataFrame:
    """Entries with a readable time, with ``year``, ``month`` and ``hour`` as written.

    The full validity check runs once, as a filter; the fields come from one split.
    """
    ok = logs.where(is_readable_log_time(text))
    return ok.select("level", *[log_time_field(text, f).alias(f) for f in ("year", "month", "hour")])


def with_month(logs: DataFrame) -> DataFrame:
    """Readable-time entries with the English ``month`` name and ``month_number``."""
    return (readable(logs).withColumnRenamed("month", "month_number")
            .withColumn("month", month_name("month_number")))


def month_pivot(logs: DataFrame) -> DataFrame:
    """One row per level, one column per month name (years merged), empty cells 0.

    Every level appears, even one whose entries are all unreadable.
    """
    labelled = logs.select("level", F.when(is_readable_log_time("datetime"),
                                           log_time_field("datetime", "month")).alias("_m"))
    pivoted = pivot_fixed(labelled, "level", "_m", list(range(1, 13)))
    named = pivoted.select("level", *[F.col(str(i + 1)).alias(name)
                                      for i, name in enumerate(MONTH_NAMES)])
    return fill_missing(named, 0, MONTH_NAMES)


def month_totals(logs: DataFrame) -> DataFrame:
    """(level, month name, total) in calendar order, then level order."""
    counts = (with_month(logs).groupBy("level", "month_number", "month")
              .agg(F.count(F.lit(1)).alias("total")))
    return calendar_order(counts, "month_number", ("level",)).select("level", "month", "total")


def year_month_counts(logs: DataFrame) -> DataFrame:
    """Entries per level, year and month of readable entries."""
    return readable(logs).groupBy("level", "year", "month").agg(F.count(F.lit(1)).alias("entries"))


def hourly_profile(logs: DataFrame) -> DataFrame:
    """Entries per level and hour of day (as written) of readable entries."""
    return readable(logs).groupBy("level", "hour").agg(F.count(F.lit(1)).alias("entries"))



def weekday_profile(logs: DataFrame) -> DataFrame:
    """Entries per level and day of the week of readable entries, by the written date.

    ``weekday`` is the ISO number (1 Monday to 7 Sunday) and ``day_name`` its English
    name. The readability check runs once as a filter; the date comes from one split.
    """
    ok = logs.where(is_readable_log_time("datetime"))
    day = F.make_date(*[log_time_field("datetime", f) for f in ("year", "month", "day")])
    dated = ok.select("level", (F.weekday(day) + 1).alias("weekday"))
    counts = dated.groupBy("level", "weekday").agg(F.count(F.lit(1)).alias("entries"))
    names = F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), F.col("weekday"))
    return counts.select("level", "weekday", names.alias("day_name"), "entries")

def unparsed_entries(logs: DataFrame) -> DataFrame:
    """Entries whose time cannot be read, unchanged."""
    return logs.where(~is_readable_log_time("datetime")).select("level", "datetime")


def level_share(logs: DataFrame) -> DataFrame:
    """Entries per level and their share of all entries.

    The total is summed over the per-level counts (one row per level), not the raw rows.
    """
    per_level = count_by_key(logs, "level", name="entries")
    everything = Window.partitionBy()
    return per_level.withColumn("share", F.col("entries") / F.sum("entries").over(everything))


def level_counts(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Raw log lines per level, the level being the text before the first ``sep``."""
    return count_by_key(lines.withColumn("level", extract_level("line", sep)), "level")


# Levels that count as problems when looking for incident bursts.
PROBLEM_LEVELS = ["WARN", "ERROR", "FATAL"]


def error_bursts(logs: DataFrame, threshold_sigmas: float = 3.0) -> DataFrame:
    """Hours (as written, years kept) whose problem entries stand out.

    Per hour with readable entries: entries, problems (WARN, ERROR or FATAL, exact
    text) and the z-score of problems against the mean and standard deviation over all
    such hours. Only hours with a z-score above ``threshold_sigmas`` are returned.
    The hourly table is small (one row per hour), so its two statistics are one job.
    """
    timed = logs.where(is_readable_log_time("datetime")).select(
        "level",
        F.make_timestamp(*[log_time_field("datetime", f) for f in ("year", "month", "day", "hour")],
                         F.lit(0), F.lit(0), F.lit("UTC")).alias("hour"))
    # One row per hour of the time span, written to the run folder: the logs are scanned once
    # for the statistics and the scored hours, and again for every later call.
    path = new_run_path(logs.sparkSession, "log-error-bursts")
    timed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("level").isin(PROBLEM_LEVELS)).cast("long").alias("problems")).write.parquet(path)
    hourly = logs.sparkSession.read.parquet(path)
    stats = hourly.agg(F.avg("problems").alias("m"), F.stddev_pop("problems").alias("s")).first()
    mean, sd = stats["m"], stats["s"]
    if mean is None or not sd:
        return hourly.select("hour", "entries", "problems",
                             F.lit(None).cast("double").alias("z_score")).where(F.lit(False))
    scored = hourly.withColumn("z_score", (F.col("problems") - F.lit(mean)) / F.lit(sd))
    return scored.where(F.col("z_score") > threshold_sigmas)
