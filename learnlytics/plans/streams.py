"""Named streaming jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads its table as a stream (new files in the folder are new micro-batches),
runs until the input is drained, and returns the final state of its result table. The
tables and checkpoint of a run live in a fresh folder below ``spark.checkpoint.dir``;
pass a ``location`` of your own to resume an earlier run from its checkpoint, and a
``trigger`` such as ``{"processingTime": "3 seconds"}`` to keep it running live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.views import hourly_changes
from learnlytics.operators.windows import sliding_counts, sliding_top_k
from learnlytics.session import new_run_path
from learnlytics.sources.sinks import materialize
from learnlytics.sources.streams import stream_table
from learnlytics.streaming import jobs as S
from learnlytics.streaming.state import count_in_state, counts_in_state, publish_windows

LEVEL_WINDOW_SECONDS, LEVEL_SLIDE_SECONDS = 120, 3
BOARD_WINDOW_SECONDS, BOARD_SLIDE_SECONDS, BOARD_SIZE = 3600, 1, 10


def _location(spark: SparkSession, job: str, location: str | None) -> str:
    return location or new_run_path(spark, job)


def _panes(events: DataFrame, where: str, key: str, time_column: str, slide: int, window: int,
           trigger: dict, top: int | None = None) -> DataFrame:
    """Pane counts kept in the stream's state; a live run also publishes the window that ends now."""
    query = count_in_state(events, where, key, time_column, slide, trigger)
    if query.isActive:
        publish_windows(events.sparkSession, where, key, slide, window, top)
    return counts_in_state(events.sparkSession, where, key)


def stream_level_counts(spark: SparkSession, data_dir: str, location: str | None = None,
                        trigger: dict = S.REPLAY) -> DataFrame:
    """Log lines per level in two-minute windows of arrival time sliding every 3 s."""
    where = _location(spark, "stream_level_counts", location)
    lines = S.with_arrival_level(stream_table(spark, data_dir, "log_lines"))
    panes = _panes(lines, where, "level", "received_at", LEVEL_SLIDE_SECONDS, LEVEL_WINDOW_SECONDS, trigger)
    return sliding_counts(panes, "level", LEVEL_WINDOW_SECONDS, LEVEL_SLIDE_SECONDS)


def stream_level_panes(spark: SparkSession, data_dir: str, location: str | None = None,
                       trigger: dict = S.REPLAY) -> DataFrame:
    """Log lines per level in three-second tumbling windows of arrival time."""
    where = _location(spark, "stream_level_panes", location)
    lines = S.with_arrival_level(stream_table(spark, data_dir, "log_lines"))
    count_in_state(lines, where, "level", "received_at", LEVEL_SLIDE_SECONDS, trigger)
    panes = counts_in_state(spark, where, "level")
    return panes.select(F.col("pane_start").alias("window_start"), "level", "count")


def stream_level_counts_event_time(spark: SparkSession, data_dir: str, location: str | None = None,
                                   trigger: dict = S.REPLAY) -> DataFrame:
    """Sliding two-minute level counts keyed by the time written in each log line."""
    where = _location(spark, "stream_level_counts_event_time", location)
    lines = S.with_event_time(stream_table(spark, data_dir, "log_lines"))
    panes = _panes(lines, where, "level", "logged_at", LEVEL_SLIDE_SECONDS, LEVEL_WINDOW_SECONDS, trigger)
    return sliding_counts(panes, "level", LEVEL_WINDOW_SECONDS, LEVEL_SLIDE_SECONDS)


def stream_course_leaderboard(spark: SparkSession, data_dir: str, location: str | None = None,
                              trigger: dict = S.REPLAY) -> DataFrame:
    """The ten most viewed courses of the trailing hour, for every second-aligned window."""
    where = _location(spark, "stream_course_leaderboard", location)
    views = S.decode_view_events(stream_table(spark, data_dir, "view_records"))
    panes = _panes(views, where, "course_name", "timestamp", BOARD_SLIDE_SECONDS, BOARD_WINDOW_SECONDS, trigger,
                   BOARD_SIZE)
    # Ranking goes over the panes several times; from a table, Spark shares these steps, from the state it cannot.
    panes = materialize(spark, panes, "course_view_panes")
    return sliding_top_k(panes, "course_name", BOARD_WINDOW_SECONDS, BOARD_SLIDE_SECONDS,
                         BOARD_SIZE)


def stream_view_totals(spark: SparkSession, data_dir: str, location: str | None = None,
                       trigger: dict = S.REPLAY) -> DataFrame:
    """Five times the views per course and two-minute window; late records revise."""
    where = _location(spark, "stream_view_totals", location)
    S.view_totals_stream(stream_table(spark, data_dir, "view_records"), where, trigger=trigger)
    return S.read_view_totals(spark, where)


def stream_view_totals_watermarked(spark: SparkSession, data_dir: str,
                                   location: str | None = None,
                                   trigger: dict = S.REPLAY) -> DataFrame:
    """The tumbling view totals with a ten-minute lateness limit."""
    where = _location(spark, "stream_view_totals_watermarked", location)
    S.view_totals_stream(stream_table(spark, data_dir, "view_records"), where,
                         watermark="10 minutes", trigger=trigger)
    return S.read_view_totals(spark, where)


def ingest_log_lines(spark: SparkSession, data_dir: str, location: str | None = None,
                     trigger: dict = S.REPLAY) -> DataFrame:
    """Typed log entries parsed from the raw line stream; bad lines are quarantined."""
    where = _location(spark, "ingest_log_lines", location)
    S.ingest_log_lines(stream_table(spark, data_dir, "log_lines"), where, trigger=trigger)
    return S.read_entries(spark, where)


def ingest_view_records(spark: SparkSession, data_dir: str, location: str | None = None,
                        trigger: dict = S.REPLAY) -> DataFrame:
    """View records landed once per (partition, offset) with the course name decoded."""
    where = _location(spark, "ingest_view_records", location)
    S.ingest_view_records(stream_table(spark, data_dir, "view_records"), where, trigger=trigger)
    return S.read_landed(spark, where, "views").select(
        "partition", "offset", "course_name", "viewed_at")


def stream_views_and_errors(spark: SparkSession, data_dir: str, location: str | None = None,
                            trigger: dict = S.REPLAY) -> DataFrame:
    """Course views beside log lines and errors for every minute that has any of them.

    Both live streams feed one aggregation. An error line is counted as such and adds to the lines.
    """
    where = _location(spark, "stream_views_and_errors", location)
    views = stream_table(spark, data_dir, "view_records").select(
        F.col("timestamp").alias("at"), F.lit("view").alias("kind"))
    lines = S.with_arrival_level(stream_table(spark, data_dir, "log_lines")).select(
        F.col("received_at").alias("at"), F.when(F.col("level").isin("ERROR", "FATAL"), "error").otherwise("line").alias("kind"))
    count_in_state(views.unionByName(lines), where, "kind", "at", 60, trigger)

    def total(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("count")).otherwise(0)).cast("long")

    return counts_in_state(spark, where, "kind").groupBy(F.col("pane_start").alias("minute")).agg(
        total("view").alias("views"), total("line", "error").alias("lines"), total("error").alias("errors"))


def stream_trending_courses(spark: SparkSession, data_dir: str, location: str | None = None,
                            trigger: dict = S.REPLAY, resent_within: str | None = None) -> DataFrame:
    """Which courses gain or lose attention from hour to hour, counting resent records once."""
    where = _location(spark, "stream_trending_courses", location)
    views = S.decode_view_events(stream_table(spark, data_dir, "view_records"))
    count_in_state(S.without_resent(views, resent_within), where, "course_name", "timestamp", 3600, trigger)
    hours = counts_in_state(spark, where, "course_name")
    return hourly_changes(hours.select(F.col("pane_start").alias("hour"), "course_name", F.col("count").alias("views")))


_LEVEL = "split_part(line, ',', 1)"
_ARRIVAL_S = "CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT)"

STREAM_LEVEL_COUNTS_SQL = f"""
SELECT to_timestamp(e)::TIMESTAMP AS window_end, level, count(*) AS count
FROM (SELECT {_LEVEL} AS level, (({_ARRIVAL_S} // 3) * 3) + 3 * j AS e
      FROM log_lines, range(1, 41) r(j))
GROUP BY e, level
"""

STREAM_LEVEL_PANES_SQL = f"""
SELECT to_timestamp(({_ARRIVAL_S} // 3) * 3)::TIMESTAMP AS window_start, {_LEVEL} AS level,
       count(*) AS count
FROM log_lines GROUP BY 1, 2
"""

# A log line's own time: 'EEE MMM dd HH:mm:ss UTC yyyy' after the first comma.
_LINE_TIME = """
  (SELECT line, received_at, split_part(line, ',', 1) AS level,
          CASE WHEN position(',' IN line) > 0 THEN substr(line, position(',' IN line) + 1) END AS rest
   FROM log_lines)
"""
_PARSED = f"""
  (SELECT level, received_at, line,
          CASE WHEN regexp_full_match(rest,
                 '(Sun|Mon|Tue|Wed|Thu|Fri|Sat) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC [0-9]{{4}}')
               AND try_strptime(rest, '%a %b %d %H:%M:%S UTC %Y') IS NOT NULL
               AND strftime(try_strptime(rest, '%a %b %d %H:%M:%S UTC %Y'), '%a') = substr(rest, 1, 3)
               THEN try_strptime(rest, '%a %b %d %H:%M:%S UTC %Y') END AS logged_at
   FROM {_LINE_TIME})
"""

STREAM_LEVEL_COUNTS_EVENT_TIME_SQL = f"""
SELECT to_timestamp(e)::TIMESTAMP AS window_end, level, count(*) AS count
FROM (SELECT level, ((CAST(floor(epoch_us(logged_at) / 1000000) AS BIGINT) // 3) * 3) + 3 * j AS e
      FROM {_PARSED}, range(1, 41) r(j) WHERE logged_at IS NOT NULL)
GROUP BY e, level
"""

INGEST_LOG_LINES_SQL = f"""
SELECT level, logged_at, received_at::TIMESTAMP AS received_at FROM {_PARSED}
WHERE logged_at IS NOT NULL AND level IN ('DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
"""

_DECODED = "(SELECT *, try(decode(value)) AS course_name FROM view_records) v"
_RECORD_S = "CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT)"

STREAM_VIEW_TOTALS_SQL = f"""
SELECT to_timestamp(s)::TIMESTAMP AS window_start, to_timestamp(s + 120)::TIMESTAMP AS window_end,
       course_name, 5 * count(*) AS total
FROM (SELECT ({_RECORD_S} // 120) * 120 AS s, course_name FROM {_DECODED}
      WHERE course_name IS NOT NULL)
GROUP BY s, course_name
"""

STREAM_COURSE_LEADERBOARD_SQL = f"""
SELECT window_end, course_name, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, course_name) AS rank
  FROM (SELECT to_timestamp(s + j)::TIMESTAMP AS window_end, course_name, sum(c) AS count
        FROM (SELECT {_RECORD_S} AS s, course_name, count(*) AS c FROM {_DECODED}
              WHERE course_name IS NOT NULL GROUP BY 1, 2), range(1, 3601) r(j)
        GROUP BY 1, 2))
WHERE rank <= 10
"""

INGEST_VIEW_RECORDS_SQL = f"""
SELECT partition, "offset", course_name, timestamp::TIMESTAMP AS viewed_at
FROM {_DECODED} WHERE course_name IS NOT NULL
"""

STREAM_VIEWS_AND_ERRORS_SQL = f"""
SELECT minute, sum(v)::BIGINT AS views, sum(l)::BIGINT AS lines, sum(e)::BIGINT AS errors FROM (
  SELECT time_bucket(INTERVAL 1 MINUTE, timestamp) AS minute, 1 AS v, 0 AS l, 0 AS e FROM view_records
  UNION ALL
  SELECT time_bucket(INTERVAL 1 MINUTE, received_at), 0, 1, CAST({_LEVEL} IN ('ERROR', 'FATAL') AS INT) FROM log_lines)
GROUP BY minute
"""

STREAM_TRENDING_COURSES_SQL = f"""
WITH once AS (SELECT DISTINCT key, course_name, timestamp, ({_RECORD_S} // 3600) AS h FROM {_DECODED}
              WHERE course_name IS NOT NULL),
counts AS (SELECT h, course_name, count(*) AS n FROM once GROUP BY 1, 2),
hours AS (SELECT h, count(*) AS total FROM once GROUP BY 1),
shown AS (SELECT h, course_name FROM counts UNION SELECT h + 1, course_name FROM counts)
SELECT to_timestamp(s.h * 3600)::TIMESTAMP AS hour, s.course_name, coalesce(c.n, 0) AS views,
       coalesce(c.n, 0) / t.total AS share, coalesce(c.n, 0) / t.total - coalesce(b.n, 0) / p.total AS change
FROM shown s JOIN hours t ON t.h = s.h LEFT JOIN hours p ON p.h = s.h - 1
LEFT JOIN counts c ON c.h = s.h AND c.course_name = s.course_name
LEFT JOIN counts b ON b.h = s.h - 1 AND b.course_name = s.course_name
"""
