"""Named batch jobs over the view-record history: ``job(spark, data_dir) -> DataFrame``.

The ``*_SQL`` constants state the same results in plain SQL for an independent check
in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlytics.operators import views as V
from learnlytics.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "view_records")


def course_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """View records per course and UTC hour."""
    return V.views_per_hour(_records(spark, data_dir)).select("hour", "course_name", "views")


def approx_hourly_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tagged viewers per course and UTC hour."""
    return V.approx_viewers_per_hour(_records(spark, data_dir)).select(
        "hour", "course_name", "approx_viewers")


def late_view_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records over ten minutes behind their partition's progress, with the lag."""
    return V.late_records(_records(spark, data_dir), max_lag_seconds=600)


COURSE_VIEWS_HOURLY_SQL = """
SELECT to_timestamp((CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) // 3600) * 3600)::TIMESTAMP
         AS hour, course_name, count(*) AS views
FROM (SELECT *, try(decode(value)) AS course_name FROM view_records) WHERE course_name IS NOT NULL
GROUP BY 1, 2
"""

LATE_VIEW_RECORDS_SQL = """
SELECT partition, "offset", timestamp::TIMESTAMP AS timestamp,
       CAST(floor((epoch_us(prior) - epoch_us(timestamp)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM view_records)
WHERE epoch_us(prior) - epoch_us(timestamp) > 600000000
"""
