"""How many different people watched a course, for any span of days, from stored summaries.

Distinct viewers do not add up over days: who watches on Monday and Tuesday is one viewer. Each
course and day therefore keeps a sketch of its viewers, and sketches of several days merge into
the sketch of the whole span. The views are read once, when the summaries are written; new days
are appended, and views that come in late may be appended as a further summary of their day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.functions.engagement import view_day
from learnlytics.operators.engagement import known_viewer_views, views_with_course

# Standard error 1.04 / sqrt(2^14), or 0.8 %, in at most 16 KB for each course and day.
SKETCH_BITS = 14


def daily_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """course_id, day and ``viewers``, a sketch of the known users who watched that day.

    Views without a user, a readable time or a catalogued chapter are left out.
    """
    dated = known_viewer_views(views).select("user_id", "chapter_id", view_day("date_and_time").alias("day"))
    return (views_with_course(dated.where("day IS NOT NULL"), chapters).groupBy("course_id", "day")
            .agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("viewers")))


def viewers_between(daily: DataFrame, first_day: str | Column, last_day: str | Column) -> DataFrame:
    """course_id and approx_viewers from ``first_day`` to ``last_day``, both included.

    Courses that nobody watched in that time have no row.
    """
    first, last = (F.lit(day).cast("date") for day in (first_day, last_day))
    return daily.where(F.col("day").between(first, last)).groupBy("course_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_viewers"))


def month_spans(daily: DataFrame) -> DataFrame:
    """Viewers of each course from the start of any month with views to the end of the same or a later one.

    One row per course and pair of months: course_id, from_month, to_month, approx_viewers. A
    course's months are gathered in one row, as many as the calendar has, and each start is
    extended month by month, so that every pair costs one merge and no sketch is shuffled twice.
    """
    months = daily.groupBy("course_id", F.trunc("day", "month").alias("month")).agg(
        F.hll_union_agg("viewers").alias("viewers"))
    courses = months.groupBy("course_id").agg(
        F.sort_array(F.collect_list(F.struct("month", "viewers"))).alias("months"))
    starts = courses.select("course_id", "months", F.explode(F.sequence(F.lit(1), F.size("months"))).alias("start"))
    later = starts.select("course_id", F.slice("months", F.col("start"), F.size("months")).alias("months"))

    def extend(so_far: Column, month: Column) -> Column:
        merged = F.hll_union(so_far["viewers"], month["viewers"])
        span = F.struct(month["month"].alias("to_month"), F.hll_sketch_estimate(merged).alias("approx_viewers"))
        return F.struct(merged.alias("viewers"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.col("months")[0]["viewers"].alias("viewers"),
                       F.array().cast("array<struct<to_month: date, approx_viewers: bigint>>").alias("spans"))
    return later.select("course_id", F.col("months")[0]["month"].alias("from_month"),
                        F.inline(F.aggregate("months", nothing, extend)["spans"]))
