"""One row per course for the public catalogue, put together from what each table knows of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.engagement import chapters_per_course


def course_profiles(chapters: DataFrame, titles: DataFrame, progress: DataFrame, keywords: DataFrame,
                    lines: DataFrame) -> DataFrame:
    """Title, size, audience, completion score, tags and subtitle languages of every course.

    A course is listed if it has a chapter or a title. ``progress`` is ``user_course_progress`` and
    ``keywords`` the ranked words of each course. Missing counts are 0 and missing lists empty;
    only the title may be NULL. Every part is reduced to one row per course before it is joined.
    """
    audience = progress.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("watched") == F.col("total")).alias("completers"),
        F.sum("points").alias("score"))
    tags = keywords.groupBy("course_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "word")))["word"].alias("tags"))
    languages = lines.groupBy("course_id").agg(F.sort_array(F.collect_set("lang")).alias("languages"))
    listed = chapters_per_course(chapters).join(titles.select("course_id", "title"), "course_id", "full")
    for part in (audience, tags, languages):
        listed = listed.join(part, "course_id", "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("chapters", "viewers", "completers", "score")]
    lists = [F.coalesce(name, F.array().cast("array<string>")).alias(name) for name in ("tags", "languages")]
    return listed.select("course_id", "title", *counts, *lists)
