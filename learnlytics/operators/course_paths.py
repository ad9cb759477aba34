"""The orders in which many viewers work through courses, by sequential pattern mining."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.operators.engagement import course_starts

# Paths may be as long as the longest history.
ANY_LENGTH = 2**31 - 1


def course_histories(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """user_id and ``courses``: the courses that each viewer started, in that order."""
    started = F.sort_array(F.collect_list(F.struct("started", "course_id")))
    return course_starts(views, chapters).groupBy("user_id").agg(started["course_id"].alias("courses"))


def frequent_paths(histories: DataFrame, percent: int = 1) -> DataFrame:
    """Paths of two or more courses that at least ``percent`` of the viewers follow.

    A viewer follows a path if they started its courses in that order, with or without others in
    between. One row per path: path, viewers, share. ``histories`` is read several times, so pass
    a written table. Without viewers the result is empty.
    """
    everyone = histories.count()
    if not everyone:
        return histories.sparkSession.createDataFrame([], "path array<long>, viewers long, share double")
    enough = max(-(-everyone * percent // 100), 1)
    # Half a viewer less, so that rounding the share back to a count gives exactly ``enough``.
    miner = PrefixSpan(minSupport=(enough - 0.5) / everyone, maxPatternLength=ANY_LENGTH, sequenceCol="steps")
    steps = histories.select(F.transform("courses", lambda course: F.array(course)).alias("steps"))
    found = miner.findFrequentSequentialPatterns(steps).where(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("viewers"),
                        (F.col("freq") / everyone).alias("share"))
