"""How the words of a course's subtitles change from one month of revisions to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.operators.relational import lookup_join


def revision_months(files: DataFrame) -> DataFrame:
    """track_id and the UTC year and month of each file's last revision; files without one are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("revised_at") / 86400).cast("int"))
    return files.where("revised_at IS NOT NULL").select(
        "track_id", F.year(day).alias("year"), F.month(day).alias("month"))


def monthly_counts(words: DataFrame, files: DataFrame) -> DataFrame:
    """count per (course_id, year, month, word), the month being that of the word's file.

    Words are counted per file first, so the register is joined to counts and not to words.
    """
    per_file = words.groupBy("course_id", "track_id", "word").agg(F.count("*").alias("count"))
    return lookup_join(per_file, revision_months(files), "track_id").groupBy(
        "course_id", "year", "month", "word").agg(F.sum("count").alias("count"))


def month_changes(counts: DataFrame) -> DataFrame:
    """Frequency of each word in a course's month, and its change since the course's last month.

    ``counts`` is a stored table of ``monthly_counts``. A word that has vanished keeps a row, with
    count 0, in the first month without it. ``change`` is null in a course's first month. Each
    count is sent to its own month and to the next one, so the two meet in one aggregation.
    """
    course = Window.partitionBy("course_id").orderBy("year", "month")
    months = counts.groupBy("course_id", "year", "month").agg(F.sum("count").alias("total"))
    months = months.select("*", F.lag("total").over(course).alias("total_before"),
                           F.lead(F.struct("year", "month")).over(course).alias("later"))
    here, later = (F.struct(F.col(f"{at}year").alias("year"), F.col(f"{at}month").alias("month"), *columns)
                   for at, columns in (("", (F.col("count").alias("now"), F.lit(0).cast("long").alias("before"))),
                                       ("later.", (F.lit(0).cast("long").alias("now"), F.col("count").alias("before")))))
    sent = lookup_join(counts, months.select("course_id", "year", "month", "later"), ["course_id", "year", "month"])
    both = sent.select("course_id", "word", F.explode(F.array(here, later)).alias("m")).where(
        "m.year IS NOT NULL").groupBy("course_id", "m.year", "m.month", "word").agg(
        F.sum("m.now").alias("count"), F.sum("m.before").alias("before"))
    frequency = F.col("count") / F.col("total")
    return lookup_join(both, months.drop("later"), ["course_id", "year", "month"]).select(
        "course_id", "year", "month", "word", "count", frequency.alias("frequency"),
        (frequency - F.col("before") / F.col("total_before")).alias("change"))
