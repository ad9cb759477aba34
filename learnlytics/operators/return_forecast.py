"""Which of a month's viewers will watch again next month, so that the others can be reminded."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.engagement import view_day
from learnlytics.operators.engagement import known_viewer_views

HABITS = ["days", "idle_days", "watched_before", "days_before", "earlier_months"]


def monthly_habits(views: DataFrame) -> DataFrame:
    """One row per viewer and month in which they watched: what the month's end tells of them.

    days (on which they watched), idle_days (from the last of them to the month's end),
    watched_before and days_before (the month before), earlier_months (in which they watched) and
    ``returned``: whether they watched in the next month, too.
    """
    dated = known_viewer_views(views).select("user_id", view_day("date_and_time").alias("day")).where(
        "day IS NOT NULL").distinct()
    months = dated.groupBy("user_id", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.max("day").alias("_last"))
    in_time = Window.partitionBy("user_id").orderBy("month")
    before = F.coalesce(F.lag("month").over(in_time) == F.add_months("month", -1), F.lit(False))
    return months.select(
        "user_id", "month", "days", F.date_diff(F.last_day("month"), "_last").alias("idle_days"),
        before.cast("int").alias("watched_before"),
        F.when(before, F.lag("days").over(in_time)).otherwise(0).alias("days_before"),
        (F.row_number().over(in_time) - 1).alias("earlier_months"),
        F.coalesce(F.lead("month").over(in_time) == F.add_months("month", 1), F.lit(False)).alias("returned"))


def return_forecast(habits: DataFrame) -> DataFrame:
    """Forecasts for the viewers of the newest month and of the month before it.

    month, user_id, return_probability and returned (NULL for the newest month, whose next is not
    over). Each month is forecast by a logistic regression on the viewers of the month before, who
    by then have returned or not; so a forecast rests on nothing later than its own month. If that
    month had no viewers, the probability is 0.5. ``habits`` is read several times, so pass a
    written table.
    """
    newest = habits.agg(F.max("month").alias("m")).select(
        "m", *[F.add_months("m", -back).alias(f"m{back}") for back in (1, 2)]).first()
    vectors = VectorAssembler(inputCols=HABITS, outputCol="features").transform(
        habits.withColumn("label", F.col("returned").cast("double")))
    forecasts = []
    for month, past in ((newest.m, newest.m1), (newest.m1, newest.m2)):
        rows, known = (vectors.where(F.col("month") == F.lit(m).cast("date")) for m in (month, past))
        outcomes = known.agg(F.avg("label"), F.count_distinct("label")).first()
        if outcomes[1] == 2:
            model = LogisticRegression(regParam=0.001).fit(known)
            scored = model.transform(rows).withColumn("return_probability", vector_to_array("probability")[1])
        else:
            scored = rows.withColumn("return_probability", F.lit(0.5 if outcomes[0] is None else outcomes[0]))
        forecasts.append(scored.select("month", "user_id", "return_probability", F.when(
            F.col("month") < F.lit(newest.m).cast("date"), F.col("returned")).alias("returned")))
    return forecasts[0].unionByName(forecasts[1])
