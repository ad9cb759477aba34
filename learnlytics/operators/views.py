"""Batch jobs over the view-record topic history: hourly views, lateness, viewers.

View records carry a broker partition and offset; offsets order the records of one
partition in delivery order. Lateness is measured against the greatest record time
already delivered in the same partition, computed as a blocked prefix maximum so no
task holds a whole partition of the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.views import decoded_text, floor_to
from learnlytics.operators.relational import blocked_running

# Relative standard deviation of the distinct-viewer sketches (HyperLogLog++).
VIEWER_SKETCH_RSD = 0.01
# Offsets per block of the prefix maximum.
OFFSET_BLOCK = 1 << 20


def decoded_views(records: DataFrame) -> DataFrame:
    """Records whose value is valid UTF-8, with ``course_name`` and the UTC ``hour``."""
    decoded = records.withColumn("course_name", decoded_text("value"))
    return (decoded.where(F.col("course_name").isNotNull())
            .withColumn("hour", floor_to("timestamp", 3600)))


def views_per_hour(records: DataFrame) -> DataFrame:
    """Records per (hour, course_name), resent records included."""
    return decoded_views(records).groupBy("hour", "course_name").agg(
        F.count(F.lit(1)).alias("views"))


def approx_viewers_per_hour(records: DataFrame, rsd: float = VIEWER_SKETCH_RSD) -> DataFrame:
    """Approximate distinct tagged viewers (record keys) per (hour, course_name)."""
    tagged = decoded_views(records).where(F.col("key").isNotNull())
    return tagged.groupBy("hour", "course_name").agg(
        F.approx_count_distinct("key", rsd).alias("approx_viewers"))


def late_records(records: DataFrame, max_lag_seconds: int = 600,
                 block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Records more than ``max_lag_seconds`` behind the newest earlier record of their partition."""
    micros = records.select("partition", "offset", "timestamp",
                            F.unix_micros("timestamp").alias("_us"))
    prior = blocked_running(micros, ["partition"], "offset", "_us", how="max",
                            include_current=False, block_size=block_size, name="_prior_us")
    lag = F.col("_prior_us") - F.col("_us")
    return (prior.where(lag > int(max_lag_seconds) * 1_000_000)
            .select("partition", "offset", "timestamp",
                    F.floor(lag / 1_000_000).cast("long").alias("lag_seconds")))


def hourly_changes(counts: DataFrame) -> DataFrame:
    """Each course's share of an hour's views, and how it changed since the clock hour before.

    ``counts`` has hour, course_name and views. One row per hour with views and course watched in
    that hour or the one before: views may be 0, and change is NULL when nothing at all was
    watched in the hour before. Each count is sent to its own hour and the next, so a sum per
    hour and course replaces a join of neighbouring hours.
    """
    own = F.struct("hour", "views", F.lit(0).cast("long").alias("before"))
    following = F.struct((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                         F.lit(0).cast("long").alias("views"), F.col("views").alias("before"))
    both = counts.select("course_name", F.inline(F.array(own, following))).groupBy("hour", "course_name").agg(
        F.sum("views").alias("views"), F.sum("before").alias("before"))
    in_hour = Window.partitionBy("hour")
    totals = both.withColumns({"_all": F.sum("views").over(in_hour), "_all_before": F.sum("before").over(in_hour)})
    share = F.col("views") / F.col("_all")
    change = F.when(F.col("_all_before") > 0, share - F.try_divide("before", "_all_before"))
    return totals.where(F.col("_all") > 0).select(
        "hour", "course_name", "views", share.alias("share"), change.alias("change"))
