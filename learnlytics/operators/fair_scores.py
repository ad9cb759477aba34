"""Student scores corrected for the difficulty of the exams each student sat.

A score is taken as student level + exam effect + noise. Levels and effects are the unique
least-squares solution in which exam effects are kept small (the sum of their squares is added).
Given the effects, a student's level is a mean, so only the effects have to be solved for: by
conjugate gradients, whose steps are DataFrame aggregations.

The attempts are reduced to one row per student and exam and dealt out by student once. Each step
then averages over a student's exams where they lie, and shuffles only sums per exam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.exams import counted_score
from learnlytics.operators.relational import is_small, lookup_join
from learnlytics.session import ensure_checkpoint_root, new_run_path


def attempts(exams: DataFrame) -> DataFrame:
    """student_id, exam, n (counted scores) and total, dealt out and sorted by student.

    An exam is a combination of subject, year and quarter as written, null being a value. The
    checkpoint keeps the deal only if its plan is fixed beforehand, so it is made without
    adaptive execution; the steps that follow need no other shuffle of the attempts.
    """
    spark = exams.sparkSession
    ensure_checkpoint_root(spark)
    scored = exams.select("student_id", F.to_json(F.struct("subject", "year", "quarter")).alias("exam"),
                          counted_score("score").alias("score")).where("score IS NOT NULL")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return (scored.groupBy("student_id", "exam").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
                .repartition("student_id").sortWithinPartitions("student_id").checkpoint())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _less_own_mean(sat: DataFrame, values: DataFrame, small: bool) -> DataFrame:
    """Per exam the sum, over its attempts, of its value less the student's mean value."""
    student = Window.partitionBy("student_id")
    mean = F.sum(F.col("n") * F.col("value")).over(student) / F.sum("n").over(student)
    off = (F.col("n") * (F.col("value") - mean)).alias("_off")
    return lookup_join(sat, values, "exam", small=small).select("exam", off).groupBy("exam").agg(
        F.sum("_off").alias("applied"))


def exam_effects(sat: DataFrame, tolerance: float = 1e-12, max_steps: int = 500) -> DataFrame:
    """exam and effect: points by which an exam's scores lie above what its students reach elsewhere.

    Stops when the remaining error is ``tolerance`` of the first; raises an error if it does not get
    there. Each step is written to the shared folder, so lost executors cost one step at most.
    """
    spark = sat.sparkSession
    run = new_run_path(spark, "exam-effects")
    student = Window.partitionBy("student_id")
    mean = F.sum("total").over(student) / F.sum("n").over(student)
    rest, weight, way, applied = (F.col(c) for c in ("rest", "weight", "way", "applied"))
    (sat.select("exam", "n", (F.col("total") - F.col("n") * mean).alias("_off")).groupBy("exam").agg(
        (F.sum("n") + 1.0).alias("weight"), F.sum("_off").alias("rest"))
     .select("exam", "weight", F.lit(0.0).alias("effect"), "rest", (rest / weight).alias("way"))
     .write.parquet(f"{run}/start"))
    state = spark.read.parquet(f"{run}/start")
    small = is_small(state)
    first = error = state.agg(F.sum(rest * rest / weight)).first()[0]
    for step in range(max_steps):
        if not error or error <= tolerance ** 2 * first:
            return state.select("exam", "effect")
        change = _less_own_mean(sat, state.select("exam", way.alias("value")), small)
        state.join(change, "exam").withColumn("applied", applied + way).write.parquet(f"{run}/{step}")
        state = spark.read.parquet(f"{run}/{step}")
        length = error / state.agg(F.sum(way * applied)).first()[0]
        state = state.select("exam", "weight", (F.col("effect") + length * way).alias("effect"),
                             (rest - length * applied).alias("rest"), "way")
        before, error = error, state.agg(F.sum(rest * rest / weight)).first()[0]
        state = state.withColumn("way", rest / weight + error / before * way)
    raise RuntimeError(f"exam effects still change after {max_steps} steps")


def adjusted_scores(exams: DataFrame) -> DataFrame:
    """Per student with a counted score: exams, score_average and adjusted_score (the level)."""
    sat = attempts(exams)
    rated = lookup_join(sat, exam_effects(sat), "exam")
    count = F.sum("n")
    return rated.groupBy("student_id").agg(
        count.alias("exams"), (F.sum("total") / count).alias("score_average"),
        (F.sum(F.col("total") - F.col("n") * F.col("effect")) / count).alias("adjusted_score"))
