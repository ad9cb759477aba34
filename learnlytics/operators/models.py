"""Learned models over engagement and subtitles, built with Spark ML.

* Course recommendations with implicit-feedback ALS on (user, course) strength =
  distinct chapters watched; the best ten unstarted courses are kept. (The named
  recommendation job scores by co-viewing instead, see ``operators.coviewing``.)
* Completion predictor: logistic regression that predicts, from a user's first views of
  a course, whether they will watch every chapter. Users are split into train and test
  by a hash, so a user's rows never sit on both sides.
* Caption classifier: multinomial naive Bayes over hashed caption words, predicting the
  course a caption line comes from. Lines are split into train and test by a hash of
  (file id, line number); a course may have a single subtitle file.

All three train and score on distributed DataFrames; the models themselves are small
(factors per user and course, a coefficient vector, class x hashed-feature counts).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.engagement import view_time
from learnlytics.operators.engagement import known_viewer_views, views_with_course
from learnlytics.operators.relational import is_small, lookup_join, top_k_per_group
from learnlytics.session import ensure_checkpoint_root
from learnlytics.sources.sinks import materialize

SEED = 42
TEST_FRACTION_PERCENT = 20
FIRST_VIEWS = 3
HASHED_FEATURES = 1 << 15


def _in_test(*columns: str) -> Column:
    """True for the held-out share of ``columns`` values, by a stable hash."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(100)) < TEST_FRACTION_PERCENT


def course_recommendations(progress: DataFrame, k: int = 10, rank: int = 12,
                           iterations: int = 12, reg: float = 0.05, alpha: float = 2.0) -> DataFrame:
    """Top ``k`` unstarted courses per user: user_id, course_id, score, rank.

    ``progress`` has course_id, user_id and watched (distinct chapters watched).
    """
    ensure_checkpoint_root(progress.sparkSession)
    ratings = progress.select(F.col("user_id").cast("int").alias("user"),
                              F.col("course_id").cast("int").alias("item"),
                              F.col("watched").cast("float").alias("strength"))
    als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
              rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, seed=SEED,
              coldStartStrategy="drop", nonnegative=True, checkpointInterval=5)
    model = als.fit(ratings)
    # A user's k best unstarted courses are among their best k + (courses they started),
    # so asking for k plus the largest number of started courses is exact, and keeps
    # the candidates per user far below the catalogue size.
    most_started = progress.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    n_items = model.itemFactors.count()
    scored = (model.recommendForAllUsers(int(min(n_items, k + most_started)))
              .select(F.col("user").cast("long").alias("user_id"),
                      F.explode("recommendations").alias("r"))
              .select("user_id", F.col("r.item").cast("long").alias("course_id"),
                      F.col("r.rating").cast("double").alias("score")))
    unseen = scored.join(progress.select("user_id", "course_id"), ["user_id", "course_id"], "left_anti")
    ranked = top_k_per_group(unseen, ["user_id"], [F.desc("score"), F.asc("course_id")], k)
    return ranked.select("user_id", "course_id", "score", F.col("rank").cast("int").alias("rank"))


def first_view_features(views: DataFrame, chapters: DataFrame, first: int = FIRST_VIEWS) -> DataFrame:
    """Per (course, user): features of the user's first ``first`` timed views of the course,
    and ``completed`` (every chapter watched, over all views) as the label.

    The views with their read times are written out once, as both parts need them.
    """
    timed = (known_viewer_views(views)
             .withColumn("viewed_at", view_time("date_and_time"))
             .where(F.col("viewed_at").isNotNull())
             .select("user_id", "chapter_id", "viewed_at"))
    small = is_small(chapters)
    attached = materialize(views.sparkSession, views_with_course(timed, chapters, small=small), "timed_views")
    positions = chapters.select(
        "chapter_id", "course_id",
        F.row_number().over(Window.partitionBy("course_id").orderBy("chapter_id")).alias("position"))
    sizes = chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias("total"))
    with_pos = lookup_join(attached, positions.drop("course_id"), "chapter_id", small=small)
    # Each task keeps a viewer's first views before the shuffle, so no course or viewer is too large.
    earliest = top_k_per_group(with_pos, ["course_id", "user_id"],
                               [F.asc("viewed_at"), F.asc("chapter_id")], first)
    early = earliest.groupBy("course_id", "user_id").agg(
        F.count_distinct("chapter_id").alias("early_chapters"),
        F.min("position").alias("first_position"),
        F.max("position").alias("furthest_position"),
        ((F.unix_seconds(F.max("viewed_at")) - F.unix_seconds(F.min("viewed_at"))) / 3600.0)
        .alias("early_span_hours"))
    watched = attached.groupBy("course_id", "user_id").agg(
        F.size(F.collect_set("chapter_id")).alias("watched"))
    joined = lookup_join(early.join(watched, ["course_id", "user_id"]), sizes, "course_id",
                         small=small)
    return joined.select(
        "course_id", "user_id",
        (F.col("early_chapters") / F.col("total")).alias("early_share"),
        F.col("first_position").cast("double").alias("first_position"),
        (F.col("furthest_position") / F.col("total")).alias("furthest_share"),
        F.col("early_span_hours").cast("double").alias("early_span_hours"),
        F.col("total").cast("double").alias("course_size"),
        (F.col("watched") == F.col("total")).cast("double").alias("completed"))


def completion_predictor(features: DataFrame) -> DataFrame:
    """Train on the training users, score everyone: course_id, user_id, is_test,
    completed, probability, prediction.

    Training and scoring read the features several times, so they are written out once.
    """
    inputs = ["early_share", "first_position", "furthest_share", "early_span_hours", "course_size"]
    data = materialize(features.sparkSession, features.withColumn("is_test", _in_test("user_id")),
                       "completion_features")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        LogisticRegression(labelCol="completed", featuresCol="features", maxIter=50,
                           regParam=0.01),
    ])
    model = pipeline.fit(data.where(~F.col("is_test")))
    scored = model.transform(data)
    return scored.select("course_id", "user_id", "is_test", "completed",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction"))


def caption_classifier(words_per_line: DataFrame) -> DataFrame:
    """Train on the training lines, predict every line.

    ``words_per_line`` has track_id, line_no, course_id and ``words`` (array of words).
    Returns track_id, line_no, course_id, predicted_course_id, correct and is_test, true for the
    lines held out of training, on which alone accuracy means anything. Course ids are indexed to the contiguous class numbers the classifier expects and
    mapped back afterwards.
    """
    data = (words_per_line.where(F.size("words") > 0)
            .withColumn("course", F.col("course_id").cast("string"))
            .withColumn("is_test", _in_test("track_id", "line_no")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="course", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_FEATURES),
        NaiveBayes(labelCol="label", featuresCol="features", modelType="multinomial",
                   smoothing=1.0),
    ])
    model = pipeline.fit(data.where(~F.col("is_test")))
    labels = model.stages[0].labels
    predicted = model.transform(data)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels).transform(predicted)
    predicted_id = F.col("predicted").cast("long")
    return named.select("track_id", "line_no", "course_id",
                        predicted_id.alias("predicted_course_id"),
                        (predicted_id == F.col("course_id")).alias("correct"), "is_test")
