"""Approximate answers stay within their error bounds; models beat simple baselines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from learnlytics.plans import engagement, exams, keywords, views
from tests.oracle import duckdb_rows


def _within(estimate: int, exact: int) -> bool:
    if exact < 100:
        return abs(estimate - exact) <= 5
    return abs(estimate - exact) <= 0.05 * exact


def test_approx_course_viewers(spark, sf001):
    got = {r.course_id: r.approx_viewers for r in engagement.approx_course_viewers(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT c.course_id, count(DISTINCT v.user_id) FROM chapter_views v
        JOIN chapters c ON v.chapter_id = c.chapter_id WHERE v.user_id IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in exact}
    assert all(_within(got[c], n) for c, n in exact)


def test_approx_hourly_viewers(spark, sf001):
    got = {(r.hour, r.course_name): r.approx_viewers
           for r in views.approx_hourly_viewers(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, """
        SELECT to_timestamp((CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) // 3600) * 3600)::TIMESTAMP,
               try(decode(value)) AS c, count(DISTINCT key)
        FROM view_records WHERE key IS NOT NULL AND try(decode(value)) IS NOT NULL GROUP BY 1, 2""")
    assert set(got) == {(h, c) for h, c, _ in exact}
    assert all(_within(got[(h, c)], n) for h, c, n in exact)


def test_approx_score_quantiles(spark, sf001):
    rows = exams.approx_exam_score_quantiles(spark, sf001).collect()
    _, scores = duckdb_rows(sf001, """
        SELECT subject, CAST(trim(score) AS DOUBLE) FROM exam_results
        WHERE subject IS NOT NULL AND regexp_full_match(trim(score), '[0-9]+(\\.[0-9]+)?')""")
    by_subject: dict[str, list[float]] = {}
    for subject, score in scores:
        by_subject.setdefault(subject, []).append(score)
    assert {r.subject for r in rows} == set(by_subject)
    for r in rows:
        values = np.array(by_subject[r.subject])
        n = len(values)
        assert r.scored == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in set(values)
            rank = int((values <= got).sum())
            assert q * n - 0.01 * n <= rank <= q * n + 0.01 * n + 1


def test_pagerank_is_the_fixed_point(spark, sf001):
    ranks = {r.course_id: r.pagerank for r in engagement.course_coview_rank(spark, sf001).collect()}
    _, pairs = duckdb_rows(sf001, engagement.COURSE_COVIEWING_PAIRS_SQL)
    _, vertices = duckdb_rows(sf001, """
        SELECT DISTINCT c.course_id FROM chapter_views v JOIN chapters c USING (chapter_id)
        WHERE v.user_id IS NOT NULL""")
    ids = sorted(v[0] for v in vertices)
    index = {c: i for i, c in enumerate(ids)}
    n = len(ids)
    weights = np.zeros((n, n))
    for a, b, w in pairs:
        weights[index[a], index[b]] = weights[index[b], index[a]] = w
    out = weights.sum(axis=0)
    move = np.where(out > 0, weights / np.where(out > 0, out, 1), 1.0 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
    assert set(ranks) == set(ids)
    assert max(abs(ranks[c] - exact[index[c]]) / exact[index[c]] for c in ids) < 1e-6
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_als_recommendations_are_unseen_and_ranked(spark, sf0001):
    from learnlytics.operators.models import course_recommendations

    progress = engagement.user_course_progress(spark, sf0001)
    recs = course_recommendations(progress).cache()
    assert recs.join(progress.select("user_id", "course_id"), ["user_id", "course_id"]).count() == 0
    assert recs.groupBy("user_id").count().agg(F.max("count")).first()[0] <= 10


def test_recommendations_are_unseen_and_ranked(spark, sf0001):
    recs = engagement.course_recommendations(spark, sf0001).cache()
    assert recs.columns == ["user_id", "course_id", "score", "rank"]
    seen = engagement.user_course_progress(spark, sf0001).select("user_id", "course_id")
    assert recs.join(seen, ["user_id", "course_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"),
                                           F.max("rank").alias("hi")).collect()
    assert per_user and all(r.n <= 10 and r.lo == 1 and r.hi == r.n for r in per_user)


def _held_out_hits(spark, data_dir, recommend):
    from pyspark.sql import Window

    progress = engagement.user_course_progress(spark, data_dir).cache()
    per_user = Window.partitionBy("user_id")
    ranked = (progress.withColumn("n", F.count(F.lit(1)).over(per_user))
              .withColumn("r", F.row_number().over(per_user.orderBy(F.xxhash64("user_id", "course_id")))))
    held = ranked.where((F.col("n") >= 2) & (F.col("r") == 1)).select("user_id", "course_id")
    train = progress.join(held, ["user_id", "course_id"], "left_anti").cache()
    recs = recommend(train)
    popularity = train.groupBy("course_id").agg(F.count(F.lit(1)).alias("c"))
    popular = (train.select("user_id").distinct().join(F.broadcast(popularity), how="cross")
               .join(train.select("user_id", "course_id"), ["user_id", "course_id"], "left_anti")
               .withColumn("r", F.row_number().over(per_user.orderBy(F.desc("c"), "course_id")))
               .where("r <= 10"))
    return (recs.join(held, ["user_id", "course_id"]).count(),
            popular.join(held, ["user_id", "course_id"]).count())


def test_co_viewing_recommendations_find_held_out_courses(spark, sf001):
    from learnlytics.operators.coviewing import coviewing_pairs, coviewing_recommendations

    def recommend(train):
        seen = train.select("user_id", "course_id")
        return coviewing_recommendations(seen, coviewing_pairs(seen))

    hits, popular_hits = _held_out_hits(spark, sf001, recommend)
    assert hits >= 0.95 * popular_hits > 0


def test_recommendations_follow_co_viewing(spark):
    from learnlytics.operators.models import course_recommendations

    # Made-up progress: two groups of users who watch disjoint sets of courses.
    rows = []
    for user in range(40):
        group = [1, 2, 3] if user < 20 else [4, 5, 6]
        for course in group:
            if (user + course) % 3:
                rows.append((course, user, 3))
    progress = spark.createDataFrame(rows, "course_id long, user_id long, watched long")
    top = {r.user_id: r.course_id for r in course_recommendations(progress, k=1).collect()}
    same_group = sum((top[u] <= 3) == (u < 20) for u in top)
    assert same_group >= 0.9 * len(top)


def test_caption_classifier_beats_majority(spark, sf001):
    every_line = keywords.subtitle_course_classifier(spark, sf001).cache()
    predicted = every_line.where("is_test")
    assert 0 < predicted.count() < every_line.count() / 3
    n = predicted.count()
    accuracy = predicted.agg(F.avg(F.col("correct").cast("double"))).first()[0]
    majority = predicted.groupBy("course_id").count().agg(F.max("count")).first()[0] / n
    assert n > 0 and accuracy > 2 * majority


def test_completion_predictor_holds_out_users(spark, sf001):
    scored = engagement.course_completion_predictor(spark, sf001).cache()
    test_users = scored.where("is_test").select("user_id").distinct()
    train_users = scored.where("NOT is_test").select("user_id").distinct()
    assert test_users.join(train_users, "user_id").count() == 0
    held_out = scored.where("is_test")
    accuracy = held_out.agg(F.avg((F.col("prediction") == F.col("completed")).cast("double"))).first()[0]
    base_rate = held_out.agg(F.avg("completed")).first()[0]
    assert accuracy >= max(base_rate, 1 - base_rate) - 0.01
    assert held_out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_completion_predictor_ranks_completers_first(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    held_out = engagement.course_completion_predictor(spark, sf001).where("is_test")
    auc = BinaryClassificationEvaluator(labelCol="completed", rawPredictionCol="probability",
                                        metricName="areaUnderROC").evaluate(held_out)
    assert auc > 0.65


def test_recommendations_are_scored_in_bounded_tasks(spark):
    """More meetings of started with linked courses mean more tasks, not larger ones."""
    from learnlytics.operators.coviewing import coviewing_pairs, coviewing_recommendations

    started = {user: {user % 5, user % 7, 9} for user in range(40)}
    viewers = spark.createDataFrame([(u, c) for u, cs in started.items() for c in cs], "user_id long, course_id long")
    pairs = coviewing_pairs(viewers)
    shared = {(a, b): sum({a, b} <= cs for cs in started.values()) for a in range(10) for b in range(10) if a != b}
    expected = set()
    for user, own in started.items():
        scores = {c: sum(shared[c, o] for o in own) for c in set(range(10)) - own}
        best = sorted((-n, c) for c, n in scores.items() if n)[:3]
        expected |= {(user, c, float(-n), rank) for rank, (n, c) in enumerate(best, 1)}
    few = coviewing_recommendations(viewers, pairs, k=3)
    many = coviewing_recommendations(viewers, pairs, k=3, task_scores=20)
    assert set(map(tuple, few.collect())) == set(map(tuple, many.collect())) == expected
    assert few.rdd.getNumPartitions() == 1
    assert many.rdd.getNumPartitions() > 20


def test_completion_features_are_computed_once(spark):
    """Training passes and scoring read stored features instead of deriving them again."""
    from learnlytics.operators.models import completion_predictor

    derived = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        derived.add(1)
        return float(x)

    rows = spark.range(60).select(
        F.lit(1).cast("long").alias("course_id"), F.col("id").alias("user_id"),
        (F.col("id") % 4 / 4).alias("early_share"), F.lit(1.0).alias("first_position"),
        counted("id").alias("furthest_share"), F.lit(2.0).alias("early_span_hours"),
        F.lit(4.0).alias("course_size"), (F.col("id") % 4 == 3).cast("double").alias("completed"))
    assert completion_predictor(rows).count() == 60
    assert derived.value == 60
