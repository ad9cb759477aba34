"""Co-viewing: which courses share viewers, and how central each course is.

Shared viewers of every course pair are the entries of AᵀA, where A is the binary
user x course matrix of who viewed what. Instead of joining views with themselves on the
user (which emits every course pair of every user and sends them all through a
shuffle), each user's course set becomes one sparse vector, and for every course the
vectors of its viewers are summed (``Summarizer.sum``, partially aggregated in each task
before the shuffle). A course's summed vectors, one per block of courses, are its row of
AᵀA. Shuffle volume is bounded by tasks x courses², whatever the number of users, and no
group ever expands into its pairs.

PageRank on the weighted co-viewing graph runs as power iteration over DataFrames;
every iteration's ranks are written to the run folder below the checkpoint folder,
which cuts lineage on shared storage.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.operators.engagement import known_viewer_views, views_with_course
from learnlytics.operators.relational import is_small, lookup_join, top_k_per_group
from learnlytics.session import new_run_path

#: Courses that one summed vector covers.
BLOCK_COURSES = 1024
#: Started courses times the courses linked with them that one task scores.
TASK_SCORES = 2_000_000


def course_viewers(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct (user_id, course_id): known users with a view of a catalogued chapter."""
    attached = views_with_course(known_viewer_views(views).select("user_id", "chapter_id"), chapters)
    return attached.select("user_id", "course_id").distinct()


def course_blocks(viewers: DataFrame, block_courses: int) -> DataFrame:
    """(course_id, block, place): the viewed courses, dealt into blocks and numbered there."""
    courses = viewers.where(F.col("course_id").isNotNull()).select("course_id").distinct()
    blocks = max(1, -(-courses.count() // int(block_courses)))
    in_block = Window.partitionBy("block").orderBy("course_id")
    return (courses.withColumn("block", F.pmod(F.xxhash64("course_id"), F.lit(blocks)).cast("int"))
            .withColumn("place", F.row_number().over(in_block) - 1))


def coviewing_pairs(viewers: DataFrame, block_courses: int = BLOCK_COURSES) -> DataFrame:
    """(course_a, course_b, shared_viewers) for course_a < course_b with a shared viewer.

    ``viewers``: distinct (user_id, course_id). Courses are dealt into blocks of about
    ``block_courses``, so a summed vector stays that short whatever the catalogue's size.
    """
    spark = viewers.sparkSession
    path = new_run_path(spark, "coviewing") + "/courses"
    course_blocks(viewers, block_courses).write.parquet(path)
    courses = spark.read.parquet(path)
    longest = (courses.agg(F.max("place")).first()[0] or 0) + 1
    to_vector = CountVectorizerModel.from_vocabulary(
        [str(place) for place in range(longest)], inputCol="places", outputCol="vec", binary=True)

    # Partitioned by user once: the sets, the join and its other side need no further shuffle.
    started = lookup_join(viewers, courses, "course_id").repartition("user_id")
    sets = started.groupBy("user_id", "block").agg(
        F.collect_list(F.col("place").cast("string")).alias("places"))
    shared = (started.select("user_id", F.col("course_id").alias("course_a"))
              .join(to_vector.transform(sets).select("user_id", "block", "vec"), "user_id")
              .groupBy("course_a", "block").agg(Summarizer.sum(F.col("vec")).alias("shared")))
    cells = shared.select("course_a", "block", F.posexplode(vector_to_array("shared")).alias("place", "n"))
    pairs = lookup_join(cells.where(F.col("n") > 0), courses, ["block", "place"]).select(
        "course_a", F.col("course_id").alias("course_b"), F.col("n").cast("long").alias("shared_viewers"))
    return pairs.where(F.col("course_a") < F.col("course_b"))


def weighted_pagerank(vertices: DataFrame, pairs: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-9, max_iterations: int = 500) -> DataFrame:
    """PageRank of an undirected weighted graph: (course_id, pagerank), summing to 1.

    ``vertices`` has ``course_id``; ``pairs`` has course_a, course_b, shared_viewers,
    each undirected edge once. A vertex without edges spreads its rank evenly over all
    vertices. Iterates until no rank changes by more than ``tolerance`` (relative).

    Each iteration writes its ranks as a table in the run folder (cutting lineage on
    shared storage) and runs one aggregate that gives both the largest change and the
    rank held by vertices with edges, which the next iteration needs.
    """
    spark = vertices.sparkSession
    root = new_run_path(spark, "pagerank")
    n = vertices.count()
    if n == 0:
        return vertices.select("course_id", F.lit(0.0).alias("pagerank"))
    both = pairs.select(F.col("course_a").alias("src"), F.col("course_b").alias("dst"),
                        F.col("shared_viewers").cast("double").alias("w")).unionByName(
        pairs.select(F.col("course_b").alias("src"), F.col("course_a").alias("dst"),
                     F.col("shared_viewers").cast("double").alias("w")))
    out_weight = both.groupBy("src").agg(F.sum("w").alias("total"))
    transitions = both.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("total")).alias("p"))
    transitions.write.parquet(f"{root}/transitions")
    transitions = spark.read.parquet(f"{root}/transitions")
    flagged = vertices.join(out_weight.select(F.col("src").alias("course_id"),
                                              F.lit(True).alias("linked")), "course_id", "left")
    flagged = flagged.select("course_id", F.coalesce("linked", F.lit(False)).alias("linked"))
    flagged.write.parquet(f"{root}/vertices")
    flagged = spark.read.parquet(f"{root}/vertices")
    ranks = flagged.withColumn("rank", F.lit(1.0 / n))
    linked_rank = flagged.where("linked").count() / n
    for i in range(max_iterations):
        contrib = (transitions.join(ranks.select(F.col("course_id").alias("src"), "rank"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        # Rank that does not flow along an edge (dangling vertices and the teleport
        # share) is spread evenly, which keeps the ranks summing to 1.
        spread = (1.0 - damping * linked_rank) / n
        updated = (flagged.join(contrib.withColumnRenamed("dst", "course_id"), "course_id", "left")
                   .select("course_id", "linked",
                           (F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(spread))
                           .alias("rank")))
        updated.write.parquet(f"{root}/ranks/iteration={i}")
        updated = spark.read.parquet(f"{root}/ranks/iteration={i}")
        stats = (updated.join(ranks.select("course_id", F.col("rank").alias("old")), "course_id")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("change"),
                      F.sum(F.when(F.col("linked"), F.col("rank")).otherwise(0.0)).alias("held"))
                 .first())
        ranks, linked_rank = updated, stats["held"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            return ranks.select("course_id", F.col("rank").alias("pagerank"))
    raise RuntimeError(f"ranks still change after {max_iterations} iterations")


def coviewing_recommendations(viewers: DataFrame, pairs: DataFrame, k: int = 10,
                              task_scores: int = TASK_SCORES) -> DataFrame:
    """Top ``k`` unstarted courses per user, scored by co-viewing with the user's courses.

    score(user, course) = sum over the user's started courses c of shared_viewers(c,
    course). Item-to-item scoring on the co-viewing counts carries both the popularity
    of a course and its affinity with what the user watches.

    ``viewers``: distinct (user_id, course_id) started; ``pairs``: co-viewing pairs. The
    started courses are partitioned by user once; the course graph (at most courses²
    edges) is broadcast after a size check, so scoring, dropping started courses and the
    per-user ranking all run without another shuffle. Each started course meets all courses
    linked with it, so the users are dealt over as many tasks as keep each at about
    ``task_scores`` such meetings. A user whose courses share no viewer with any other
    course gets no rows.
    """
    spark = viewers.sparkSession
    path = new_run_path(spark, "coviewing") + "/pairs"
    pairs.select("course_a", "course_b", "shared_viewers").write.parquet(path)
    pairs = spark.read.parquet(path)
    small = is_small(pairs)
    linked = pairs.select(F.explode(F.array(
        F.struct(F.col("course_a").alias("course_id"), F.col("course_b").alias("candidate"), "shared_viewers"),
        F.struct(F.col("course_b").alias("course_id"), F.col("course_a").alias("candidate"), "shared_viewers")
    )).alias("edge")).select("edge.*", F.lit(False).alias("_started"))
    # Every course also meets itself, which marks it as started.
    itself = linked.select("course_id").distinct().select(
        "course_id", F.col("course_id").alias("candidate"), F.lit(0).cast("long").alias("shared_viewers"),
        F.lit(True).alias("_started"))
    edges = linked.unionByName(itself)

    meetings = viewers.groupBy("course_id").agg(F.count(F.lit(1)).alias("users")).join(
        edges.groupBy("course_id").agg(F.count(F.lit(1)).alias("edges")), "course_id").agg(
        F.sum(F.col("users") * F.col("edges"))).first()[0] or 0
    started = viewers.select("user_id", "course_id").repartition(meetings // task_scores + 1, "user_id")
    totals = (lookup_join(started, edges, "course_id", small=small)
              .groupBy("user_id", F.col("candidate").alias("course_id"))
              .agg(F.sum(F.col("shared_viewers").cast("double")).alias("score"), F.max("_started").alias("_started"))
              .where(~F.col("_started")))
    ranked = top_k_per_group(totals, ["user_id"], [F.desc("score"), F.asc("course_id")], k)
    return ranked.select("user_id", "course_id", "score", F.col("rank").cast("int").alias("rank"))
