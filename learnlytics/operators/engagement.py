"""Viewing engagement: who finishes which course, and how courses rank by completion.

A view is a (user, chapter, time) row. Rewatches are common and some rows are exact
copies, so completion is always measured on distinct (user, chapter) pairs. Views by an
anonymous (NULL) user never count toward completion. Views of chapters the catalogue
does not list are dropped by the inner join to the catalogue.

Plan shape of the ranking: the catalogue is broadcast (size-checked) to the views, the
distinct-chapter count per (course, user) needs one shuffle keyed on (course, user) with
map-side de-duplication, and the per-course sum is one more small shuffle. A hot chapter
or a heavy viewer is bounded after the first map-side step: a (course, user) key carries
at most one row per chapter of the course per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.engagement import (
    completion_percent,
    completion_points,
    view_day,
    view_month,
    view_time,
)
from learnlytics.operators.relational import (
    is_small,
    lookup_join,
    rows_and_distinct,
    top_k,
)


def known_viewer_views(views: DataFrame) -> DataFrame:
    """Views by a known (non-NULL) user."""
    return views.where(F.col("user_id").isNotNull())


def distinct_views(views: DataFrame) -> DataFrame:
    """Distinct (user_id, chapter_id) pairs of known users; a rewatch counts once."""
    return known_viewer_views(views).select("user_id", "chapter_id").distinct()


def views_with_course(views: DataFrame, chapters: DataFrame, small: bool | None = None) -> DataFrame:
    """Each view of a catalogued chapter with its course_id (a bag: repeats kept)."""
    return lookup_join(views, chapters.select("chapter_id", "course_id"), "chapter_id", small=small)


def chapters_per_course(chapters: DataFrame, name: str = "chapters") -> DataFrame:
    """Number of catalogue rows per course."""
    return chapters.groupBy("course_id").agg(F.count(F.lit(1)).alias(name))


def watched_chapters(views: DataFrame, chapters: DataFrame, small: bool | None = None) -> DataFrame:
    """(course_id, user_id, watched): distinct catalogued chapters each user viewed.

    The chapters are gathered as a set, at most the course's own, so one shuffle will do.
    """
    attached = views_with_course(
        known_viewer_views(views).select("user_id", "chapter_id"), chapters, small=small)
    return (attached.groupBy("course_id", "user_id")
            .agg(F.size(F.collect_set("chapter_id")).cast("long").alias("watched")))


def user_course_progress(views: DataFrame, chapters: DataFrame, inclusive: bool = False) -> DataFrame:
    """Per (course, user): watched, total, truncated percent and completion points.

    The catalogue is counted once; chapters per course is never larger, so the same
    check decides both broadcasts.
    """
    small = is_small(chapters)
    totals = chapters_per_course(chapters, name="total")
    progress = lookup_join(watched_chapters(views, chapters, small=small), totals, "course_id",
                           small=small)
    return (progress
            .withColumn("percent", completion_percent("watched", "total"))
            .withColumn("points", completion_points("percent", inclusive=inclusive))
            .select("course_id", "user_id", "watched", "total", "percent", "points"))


def course_scores(progress: DataFrame) -> DataFrame:
    """Sum of completion points per course (0 allowed)."""
    return progress.groupBy("course_id").agg(F.sum("points").cast("long").alias("score"))


def scores_with_title(scores: DataFrame, titles: DataFrame) -> DataFrame:
    """Scores of titled courses with the exact title text."""
    return lookup_join(scores, titles.select("course_id", "title"), "course_id")


def course_ranking(views: DataFrame, chapters: DataFrame, titles: DataFrame,
                   k: int = 40, inclusive: bool = False) -> DataFrame:
    """The ``k`` titled courses with the highest completion score.

    Ties on score are broken by ascending course_id so the ranking is repeatable.
    """
    progress = user_course_progress(views, chapters, inclusive=inclusive)
    ranked = scores_with_title(course_scores(progress), titles)
    return top_k(ranked.select("course_id", "title", "score"),
                 [F.desc("score"), F.asc("course_id")], k)


def course_completion_summary(progress: DataFrame) -> DataFrame:
    """Per course: viewers, viewers who watched every chapter, mean completion percent."""
    return progress.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("watched") == F.col("total")).cast("long").alias("completers"),
        F.avg("percent").alias("avg_percent"))


def user_completion_counts(progress: DataFrame) -> DataFrame:
    """Per user: courses started and courses fully watched."""
    return progress.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("courses_started"),
        F.count_if(F.col("watched") == F.col("total")).cast("long").alias("courses_completed"))


def chapter_view_counts(views: DataFrame) -> DataFrame:
    """Per chapter: raw views (repeats, anonymous included) and distinct known viewers."""
    return rows_and_distinct(views, ["chapter_id"], "user_id")


def orphan_chapter_views(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Views and viewers of chapter ids that the catalogue does not list."""
    orphans = lookup_join(views, chapters.select("chapter_id"), "chapter_id", how="left_anti")
    return rows_and_distinct(orphans, ["chapter_id"], "user_id")


def course_chapter_funnel(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Distinct viewers of every catalogued chapter with its position in the course."""
    viewers = rows_and_distinct(views.select("chapter_id", "user_id"), ["chapter_id"], "user_id")
    in_course = Window.partitionBy("course_id").orderBy("chapter_id")
    positioned = chapters.select("course_id", "chapter_id").withColumn(
        "position", F.row_number().over(in_course))
    joined = positioned.join(viewers.select("chapter_id", "viewers"), "chapter_id", "left")
    return joined.select("course_id", "chapter_id", "position",
                         F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"))


def course_views_by_month(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per course and month of a well-formed view time: views and distinct known viewers."""
    timed = (views.where(view_time("date_and_time").isNotNull())
             .withColumn("month", view_month("date_and_time")))
    attached = views_with_course(timed.select("user_id", "chapter_id", "month"), chapters)
    return rows_and_distinct(attached, ["course_id", "month"], "user_id")


def catalogue_gaps(chapters: DataFrame, titles: DataFrame) -> DataFrame:
    """Courses with chapters but no title ('untitled') or a title but no chapters."""
    with_chapters = chapters.select("course_id").distinct().withColumn("_c", F.lit(True))
    with_title = titles.select("course_id").distinct().withColumn("_t", F.lit(True))
    both = with_chapters.join(with_title, "course_id", "full_outer")
    return (both.where(F.col("_c").isNull() | F.col("_t").isNull())
            .select("course_id",
                    F.when(F.col("_t").isNull(), F.lit("untitled"))
                    .otherwise(F.lit("no_chapters")).alias("gap")))


def split_valid_views(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, invalid) views: valid rows have a viewer and a well-formed real view time.

    Valid rows become (user_id, chapter_id, viewed_at) with the time read as UTC; invalid
    rows are returned unchanged. Every input row is in exactly one of the two.
    """
    tagged = views.withColumn("_viewed_at", view_time("date_and_time"))
    ok = F.col("user_id").isNotNull() & F.col("_viewed_at").isNotNull()
    valid = tagged.where(ok).select("user_id", "chapter_id", F.col("_viewed_at").alias("viewed_at"))
    invalid = tagged.where(~ok | ok.isNull()).drop("_viewed_at")
    return valid, invalid


def watch_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions: a user's timed views with no gap longer than ``gap_minutes``.

    One row per session: user_id, session (1, 2, ... per user in time order),
    session_start, session_end, views and chapters (distinct chapters watched). Views
    without a known user or a readable time are left out. Rewatches within a second are
    counted together first, so what a session gathers is bounded by its seconds.
    """
    gap = f"{int(gap_minutes)} minutes"
    timed = (known_viewer_views(views)
             .withColumn("viewed_at", view_time("date_and_time"))
             .where(F.col("viewed_at").isNotNull())
             .groupBy("user_id", "chapter_id", "viewed_at").agg(F.count(F.lit(1)).alias("n")))
    sessions = timed.groupBy("user_id", F.session_window("viewed_at", gap).alias("_window")).agg(
        F.min("viewed_at").alias("session_start"), F.max("viewed_at").alias("session_end"),
        F.sum("n").cast("long").alias("views"),
        F.size(F.collect_set("chapter_id")).cast("long").alias("chapters"))
    in_time = Window.partitionBy("user_id").orderBy("session_start")
    return sessions.select("user_id", F.row_number().over(in_time).cast("long").alias("session"),
                           "session_start", "session_end", "views", "chapters")


def chapter_positions(chapters: DataFrame) -> DataFrame:
    """(course_id, chapter_id, position): 1-based place of each chapter in its course."""
    in_course = Window.partitionBy("course_id").orderBy("chapter_id")
    return chapters.select("course_id", "chapter_id").withColumn(
        "position", F.row_number().over(in_course))


def course_dropoff(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per catalogued chapter: known viewers whose furthest chapter in the course is it.

    The furthest chapter is the highest catalogue position among the chapters a viewer
    watched; viewers who reached the last chapter stop there. One row per chapters row:
    course_id, chapter_id, position, stopped (0 when nobody stops there). Per (course,
    user) the furthest position is a partially aggregated maximum, so heavy viewers and
    hot chapters collapse before the shuffle.
    """
    positions = chapter_positions(chapters)
    small = is_small(chapters)
    watched = lookup_join(known_viewer_views(views).select("user_id", "chapter_id"),
                          positions, "chapter_id", small=small)
    furthest = watched.groupBy("course_id", "user_id").agg(F.max("position").alias("position"))
    stopped = furthest.groupBy("course_id", "position").agg(F.count(F.lit(1)).alias("stopped"))
    return (positions.join(stopped, ["course_id", "position"], "left")
            .select("course_id", "chapter_id", "position",
                    F.coalesce("stopped", F.lit(0)).cast("long").alias("stopped")))



def course_rewatch_rates(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per catalogued course: how much of its viewing by known viewers is rewatching.

    One row per course with views: course_id, views (rows by known viewers),
    distinct_pairs (distinct viewer and chapter pairs), rewatches (views beyond the first
    of each pair) and rewatch_share (rewatches / views). Views are first counted per
    (user, chapter) with map-side partial aggregation, so a hot chapter spreads over its
    viewers; the catalogue join then runs on those counts, not on the raw views.
    """
    pairs = (known_viewer_views(views).groupBy("user_id", "chapter_id")
             .agg(F.count(F.lit(1)).alias("_n")))
    attached = lookup_join(pairs, chapters.select("chapter_id", "course_id"), "chapter_id")
    totals = attached.groupBy("course_id").agg(F.sum("_n").cast("long").alias("views"),
                                               F.count(F.lit(1)).alias("distinct_pairs"))
    rewatches = F.col("views") - F.col("distinct_pairs")
    return totals.select("course_id", "views", "distinct_pairs", rewatches.alias("rewatches"),
                         (rewatches / F.col("views")).alias("rewatch_share"))


def time_to_complete(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Per catalogued course: how long viewers took to watch every chapter of it.

    Only views by known viewers with a readable time count. A viewer completes a course
    at the first time they have watched each of its chapters, that is the latest of
    their first views of the chapters; the time taken runs from their first view in the
    course. One row per course with at least one completer: course_id, completers,
    mean_hours and longest_hours. First views are partial minima per (course, user,
    chapter), so rewatches and heavy viewers collapse before the shuffle; the course
    sizes come from the catalogue.
    """
    small = is_small(chapters)
    timed = (known_viewer_views(views)
             .select("user_id", "chapter_id",
                     F.unix_seconds(view_time("date_and_time")).alias("t"))
             .where(F.col("t").isNotNull()))
    attached = lookup_join(timed, chapters.select("chapter_id", "course_id"), "chapter_id",
                           small=small)
    first_views = attached.groupBy("course_id", "user_id", "chapter_id").agg(F.min("t").alias("t"))
    per_user = first_views.groupBy("course_id", "user_id").agg(
        F.count(F.lit(1)).alias("watched"), F.min("t").alias("started"),
        F.max("t").alias("finished"))
    totals = chapters_per_course(chapters, "total")
    done = (lookup_join(per_user, totals, "course_id", small=small)
            .where(F.col("watched") == F.col("total"))
            .withColumn("_hours", (F.col("finished") - F.col("started")) / 3600.0))
    return done.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("completers"), F.avg("_hours").alias("mean_hours"),
        F.max("_hours").alias("longest_hours"))


def active_viewers(views: DataFrame) -> DataFrame:
    """Daily, weekly (7 days) and monthly (30 days) active viewers of every calendar day.

    Known viewers with a readable time count on the day as written. One row per day from
    the first to the last day with a view: day, daily, weekly, monthly. A viewer's day
    counts until its span ends or their next active day takes over, so each adds one start
    and one end per measure, never one row per day of the span. The running sums go over
    one row per calendar day.
    """
    days = (known_viewer_views(views).select("user_id", view_day("date_and_time").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    active = days.withColumn("next", F.lead("day").over(
        Window.partitionBy("user_id").orderBy("day")))

    def change(at: Column, daily: int, weekly: int, monthly: int) -> Column:
        return F.struct(at.alias("day"), F.lit(daily).alias("daily"), F.lit(weekly).alias("weekly"),
                        F.lit(monthly).alias("monthly"))

    end = lambda span: F.least(F.date_add("day", span), F.col("next"))
    per_day = active.select(F.inline(F.array(
        change(F.col("day"), 1, 1, 1), change(end(7), 0, -1, 0), change(end(30), 0, 0, -1)))).groupBy(
        "day").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    span = per_day.where(F.col("daily") > 0).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(per_day, "day", "left").select(
        "day", F.coalesce("daily", F.lit(0)).cast("long").alias("daily"),
        F.sum("weekly").over(so_far).alias("weekly"), F.sum("monthly").over(so_far).alias("monthly"))


def course_starts(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """user_id, course_id and ``started``: each viewer's earliest view of a course with a readable time."""
    timed = (known_viewer_views(views)
             .select("user_id", "chapter_id", view_time("date_and_time").alias("viewed_at"))
             .where(F.col("viewed_at").isNotNull()))
    return (views_with_course(timed, chapters).groupBy("user_id", "course_id")
            .agg(F.min("viewed_at").alias("started")))


def next_courses(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Which course viewers start next after starting a given one.

    A viewer starts a course at their earliest view with a readable time; at equal times
    the lower course_id comes first. One row per pair that occurs: course_id,
    next_course_id (NULL where nothing follows), viewers and their share of the course's
    viewers.
    """
    starts = course_starts(views, chapters)
    in_turn = Window.partitionBy("user_id").orderBy("started", "course_id")
    steps = (starts.withColumn("next_course_id", F.lead("course_id").over(in_turn))
             .groupBy("course_id", "next_course_id").agg(F.count(F.lit(1)).alias("viewers")))
    everyone = F.sum("viewers").over(Window.partitionBy("course_id"))
    return steps.select("course_id", "next_course_id", "viewers",
                        (F.col("viewers") / everyone).alias("share"))


def monthly_attention(views: DataFrame, chapters: DataFrame) -> DataFrame:
    """Each month's viewers divided among the courses they watched, the basis for paying authors.

    Every viewer brings one unit a month, divided by the number of different chapters that they
    watched of each course. One row per year, month and course: viewers, units (the parts it
    receives) and share (units / the month's viewers). Only views with a known user, a readable
    time and a catalogued chapter count. Rewatches collapse before the first shuffle.
    """
    month = F.trunc(view_day("date_and_time"), "month")
    dated = known_viewer_views(views).select("user_id", "chapter_id", month.alias("_month")).where(
        "_month IS NOT NULL").distinct()
    watched = views_with_course(dated, chapters).groupBy("_month", "user_id", "course_id").agg(
        F.count(F.lit(1)).alias("_chapters"))
    everything = F.sum("_chapters").over(Window.partitionBy("_month", "user_id"))
    units = watched.withColumn("_part", F.col("_chapters") / everything).groupBy("_month", "course_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.sum("_part").alias("units"))
    # A month's units add up to its viewers.
    everyone = F.round(F.sum("units").over(Window.partitionBy("_month")))
    return units.select(F.year("_month").alias("year"), F.month("_month").alias("month"), "course_id",
                        "viewers", "units", (F.col("units") / everyone).alias("share"))


def viewer_retention(views: DataFrame) -> DataFrame:
    """Monthly cohort retention of known viewers.

    A viewer's cohort is the calendar month of their first view with a readable time.
    One row per cohort and month offset that has activity: cohort_month (first day of
    the month), months_since (0 for the cohort month), active_viewers (cohort members
    with a view in that month), cohort_size and retention (active_viewers / cohort_size).

    The months a viewer was active are gathered per user with a partially aggregated
    set, so a heavy viewer sends at most one entry per month from each map task: one
    shuffle keyed on user_id, bounded by the time span rather than by the view count.
    The cohort cells are then a small aggregation of (cohort, offset) keys.
    """
    # Unreadable times give a NULL month, which the set skips: the time is parsed once
    # per row, and a viewer with no readable time has an empty set and no cohort.
    at = view_time("date_and_time")
    timed = known_viewer_views(views).select(
        "user_id", (F.year(at) * 12 + F.month(at) - 1).alias("ym"))
    per_user = timed.groupBy("user_id").agg(F.collect_set("ym").alias("months"))
    active = per_user.select(F.array_min("months").alias("first_ym"),
                             F.explode("months").alias("ym"))
    cells = (active.groupBy("first_ym", (F.col("ym") - F.col("first_ym")).alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_viewers")))
    cohort = Window.partitionBy("first_ym")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_viewers"))).over(cohort)
    return (cells.withColumn("cohort_size", size)
            .select(F.make_date(F.floor(F.col("first_ym") / 12).cast("int"),
                                (F.col("first_ym") % 12 + 1).cast("int"),
                                F.lit(1)).alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"),
                    F.col("active_viewers").cast("long").alias("active_viewers"),
                    F.col("cohort_size").cast("long").alias("cohort_size"),
                    (F.col("active_viewers") / F.col("cohort_size")).alias("retention")))
