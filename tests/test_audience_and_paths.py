"""Audience over spans of days, paths through courses and the return forecast, on made-up views."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from learnlytics.operators import audience, course_paths, return_forecast
from learnlytics.sources.tables import CHAPTER_VIEWS, CHAPTERS

# Chapter 10 * c + i belongs to course c.
CATALOGUE = [(10 * course + i, course) for course in range(1, 7) for i in range(3)]


def tables(spark, rows):
    return spark.createDataFrame(rows, CHAPTER_VIEWS), spark.createDataFrame(CATALOGUE, CHAPTERS)


def test_spans_are_answered_from_stored_days(spark, scratch_dir):
    draw = random.Random(5)
    days = [f"2025-{month:02d}-{day:02d}" for month in (1, 2, 4) for day in (1, 15, 28)]
    rows = [(draw.randrange(3000), draw.choice(CATALOGUE)[0], f"{draw.choice(days)} 08:00:00") for _ in range(20000)]
    odd = [(None, 10, "2025-01-01 08:00:00"), (1, 999, "2025-01-01 08:00:00"), (1, 10, "2025-02-30 08:00:00"), (1, 10, None)]
    audience.daily_viewers(*tables(spark, rows + odd)).write.parquet(scratch_dir + "/daily")
    daily = spark.read.parquet(scratch_dir + "/daily")
    watched = {(chapter // 10, day[:10], user) for user, chapter, day in rows}

    def exact(course, first, last):
        return len({user for c, day, user in watched if c == course and first <= day <= last})

    for first, last in (("2025-01-15", "2025-02-01"), ("2025-01-01", "2025-12-31")):
        for r in audience.viewers_between(daily, first, last).collect():
            assert abs(r.approx_viewers - exact(r.course_id, first, last)) <= 0.05 * exact(r.course_id, first, last)
    spans = audience.month_spans(daily).collect()
    months = ["2025-01-01", "2025-02-01", "2025-04-01"]
    assert {(r.course_id, str(r.from_month), str(r.to_month)) for r in spans} == {
        (c, a, b) for c in range(1, 7) for a, b in itertools.combinations_with_replacement(months, 2)}
    for r in spans:
        want = exact(r.course_id, str(r.from_month), str(r.to_month)[:8] + "31")
        assert abs(r.approx_viewers - want) <= 0.05 * want


def test_a_day_summed_up_twice_counts_once(spark):
    daily = audience.daily_viewers(*tables(spark, [(u, 10, "2025-01-01 08:00:00") for u in range(50)]))
    later = audience.daily_viewers(*tables(spark, [(u, 11, "2025-01-01 09:00:00") for u in range(25, 60)]))
    assert [r.approx_viewers for r in audience.month_spans(daily.unionByName(later)).collect()] == [60]


def test_paths_equal_a_brute_force_count(spark):
    draw = random.Random(11)
    rows = []
    for user in range(60):
        courses = [1, 2, 3, 4, 5] if user % 3 == 0 else draw.sample(range(1, 7), draw.randrange(1, 6))
        rows += [(user, 10 * course, f"2025-01-01 {hour:02d}:00:00") for hour, course in enumerate(courses)]
        rows.append((user, 10 * courses[0] + 1, "2025-03-01 00:00:00"))  # watched again later
    histories = course_paths.course_histories(*tables(spark, rows)).cache()
    followers = {}
    for r in histories.collect():
        for length in range(2, len(r.courses) + 1):
            for path in itertools.combinations(r.courses, length):
                followers[path] = followers.get(path, 0) + 1
    for percent in (5, 20):
        found = {tuple(r.path): r.viewers for r in course_paths.frequent_paths(histories, percent).collect()}
        assert found == {path: n for path, n in followers.items() if 100 * n >= percent * 60}
    assert course_paths.frequent_paths(histories.limit(0)).collect() == []


def test_courses_started_at_once_go_by_id(spark):
    rows = [(1, 30, "2025-01-01 08:00:00"), (1, 20, "2025-01-01 08:00:00"), (1, 10, "2025-01-01 09:00:00")]
    assert course_paths.course_histories(*tables(spark, rows)).first().courses == [2, 3, 1]


def test_forecast_learns_habits_and_knows_no_future(spark):
    # Even users watch every month; odd ones once.
    rows = [(user, 10, f"2025-{month:02d}-{1 + user % 28:02d} 10:00:00") for month in range(1, 7) for user in range(0, 200, 2)]
    rows += [(1000 * month + user, 10, f"2025-{month:02d}-{1 + user % 28:02d} 10:00:00")
             for month in range(1, 7) for user in range(1, 200, 2)]

    def forecast(rows):
        habits = return_forecast.monthly_habits(tables(spark, rows)[0]).cache()
        return {(str(r.month), r.user_id): (r.return_probability, r.returned)
                for r in return_forecast.return_forecast(habits).collect()}

    found = forecast(rows)
    assert len(found) == 400
    for (month, user), (probability, returned) in found.items():
        assert returned == (None if month == "2025-06-01" else user < 1000)
        assert probability > 0.9 if user < 1000 else probability < 0.1
    until_may = forecast([r for r in rows if r[2] < "2025-06"])
    for user in (0, 5001):
        assert abs(until_may["2025-05-01", user][0] - found["2025-05-01", user][0]) < 1e-6
    assert forecast([]) == {}
    assert forecast(rows[:1]) == {("2025-01-01", 0): (0.5, None)}
