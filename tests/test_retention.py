"""Cohort retention: built rows with odd cases, a brute-force check and a law on sf0.01."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from learnlytics.operators.engagement import viewer_retention
from learnlytics.plans import engagement
from learnlytics.sources.tables import read_table

VIEWS = "user_id bigint, chapter_id bigint, date_and_time string"


def _rows(df):
    return sorted((r.cohort_month, r.months_since, r.active_viewers, r.cohort_size,
                   round(r.retention, 9)) for r in df.collect())


def test_built_rows_with_odd_cases(spark):
    rows = [
        (1, 10, "2025-12-31 23:59:59"),   # cohort December 2025
        (1, 11, "2026-01-01 00:00:00"),   # the next month crosses the year
        (1, 11, "2026-01-01 00:00:00"),   # an exact copy counts once
        (1, 12, "2026-03-05 10:00:00"),
        (2, 10, "2026-01-15 08:00:00"),   # cohort January 2026
        (2, 10, "2026-02-30 08:00:00"),   # impossible date: ignored
        (3, 10, "2026-01-02 12:00:60"),   # second 60: ignored, user 3 has no readable view
        (None, 10, "2025-12-01 00:00:00"),  # anonymous: ignored
        (4, 10, None),                    # no time: ignored
        (5, 10, "2026-1-05 08:00:00"),    # malformed: ignored
        (6, 10, "2026-01-20 09:00:00"),
        (6, 10, "2026-03-20 09:00:00"),
    ]
    got = _rows(viewer_retention(spark.createDataFrame(rows, VIEWS)))
    dec, jan = dt.date(2025, 12, 1), dt.date(2026, 1, 1)
    assert got == [
        (dec, 0, 1, 1, 1.0), (dec, 1, 1, 1, 1.0), (dec, 3, 1, 1, 1.0),
        (jan, 0, 2, 2, 1.0), (jan, 2, 1, 2, 0.5),
    ]


def test_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(600):
        user = rng.choice([None] + list(range(40)) + [0] * 80)  # user 0 is a heavy viewer
        day = dt.datetime(2025, 6, 1) + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 400))
        rows.append((user, rng.randrange(5), day.strftime("%Y-%m-%d %H:%M:%S")))
    active: dict[int, set[int]] = {}
    for user, _, text in rows:
        if user is not None:
            active.setdefault(user, set()).add(int(text[:4]) * 12 + int(text[5:7]) - 1)
    cells: dict[tuple[int, int], int] = {}
    for months in active.values():
        first = min(months)
        for m in months:
            cells[(first, m - first)] = cells.get((first, m - first), 0) + 1
    want = sorted((dt.date(f // 12, f % 12 + 1, 1), k, n, cells[(f, 0)], round(n / cells[(f, 0)], 9))
                  for (f, k), n in cells.items())
    assert _rows(viewer_retention(spark.createDataFrame(rows, VIEWS))) == want


def test_cohorts_hold_every_timed_viewer_once(spark, sf001):
    result = engagement.viewer_retention(spark, sf001)
    first = result.where(F.col("months_since") == 0)
    assert first.where(F.col("retention") != 1.0).count() == 0
    assert result.where((F.col("retention") <= 0) | (F.col("retention") > 1)).count() == 0
    timed = (read_table(spark, sf001, "chapter_views")
             .where(F.col("user_id").isNotNull())
             .where(F.col("date_and_time").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
             .where(F.try_to_timestamp("date_and_time", F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()))
    viewers = timed.select("user_id").distinct().count()
    assert first.agg(F.sum("cohort_size")).first()[0] == viewers
