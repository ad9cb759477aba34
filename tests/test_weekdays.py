"""Log entries per level and day of the week on built rows with odd cases."""

from __future__ import annotations

from learnlytics.operators.logs import weekday_profile


def test_weekdays_follow_the_written_date(spark):
    logs = spark.createDataFrame([
        ("ERROR", "2026-01-05 09:00:00"),   # a Monday
        ("ERROR", "2026-1-5 23:59:59"),     # unpadded: the same Monday
        ("ERROR", "2026-01-11T00:00:00Z"),  # ISO with T and Z: a Sunday
        ("INFO", "2025-12-31 12:00:00"),    # a Wednesday
        ("INFO", "2026-02-30 10:00:00"),    # impossible date: left out
        ("INFO", "31/12/2025 23:59:59"),    # another layout: left out
        ("INFO", None),                     # no time: left out
        ("info", "2025-12-31 12:00:00"),    # lower case is a level of its own
    ], "level string, datetime string")
    got = sorted(tuple(r) for r in weekday_profile(logs).collect())
    assert got == [("ERROR", 1, "Monday", 2), ("ERROR", 7, "Sunday", 1),
                   ("INFO", 3, "Wednesday", 1), ("info", 3, "Wednesday", 1)]
