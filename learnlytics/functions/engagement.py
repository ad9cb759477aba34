"""Column expressions for course completion: percent watched and completion points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def completion_percent(watched: str = "watched", total: str = "total") -> Column:
    """Truncated integer percentage of a course's chapters that a user watched."""
    return F.expr(f"CAST(({watched} * 100) div {total} AS INT)")


def completion_points(percent: str | Column = "percent", inclusive: bool = False) -> Column:
    """Points for one user's completion of one course.

    The default bands are strict on both sides, so 25, 50 and 90 percent earn nothing:
    above 90 earns 10, 51-89 earns 4, 26-49 earns 2. ``inclusive=True`` gives the
    continuous bands: above 90 earns 10, 50 and up earns 4, 25 and up earns 2.
    """
    p = F.col(percent) if isinstance(percent, str) else percent
    if inclusive:
        points = (F.when(p > 90, 10).when(p >= 50, 4).when(p >= 25, 2).otherwise(0))
    else:
        points = (F.when(p > 90, 10)
                  .when((p > 50) & (p < 90), 4)
                  .when((p > 25) & (p < 50), 2)
                  .otherwise(0))
    return points.cast("int")


VIEW_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def view_time(text: str | Column = "date_and_time") -> Column:
    """The view time read as UTC when written exactly as a real ``yyyy-MM-dd HH:mm:ss``.

    NULL for missing, malformed or impossible times (such as February 30 or second 60).
    """
    c = F.col(text) if isinstance(text, str) else text
    parts = [F.substring(c, start, length).try_cast("int")
             for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    ts = F.try_make_timestamp(*parts, F.lit("UTC"))
    return F.when(c.rlike(VIEW_TIME_PATTERN) & (parts[5] < 60), ts)


def view_day(text: str | Column = "date_and_time") -> Column:
    """The calendar day as written in a view time; NULL where ``view_time`` is."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(view_time(c).isNotNull(), F.substring(c, 1, 10).try_cast("date"))


def view_month(text: str | Column = "date_and_time") -> Column:
    """Month number as written in a ``yyyy-MM-dd HH:mm:ss`` view time."""
    c = F.col(text) if isinstance(text, str) else text
    return F.substring(c, 6, 2).try_cast("int")
