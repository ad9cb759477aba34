"""Column expressions for logs: level extraction and strict time parsing.

Log exports carry their time as free text. A time is *readable* when it is a real
calendar date and time written as ``yyyy-M-d HH:mm:ss`` (one- or two-digit month and
day, a space or ``T`` before the time, optionally a trailing ``Z``). Month, day and hour
are taken as written, so the session time zone never shifts a log entry into another
month or hour.

Raw log lines look like ``LEVEL,EEE MMM dd HH:mm:ss zzz yyyy`` (``java.util.Date``
text). Spark's datetime patterns cannot parse day-of-week text, so the date is matched
with a regular expression and rebuilt with ``try_make_timestamp`` in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first: the column names of the month pivot.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# English month and weekday abbreviations used in java.util.Date text.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_ABBREVIATIONS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# The levels a well-formed log line may carry.
LOG_LEVELS = ["DEBUG", "INFO", "WARN", "ERROR", "FATAL"]

LOG_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
LINE_DATE_PATTERN = (r"^(Sun|Mon|Tue|Wed|Thu|Fri|Sat) "
                     r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
                     r"([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})\z")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_level(line: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole line; untrimmed and case-sensitive."""
    return F.substring_index(_col(line), sep, 1)


def _log_time_fields(c: Column) -> list[Column]:
    """Year, month, day, hour, minute, second of text in the accepted layout.

    Only string slicing (no regular expressions): the layout is checked separately with
    one ``rlike``. The time is always the last eight characters before an optional 'Z'.
    """
    no_zone = F.when(c.endswith("Z"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    year = F.substring_index(no_zone, "-", 1)
    month = F.substring_index(F.substring_index(no_zone, "-", 2), "-", -1)
    day_and_time = F.substring_index(no_zone, "-", -1)
    day = day_and_time.substr(F.lit(1), F.length(day_and_time) - 9)
    clock = F.substring(no_zone, -8, 8)
    return [year.try_cast("int"), month.try_cast("int"), day.try_cast("int"),
            F.substring(clock, 1, 2).try_cast("int"), F.substring(clock, 4, 2).try_cast("int"),
            F.substring(clock, 7, 2).try_cast("int")]


def is_readable_log_time(text: str | Column) -> Column:
    """True when the text is a real date and time in one of the accepted layouts."""
    c = _col(text)
    y, mo, d, h, mi, s = _log_time_fields(c)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    return F.coalesce(c.rlike(LOG_DATETIME_PATTERN) & (s < 60) & ts.isNotNull(), F.lit(False))


def log_time_field(text: str | Column, field: str) -> Column:
    """``year``, ``month``, ``day`` or ``hour`` as written; meaningful for readable times.

    Cheap (one split), so filter with ``is_readable_log_time`` first and extract after.
    """
    index = {"year": 0, "month": 1, "day": 2, "hour": 3}[field]
    return _log_time_fields(_col(text))[index]


def parse_log_datetime(text: str | Column) -> Column:
    """Struct ``(year, month, day, hour, ts)`` of a readable log time, else NULL.

    ``ts`` is the written wall-clock time read as UTC.
    """
    c = _col(text)
    y, mo, d, h, mi, s = _log_time_fields(c)
    ts = F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC"))
    return F.when(is_readable_log_time(c), F.struct(
        y.alias("year"), mo.alias("month"), d.alias("day"), h.alias("hour"), ts.alias("ts")))


def month_name(month_number: str | Column) -> Column:
    """English month name of a month number 1-12."""
    return F.try_element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month_number))


def parse_line_date(text: str | Column) -> Column:
    """Timestamp of ``EEE MMM dd HH:mm:ss UTC yyyy`` text naming a real time, else NULL.

    The layout is checked with one ``rlike``; it is fixed-width, so the fields are then
    plain substrings. The weekday must agree with the date.
    """
    c = _col(text)

    def cut(start: int, length: int) -> Column:
        return F.substring(c, start, length)

    weekday = F.array_position(F.array(*[F.lit(w) for w in WEEKDAY_ABBREVIATIONS]), cut(1, 3))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), cut(5, 3)).cast("int")
    day, hour, minute, second = (cut(start, 2).try_cast("int") for start in (9, 12, 15, 18))
    year = cut(25, 4).try_cast("int")
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    # Sunday is 1; the epoch day 0 (1970-01-01) was a Thursday.
    weekday_of_date = F.pmod(F.floor(F.unix_seconds(ts) / 86400) + 4, F.lit(7)) + 1
    valid = c.rlike(LINE_DATE_PATTERN) & (second < 60) & ts.isNotNull() & (weekday == weekday_of_date)
    return F.when(valid, ts)


def split_log_line(line: str | Column, sep: str = ",") -> tuple[Column, Column, Column]:
    """``(level, rest, has_sep)`` of a raw log line split at its first ``sep``."""
    c = _col(line)
    pos = F.instr(c, sep)
    has_sep = pos > 0
    rest = F.when(has_sep, c.substr(pos + 1, F.length(c)))
    return extract_level(c, sep), rest, has_sep
