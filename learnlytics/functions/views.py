"""Column expressions for view records from the message-broker topic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decoded_text(value: str | Column = "value") -> Column:
    """The payload bytes as UTF-8 text, unchanged; NULL when missing or not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC; independent of the session time zone."""
    return F.unix_micros(_col(ts))


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to the epoch in UTC."""
    step = int(seconds) * 1_000_000
    return F.timestamp_micros(F.floor(epoch_micros(ts) / step) * step)
