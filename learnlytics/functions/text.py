"""Column expressions for subtitle text: line cleanup, splitting and token rules.

Splitting follows the classic Java ``String.split(" ")`` behaviour that subtitle
keyword jobs have always used: split on the single space character, keep leading and
inner empty tokens, drop trailing empty tokens. An empty line yields one empty token
and a line of only spaces yields none. Tabs are not separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMING_MARKER = "-->"
# Characters deleted from every token after lower-casing.
DELETED_CHARACTERS = ".,"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: str | Column) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def is_caption_text(line: str | Column) -> Column:
    """True for a caption line: not empty and no timing arrow. Expects a CR-free line."""
    c = _col(line)
    return (c != "") & ~c.contains(TIMING_MARKER)


def split_tokens(line: str | Column) -> Column:
    """Array of the line's space-separated tokens, with trailing empty tokens dropped."""
    c = _col(line)
    trimmed = F.rtrim(c, F.lit(" "))
    return (F.when((trimmed == "") & (c != ""), F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ")))


def normalize_token(token: str | Column) -> Column:
    """Lower-case the token, then delete every '.' and ','."""
    return F.translate(F.lower(_col(token)), DELETED_CHARACTERS, "")


def is_int32(token: str | Column) -> Column:
    """True when the token is a signed 32-bit integer written in ASCII digits.

    Without a regular expression: removing the ASCII digits must leave nothing or a
    lone sign (no spaces, tabs or other characters), and the integer cast checks the
    sign's place and the range.
    """
    c = _col(token)
    rest = F.translate(c, "0123456789", "")
    return rest.isin("", "+", "-") & c.try_cast("int").isNotNull()


def is_noise_token(token: str | Column) -> Column:
    """Tokens that never count as words: 32-bit integers and anything with an apostrophe."""
    c = _col(token)
    return is_int32(c) | c.contains("'")
