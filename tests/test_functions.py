"""Edge cases of the column rules: splitting, token cleaning, times, decoding, passing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from learnlytics.functions.exams import counted_score, passed
from learnlytics.functions.logs import parse_line_date, parse_log_datetime
from learnlytics.functions.text import is_noise_token, normalize_token, split_tokens, strip_carriage_return
from learnlytics.functions.views import decoded_text


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr).first()[0]


@pytest.mark.parametrize("line,tokens", [
    ("", [""]),
    ("   ", []),
    ("a b", ["a", "b"]),
    (" a", ["", "a"]),
    ("a  b", ["a", "", "b"]),
    ("a b  ", ["a", "b"]),
    ("a\tb c", ["a\tb", "c"]),
    ("x\t ", ["x\t"]),
])
def test_split_like_java(spark, line, tokens):
    assert _one(spark, line, split_tokens("v")) == tokens


@pytest.mark.parametrize("line,cleaned", [
    ("abc\r", "abc"), ("abc\r\r", "abc\r"), ("a\rb", "a\rb"), ("", ""),
])
def test_one_carriage_return_removed(spark, line, cleaned):
    assert _one(spark, line, strip_carriage_return("v")) == cleaned


@pytest.mark.parametrize("token,noise", [
    ("12", True), ("-7", True), ("+5", True), ("2147483647", True), ("-2147483648", True),
    ("2147483648", False), ("1e3", False), ("0x1f", False), ("", False), ("it's", True),
    ("3.2", False), ("plan?", False), ("007:", False), ("007", True), ("5-", False),
    ("+", False), ("-", False), ("\t5", False), ("5\t", False), ("+-5", False), ("١٢", False),
])
def test_noise_tokens(spark, token, noise):
    assert _one(spark, token, is_noise_token("v")) is noise


def test_cleaning_before_number_test(spark):
    df = spark.createDataFrame([("3.2",), ("1,000",), ("Plan.",), ("ÉCOLE",)], "v string")
    cleaned = [r[0] for r in df.select(normalize_token("v")).collect()]
    assert cleaned == ["32", "1000", "plan", "école"]
    assert [r[0] for r in df.select(is_noise_token(normalize_token("v"))).collect()] == [
        True, True, False, False]


@pytest.mark.parametrize("text,parts", [
    ("2025-04-07 09:03:11", (2025, 4, 7, 9)),
    ("2025-4-7 09:03:11", (2025, 4, 7, 9)),
    ("2025-06-15T08:30:00Z", (2025, 6, 15, 8)),
    ("2026-02-30 10:00:00", None),
    ("2026-13-01 10:00:00", None),
    ("2026-01-01 24:00:00", None),
    ("2026-01-01 10:00:60", None),
    ("31/12/2025 23:59:59", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("2026-01-01 10:00", None),
    ("2026-01-01  10:00:00", None),
    ("2025-04-07 09:03:11\n", None),
])
def test_readable_log_times(spark, text, parts):
    got = _one(spark, text, parse_log_datetime("v"))
    if parts is None:
        assert got is None
    else:
        assert (got.year, got.month, got.day, got.hour) == parts


@pytest.mark.parametrize("text,expected", [
    ("Mon Mar 02 10:15:30 UTC 2026", dt.datetime(2026, 3, 2, 10, 15, 30)),
    ("Tue Mar 02 10:15:30 UTC 2026", None),
    ("Mon Feb 30 10:15:30 UTC 2026", None),
    ("Mon Mar 02 10:15:30 CET 2026", None),
    ("Mon Mar 02 10:15:30 UTC 2026,retry=3", None),
    ("mon Mar 02 10:15:30 UTC 2026", None),
    ("Mon Mar 02 10:15:30 UTC 2026\n", None),
])
def test_line_dates(spark, text, expected):
    assert _one(spark, text, parse_line_date("v")) == expected


def test_utf8_decoding(spark):
    df = spark.createDataFrame([(bytearray(b"Intro "),), (bytearray(b"\xff\xfe"),), (None,),
                                (bytearray("Żółw".encode()),)], "v binary")
    assert [r[0] for r in df.select(decoded_text("v")).collect()] == ["Intro ", None, None, "Żółw"]


@pytest.mark.parametrize("subject,grade,expected", [
    ("Biology", "A+", True), ("Biology", "B", False), ("Biology ", "B", True),
    ("Math", "C", True), ("Math", "D", False), ("Math", "a", False),
    (None, "A", None), ("Math", None, None),
])
def test_pass_rule(spark, subject, grade, expected):
    df = spark.createDataFrame([(subject, grade)], "subject string, grade string")
    assert df.select(passed("subject", "grade")).first()[0] is expected


@pytest.mark.parametrize("score,value", [
    ("67", 67.0), (" 67", 67.0), ("67.0", 67.0), ("ABS", None), ("", None), ("1O0", None),
    (None, None), ("-5", None), ("1e2", None), ("67\n", None),
])
def test_counted_scores(spark, score, value):
    assert _one(spark, score, counted_score("v")) == value


def test_rules_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a b",)], "v string")
    plan = df.select(split_tokens("v"), normalize_token("v"), is_noise_token("v"),
                     parse_log_datetime("v"), parse_line_date("v"), F.lit(1))._jdf \
        .queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trailing_line_break_is_not_a_valid_year_or_time(spark):
    from learnlytics.functions.engagement import view_time
    from learnlytics.operators.exams import invalid_rows
    from learnlytics.sources.tables import EXAM_RESULTS

    assert _one(spark, "2026-01-31 23:59:59\n", view_time("v")) is None
    assert _one(spark, "2026-01-31 23:59:59", view_time("v")) == dt.datetime(2026, 1, 31, 23, 59, 59)
    rows = [("S1", "EC1", "Math", "2016\n", "1", "70", "B"), ("S2", "EC1", "Math", "2016", "1", "70", "B")]
    reasons = [r.reason for r in invalid_rows(spark.createDataFrame(rows, EXAM_RESULTS)).collect()]
    assert reasons == ["year"]
