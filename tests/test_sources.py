"""Readers and sinks: declared schemas, CSV edge cases and exactly-once changelogs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from learnlytics.sources.sinks import latest_revision, summed_deltas, write_batch_partition
from learnlytics.sources.tables import (
    CHAPTER_VIEWS,
    COURSE_TITLES,
    scan_csv_glob,
    scan_csv_header,
    scan_csv_positional,
    scan_text,
)


def _write(path: str, text: str) -> str:
    with open(path, "w", newline="") as handle:
        handle.write(text)
    return path


def test_positional_csv_keeps_crlf_titles_untrimmed(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "titles.csv"),
                  '1,How to Spark\r\n2,Trailing space \r\n3,"Commas, quoted"')
    rows = [tuple(r) for r in scan_csv_positional(spark, path, COURSE_TITLES).collect()]
    assert rows == [(1, "How to Spark"), (2, "Trailing space "), (3, "Commas, quoted")]


def test_positional_csv_fails_fast_on_a_bad_id(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "bad.csv"), "x1,Title\n")
    with pytest.raises(Exception):
        scan_csv_positional(spark, path, COURSE_TITLES).collect()


def test_glob_reads_every_view_file(spark, scratch_dir):
    for i in range(3):
        _write(os.path.join(scratch_dir, f"views-{i}.csv"), f"{i},{i + 10},2026-01-01 00:00:0{i}\n")
    df = scan_csv_glob(spark, os.path.join(scratch_dir, "views-*.csv"), CHAPTER_VIEWS,
                       keep=("user_id", "chapter_id"))
    assert sorted(tuple(r) for r in df.collect()) == [(0, 10), (1, 11), (2, 12)]


def test_header_csv_is_all_text(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "students.csv"),
                  "student_id,subject,year,score\nS1,Math,2010, 67\nS2,Math,n/a,ABS\n")
    df = scan_csv_header(spark, path)
    assert all(t == "string" for _, t in df.dtypes)
    assert [r.score for r in df.collect()] == [" 67", "ABS"]


def test_text_lines(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "input.txt"), "one\r\ntwo  \n\n   \n")
    assert [r.line for r in scan_text(spark, path).collect()] == ["one", "two  ", "", "   "]


def test_batch_partitions_are_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    write_batch_partition(first, path, 0)
    write_batch_partition(spark.createDataFrame([("a", 5)], "k string, n long"), path, 1)
    write_batch_partition(spark.createDataFrame([("a", 5)], "k string, n long"), path, 1)
    log = spark.read.parquet(path)
    assert {tuple(r) for r in latest_revision(log, ["k"]).collect()} == {("a", 5), ("b", 2)}
    assert {tuple(r) for r in summed_deltas(log, ["k"], "n").collect()} == {("a", 6), ("b", 2)}
    assert log.where(F.col("_batch") == 1).count() == 1


def test_csv_exports_round_trip(spark, sf0001, scratch_dir):
    from learnlytics.operators import exams as X
    from learnlytics.sources.tables import CSV_WITH_HEADER, read_table

    for name in ("exam_results", "log_entries", "chapters", "course_titles", "chapter_views"):
        parquet = read_table(spark, sf0001, name)
        (parquet.coalesce(1).write.option("header", str(name in CSV_WITH_HEADER).lower())
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(os.path.join(scratch_dir, f"{name}.csv")))
        from_csv = read_table(spark, scratch_dir, name, fmt="csv")
        assert from_csv.schema == parquet.schema
        # An empty CSV field reads as NULL, so compare with empty strings as NULL.
        text = [f.name for f in parquet.schema if f.dataType.simpleString() == "string"]
        blanked = parquet.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if c in text else c
                                   for c in parquet.columns])
        assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, blanked.collect())), name
    report_csv = X.exam_report(read_table(spark, scratch_dir, "exam_results", fmt="csv")).collect()
    # Empty and missing scores both count as missing, so the report is unchanged.
    report = X.exam_report(read_table(spark, sf0001, "exam_results")).collect()
    assert sorted(map(repr, report_csv)) == sorted(map(repr, report))
