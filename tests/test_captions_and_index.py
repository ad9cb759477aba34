"""Captions, the search index and keyword trends on small hand-worked files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from learnlytics.operators import captions, keyword_trends, keywords, search_index
from learnlytics.plans import keywords as plans
from learnlytics.sources.tables import SUBTITLE_FILES, SUBTITLE_LINES, read_table


def lines(spark, *files):
    """Made-up subtitle files; each is a list of lines, numbered from 1."""
    rows = [(track, 7, "en", n, line) for track, file in enumerate(files) for n, line in enumerate(file, 1)]
    return spark.createDataFrame(rows, SUBTITLE_LINES)


def cues(df):
    rows = captions.subtitle_cues(df).orderBy("track_id", "cue").collect()
    return [(r.track_id, r.cue, r.start_ms, r.end_ms, r.text) for r in rows]


def test_captions_end_at_blank_lines_and_arrows(spark):
    usual = ["1", "00:00:01,000 --> 00:00:02,500", "Cut the ", " rope.\r", "", "2",
             "01:01:01,001 --> 99:00:00,000\r", "   ", "left over"]
    no_blanks = ["lost", "00:00:01,000 --> 00:00:02,000", "One", "2", "00:00:03,000 --> 00:00:04,000", "Two"]
    assert cues(lines(spark, usual, no_blanks, [""])) == [
        (0, 1, 1000, 2500, "Cut the \n rope."), (0, 2, 3661001, 356400000, ""),
        (1, 1, 1000, 2000, "One\n2"), (1, 2, 3000, 4000, "Two")]


def test_malformed_arrows_end_a_caption_and_go_to_quarantine(spark):
    good = "00:00:01,000 --> 00:00:02,000"
    bad = [good + " ", "0:00:01,000 --> 00:00:02,000", "00:00:01.000 --> 00:00:02.000", "-->", "٠٠:00:01,000 --> 00:00:02,000"]
    df = lines(spark, *[[good, "said", line, "unheard", "", good] for line in bad])
    twice = df.unionByName(df)  # lines taken in twice count once
    assert cues(twice) == cues(df) == [(t, c, 1000, 2000, x) for t in range(5) for c, x in ((1, "said"), (2, ""))]
    assert sorted(r.line for r in captions.malformed_timings(twice).collect()) == sorted(bad)


def test_looking_up_a_word_opens_one_folder(spark, sf0001, scratch_dir):
    words = keywords.meaningful_words(read_table(spark, sf0001, "subtitle_lines"), read_table(spark, sf0001, "boring_words"),
                                      ("course_id", "track_id", "line_no"))
    index = search_index.postings(words)
    search_index.write_index(index, scratch_dir + "/index")
    counts = {r.word: r["count"] for r in plans.subtitle_word_counts(spark, sf0001).collect()}
    assert {r.word: r.n for r in index.groupBy("word").agg(F.sum("occurrences").alias("n")).collect()} == counts
    word = max(counts, key=counts.get)
    found = search_index.look_up(spark, scratch_dir + "/index", word.upper())
    assert sum(r.occurrences for r in found.collect()) == counts[word]
    stored = spark.read.parquet(scratch_dir + "/index")
    opened = found.select(F.input_file_name()).distinct().count()
    assert 0 < opened < len(stored.inputFiles()) / 10
    assert "PartitionFilters: [isnotnull(folder" in found._jdf.queryExecution().toString()


def test_vanished_words_and_skipped_months(spark):
    stamps = {0: dt.datetime(2025, 11, 30, 23, 59, 59), 1: dt.datetime(2026, 2, 1), 2: dt.datetime(2026, 2, 28), 3: None}
    files = spark.createDataFrame(list(stamps.items()), SUBTITLE_FILES)
    said = lines(spark, ["knot knot rope"], ["rope"], ["rope sail rope"], ["never"], ["unlisted"])
    words = keywords.candidate_words(said, ("course_id", "track_id"))
    path = keyword_trends.monthly_counts(words, files)
    rows = keyword_trends.month_changes(path).collect()
    assert {(r.year, r.month, r.word): (r["count"], round(r.frequency, 6), r.change and round(r.change, 6)) for r in rows} == {
        (2025, 11, "knot"): (2, 0.666667, None), (2025, 11, "rope"): (1, 0.333333, None),
        (2026, 2, "knot"): (0, 0.0, -0.666667), (2026, 2, "rope"): (3, 0.75, 0.416667), (2026, 2, "sail"): (1, 0.25, 0.25)}


def test_timing_faults_of_each_file(spark):
    faulty = ["00:00:01,000 --> 00:00:03,000", "abcd", "efgh", "", "00:00:02,999 --> 00:00:02,999", "x", "",
              "00:00:02,000 --> 00:00:04,000", "", "-->", "0 --> 1"]
    df = lines(spark, faulty, ["no captions"], ["00:00:02,000 --> 00:00:01,000", "x"])
    report = captions.timing_report(df.unionByName(df)).orderBy("track_id").collect()
    assert [tuple(r) for r in report] == [(0, 3, 2, 1, 2, 1, 4.0), (1, 0, 0, 0, 0, 0, None), (2, 1, 0, 1, 0, 0, None)]
