"""Streams: restarts neither lose nor double-count; replays add nothing; late data revises."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from learnlytics.operators.windows import pane_counts, sliding_counts
from learnlytics.sources.streams import stream_folder
from learnlytics.sources.tables import LOG_LINES, VIEW_RECORDS, read_table
from learnlytics.streaming import jobs as S
from learnlytics.streaming.state import count_in_state, counts_in_state, publish_windows
from tests.oracle import assert_same_rows


def _land(df, folder, files=1):
    df.repartition(files).write.mode("append").parquet(folder)


def test_level_counts_survive_restart(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "log_lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    _land(first, landing, 2)
    stream = S.with_arrival_level(stream_folder(spark, landing, "log_lines", 1))
    count_in_state(stream, state, "level", "received_at", 3, S.REPLAY)
    _land(second, landing, 2)
    _land(first.limit(50), landing)  # the same lines delivered again count again
    stream = S.with_arrival_level(stream_folder(spark, landing, "log_lines", 1))
    count_in_state(stream, state, "level", "received_at", 3, S.REPLAY)
    result = sliding_counts(counts_in_state(spark, state, "level"), "level", 120, 3)
    everything = S.with_arrival_level(lines.unionByName(first.limit(50)))
    expected = sliding_counts(pane_counts(everything, "received_at", "level", 3), "level", 120, 3)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_ingest_replay_adds_nothing(spark, sf001, scratch_dir):
    records = read_table(spark, sf001, "view_records")
    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    _land(records, landing, 2)
    S.ingest_view_records(stream_folder(spark, landing, "view_records", 1), state)
    _land(records.where(F.col("partition") < 3), landing)  # a re-delivered part of the topic
    S.ingest_view_records(stream_folder(spark, landing, "view_records", 1), state)
    landed = S.read_landed(spark, state, "views")
    quarantined = S.read_landed(spark, state, "quarantine")
    assert landed.count() == landed.select("partition", "offset").distinct().count()
    assert landed.count() + quarantined.count() == records.count()
    from learnlytics.plans.streams import INGEST_VIEW_RECORDS_SQL
    assert_same_rows(landed.select("partition", "offset", "course_name", "viewed_at"), sf001,
                     INGEST_VIEW_RECORDS_SQL)


def test_log_ingest_splits_every_line_once(spark, sf001, scratch_dir):
    from learnlytics.plans.streams import ingest_log_lines

    state = os.path.join(scratch_dir, "state")
    entries = ingest_log_lines(spark, sf001, location=state)
    quarantine = spark.read.parquet(os.path.join(state, "quarantine"))
    assert entries.count() + quarantine.count() == read_table(spark, sf001, "log_lines").count()
    assert quarantine.where(F.col("line").rlike("^(DEBUG|INFO|WARN|ERROR|FATAL),[A-Z][a-z]{2} ")
                            & ~F.col("line").contains("retry")).count() == 0


def _records(spark, rows):
    data = [(None, bytearray(c.encode()), "course-views", 0, i, ts, 0) for i, (c, ts) in enumerate(rows)]
    return spark.createDataFrame(data, VIEW_RECORDS)


def test_tumbling_totals_revise_late_windows(spark, scratch_dir):
    t0 = dt.datetime(2026, 3, 2)

    def at(m, s):
        return t0 + dt.timedelta(minutes=m, seconds=s)

    batches = [[("a", at(0, 10)), ("a", at(1, 59)), ("b", at(2, 0))],
               [("b", at(30, 0))], [("b", at(30, 30))], [("a", at(0, 20))]]
    for watermark, later in ((None, [{(t0, "a"): 15}]), ("10 minutes", [])):
        landing = os.path.join(scratch_dir, f"in-{bool(watermark)}")
        state = os.path.join(scratch_dir, f"state-{bool(watermark)}")
        offset = 0
        for batch in batches:
            rows = _records(spark, batch).withColumn("offset", F.col("offset") + offset)
            offset += len(batch)
            _land(rows, landing)
        S.view_totals_stream(stream_folder(spark, landing, "view_records", 1), state,
                             watermark=watermark)
        log = spark.read.parquet(os.path.join(state, "totals"))
        emitted = {}
        for r in log.collect():
            emitted.setdefault(r["_batch"], {})[(r.window_start, r.course_name)] = r.total
        ids = sorted(emitted)
        assert emitted[ids[0]] == {(t0, "a"): 10, (at(2, 0), "b"): 5}
        assert emitted[ids[1]] == {(at(30, 0), "b"): 5}
        assert emitted[ids[2]] == {(at(30, 0), "b"): 10}
        assert [emitted[i] for i in ids[3:]] == later
        final = {(r.window_start, r.course_name): r.total
                 for r in S.read_view_totals(spark, state).collect()}
        assert final[(t0, "a")] == (15 if watermark is None else 10)


def test_log_line_schema_is_declared():
    assert [f.name for f in LOG_LINES] == ["line", "received_at"]


def test_compaction_keeps_results(spark, sf0001, scratch_dir):
    from learnlytics.streaming import incremental

    views = read_table(spark, sf0001, "chapter_views")
    chapters = read_table(spark, sf0001, "chapters")
    parts = views.randomSplit([1.0] * 5, seed=5)
    results = []
    for every in (0, 2):
        landing = os.path.join(scratch_dir, f"views-{every}")
        state = os.path.join(scratch_dir, f"scores-{every}")
        for part in parts:
            _land(part, landing)
        incremental.course_scores_stream(stream_folder(spark, landing, "chapter_views", 1),
                                         chapters, state, compact_every=every)
        results.append(sorted(map(tuple, incremental.read_course_scores(spark, state).collect())))
    assert results[0] == results[1]
    assert os.path.isdir(os.path.join(scratch_dir, "scores-2", "scores_compacted"))


def test_incremental_scores_keep_each_watched_chapter_once(spark, scratch_dir):
    """Rewatches and re-sent files add neither rows nor points; scores follow the newest progress."""
    from learnlytics.streaming import incremental

    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    chapters = spark.createDataFrame([(c, 1) for c in range(4)] + [(c, 2) for c in range(4, 7)],
                                     "chapter_id long, course_id long")
    arrivals = [([(1, 0), (1, 1), (2, 4), (None, 5)], {1: 0, 2: 2}),
                ([(1, 0), (1, 2), (2, 4), (3, 99)], {1: 4, 2: 2}),
                ([(1, 0), (1, 1), (2, 4)], {1: 4, 2: 2}),
                ([(1, 3), (2, 5), (2, 6), (3, 4)], {1: 10, 2: 12})]
    for views, scores in arrivals:
        _land(spark.createDataFrame([(*v, None) for v in views],
                                    "user_id long, chapter_id long, date_and_time string"), landing)
        incremental.course_scores_stream(stream_folder(spark, landing, "chapter_views"), chapters, state,
                                         compact_every=3)
        assert dict(map(tuple, incremental.read_course_scores(spark, state).collect())) == scores
    watched = spark.read.parquet(f"{state}/watched").select("user_id", "chapter_id")
    assert sorted(map(tuple, watched.collect())) == [(1, 0), (1, 1), (1, 2), (1, 3), (2, 4), (2, 5), (2, 6), (3, 4)]


def test_incremental_scores_merge_each_batch_once(spark, scratch_dir):
    """A later batch reads the catalogue as often as the first: its progress is not computed again."""
    from learnlytics.streaming import incremental

    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    read = spark.sparkContext.accumulator(0)

    def counted(course_id):
        read.add(1)
        return course_id

    chapters = spark.createDataFrame([(c, 1) for c in range(4)], "chapter_id long, course_id long").withColumn(
        "course_id", F.udf(counted, "long")("course_id"))
    reads, scores = [], []
    for views in ([(1, 0), (1, 1), (2, 0)], [(1, 2), (2, 0), (3, 3)]):
        _land(spark.createDataFrame([(*v, None) for v in views],
                                    "user_id long, chapter_id long, date_and_time string"), landing)
        before = read.value
        incremental.course_scores_stream(stream_folder(spark, landing, "chapter_views"), chapters, state)
        reads.append(read.value - before)
        scores.append(dict(map(tuple, incremental.read_course_scores(spark, state).collect())))
    assert scores == [{1: 0}, {1: 4}]
    assert reads[1] == reads[0] > 0


def test_live_window_empties_without_new_rows(spark, scratch_dir):
    """Made-up lines of the next half minute are counted, then fall out of the five-second window."""
    landing, state = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "state")
    start = dt.datetime.now()
    _land(spark.createDataFrame([("WARN,x", start + dt.timedelta(seconds=i)) for i in range(30)], LOG_LINES), landing)
    lines = S.with_arrival_level(stream_folder(spark, landing, "log_lines"))
    queries = [count_in_state(lines, state, "level", "received_at", 1, {"processingTime": "1 second"}, "1 hour"),
               publish_windows(spark, state, "level", 1, 5)]
    seen = []
    try:
        while time.time() < start.timestamp() + 120 and not (any(seen) and seen[-1] == 0):
            time.sleep(1)
            try:
                rows = spark.read.parquet(f"{state}/now").collect()
            except Exception:  # the table is being replaced
                continue
            seen.append(sum(r["count"] for r in rows))
    finally:
        for query in queries:
            query.stop()
    assert max(seen) == 5 and seen[-1] == 0


def test_text_folder_stream_counts_every_line(spark, scratch_dir):
    from learnlytics.sources.streams import stream_lines

    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    # Made-up log lines for the test.
    lines = ["WARN,Mon Mar 02 10:15:30 UTC 2026", "INFO,Mon Mar 02 10:15:31 UTC 2026",
             "WARN,Mon Mar 02 10:15:32 UTC 2026", "", "ERROR"]
    with open(os.path.join(folder, "part-1.log"), "w") as handle:
        handle.write("\n".join(lines) + "\n")
    state = os.path.join(scratch_dir, "state")
    stream = S.with_arrival_level(stream_lines(spark, "text", path=folder))
    count_in_state(stream, state, "level", "received_at", 3, S.REPLAY)
    counts = {}
    for r in counts_in_state(spark, state, "level").collect():
        counts[r.level] = counts.get(r.level, 0) + r["count"]
    assert counts == {"WARN": 2, "INFO": 1, "": 1, "ERROR": 1}


def test_two_streams_in_one_count_survive_a_restart(spark, sf0001, scratch_dir):
    from learnlytics.plans.streams import stream_views_and_errors

    whole = {n: read_table(spark, sf0001, n) for n in ("view_records", "log_lines")}
    halves = {n: df.randomSplit([0.5, 0.5], seed=4) for n, df in whole.items()}
    for part in (0, 1):
        for name, parts in halves.items():
            _land(parts[part], os.path.join(scratch_dir, f"{name}.parquet"), 2)
        result = stream_views_and_errors(spark, scratch_dir, location=os.path.join(scratch_dir, "run"))
        seen = result.agg(F.sum("views"), F.sum("lines")).first()
        assert tuple(seen) == tuple(sum(p.count() for p in halves[n][:part + 1]) for n in ("view_records", "log_lines"))
    straight = stream_views_and_errors(spark, sf0001)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, straight.collect()))


def test_resent_views_count_once_across_a_restart(spark, scratch_dir):
    from learnlytics.operators.views import hourly_changes

    def record(offset, minute, course, key=None):
        return key, bytearray(course.encode()), "course-views", 0, offset, dt.datetime(2026, 3, 2, 8, minute), 0

    landing = os.path.join(scratch_dir, "in")
    first = [record(0, 1, "Knots"), record(1, 1, "Knots", bytearray(b"k")), record(2, 5, "Sails")]
    second = [record(7, 1, "Knots"), record(8, 5, "Sails"), record(9, 6, "Sails")]  # two of them sent again
    for within in (None, "1 hour"):
        state = os.path.join(scratch_dir, f"state-{within}".replace(" ", "-"))
        folder = f"{landing}-{bool(within)}"
        for rows in (first, second):
            _land(spark.createDataFrame(rows, VIEW_RECORDS), folder)
            views = S.decode_view_events(stream_folder(spark, folder, "view_records", 1))
            count_in_state(S.without_resent(views, within), state, "course_name", "timestamp", 3600, S.REPLAY)
        counts = counts_in_state(spark, state, "course_name")
        assert sorted((r.course_name, r["count"]) for r in counts.collect()) == [("Knots", 2), ("Sails", 2)]
    changes = hourly_changes(counts.selectExpr("pane_start AS hour", "course_name", "count AS views"))
    assert sorted((r.course_name, r.share, r.change) for r in changes.collect()) == [("Knots", 0.5, None), ("Sails", 0.5, None)]
