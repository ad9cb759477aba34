"""Named subtitle keyword jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Subtitle lines and the stop-word list are read with declared schemas. Keyword lists
that are reports are written to result tables. The ``*_SQL`` constants state the same
results in plain SQL for an independent check in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators import captions as C
from learnlytics.operators import keyword_trends as T
from learnlytics.operators import keywords as K
from learnlytics.operators import models as M
from learnlytics.operators import search_index as I
from learnlytics.session import new_run_path
from learnlytics.sources.sinks import materialize, write_result
from learnlytics.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subtitle_lines")


def _stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boring_words")


def top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent meaningful subtitle words, written to a result table."""
    words = K.meaningful_words(_lines(spark, data_dir).select("line"), _stops(spark, data_dir))
    result = K.top_words(K.word_counts(words), k)
    return materialize(spark, result, "top_keywords", order_by=[F.desc("count"), F.asc("word")])


def subtitle_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw space-separated token of every subtitle line."""
    return K.subtitle_words(_lines(spark, data_dir))


def caption_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption text lines only, without timing and empty lines."""
    return K.caption_lines(_lines(spark, data_dir)).select("track_id", "course_id", "line_no", "line")


def subtitle_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every meaningful subtitle word."""
    words = K.meaningful_words(_lines(spark, data_dir).select("line"), _stops(spark, data_dir))
    return K.word_counts(words)


def derive_boring_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words found in the subtitles of every course: a derived stop-word list."""
    lines = _lines(spark, data_dir)
    return K.derive_stop_words(K.candidate_words(lines, ("course_id",)), lines)


def course_top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each course's ``k`` most frequent meaningful words (its tags)."""
    words = K.meaningful_words(_lines(spark, data_dir), _stops(spark, data_dir), ("course_id",))
    return K.top_words_per_group(K.word_counts(words, ["course_id"]), ["course_id"], k)


def course_keywords_derived_stops(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per-course top words with the derived stop-word list instead of the given one."""
    lines = _lines(spark, data_dir)
    candidates = K.candidate_words(lines, ("course_id",))
    stops = K.derive_stop_words(candidates, lines)
    words = K.remove_stop_words(candidates, stops)
    return K.top_words_per_group(K.word_counts(words, ["course_id"]), ["course_id"], k)


def course_keywords_tfidf(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per course, the ``k`` words most specific to it by tf-idf over courses."""
    lines = _lines(spark, data_dir)
    scores = K.tfidf(K.candidate_words(lines, ("course_id",)), lines)
    return K.top_words_per_group(scores, ["course_id"], k, measure="tfidf")


def top_keywords_by_language(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent meaningful words per subtitle language (NULL is a group)."""
    words = K.meaningful_words(_lines(spark, data_dir), _stops(spark, data_dir), ("lang",))
    return K.top_words_per_group(K.word_counts(words, ["lang"]), ["lang"], k)


def subtitle_course_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every caption line with the course that a naive Bayes model predicts for it."""
    captions = K.caption_lines(_lines(spark, data_dir))
    tokens = K.tokenize(captions, ("track_id", "line_no", "course_id")).drop("position")
    words = K.drop_noise_tokens(tokens)
    per_line = words.groupBy("track_id", "line_no", "course_id").agg(
        F.collect_list("word").alias("words"))
    return M.caption_classifier(per_line)


def subtitle_cues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed captions of every subtitle file, for players and for links to a moment.

    The captions and the malformed timing lines are written below one run folder (``cues`` and
    ``quarantine``); the captions are returned.
    """
    root = new_run_path(spark, "subtitle_cues")
    lines = _lines(spark, data_dir)
    write_result(C.malformed_timings(lines), f"{root}/quarantine")
    cues = C.subtitle_cues(lines)
    write_result(cues, f"{root}/cues")
    return spark.read.schema(cues.schema).parquet(f"{root}/cues")


def subtitle_timing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captions that overlap, run backwards, are empty or pass too fast, for every subtitle file."""
    return C.timing_report(_lines(spark, data_dir))


def subtitle_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every meaningful word, the files and lines in which it is said, stored for lookup by word."""
    path = new_run_path(spark, "subtitle_search_index")
    words = K.meaningful_words(_lines(spark, data_dir), _stops(spark, data_dir), ("course_id", "track_id", "line_no"))
    index = I.postings(words)
    I.write_index(index, path)
    return spark.read.parquet(path).select(*index.columns)


def keyword_trends_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every meaningful word per course and month of revision, and its change."""
    words = K.meaningful_words(_lines(spark, data_dir), _stops(spark, data_dir), ("course_id", "track_id"))
    counts = T.monthly_counts(words, read_table(spark, data_dir, "subtitle_files"))
    return T.month_changes(materialize(spark, counts, "monthly_word_counts"))


_CLEAN = "regexp_replace(line, '\\r$', '')"
_SPLIT = (f"CASE WHEN {_CLEAN} <> '' AND rtrim({_CLEAN}, ' ') = '' THEN []::VARCHAR[] "
          f"ELSE string_split(rtrim({_CLEAN}, ' '), ' ') END")
_CANDIDATES = f"""
SELECT course_id, lang, track_id, line_no, w AS word FROM (
  SELECT course_id, lang, track_id, line_no, replace(replace(lower(t), '.', ''), ',', '') AS w
  FROM (SELECT course_id, lang, track_id, line_no, unnest({_SPLIT}) AS t FROM subtitle_lines
        WHERE {_CLEAN} <> '' AND NOT contains({_CLEAN}, '-->')))
WHERE NOT (regexp_full_match(w, '[+-]?[0-9]+') AND TRY_CAST(w AS INTEGER) IS NOT NULL)
  AND NOT contains(w, '''')
"""
_MEANINGFUL = f"SELECT * FROM ({_CANDIDATES}) WHERE word NOT IN (SELECT word FROM boring_words)"


def _ranked(source: str, group: str, measure: str) -> str:
    return f"""
SELECT {group}, word, {measure}, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY {measure} DESC, word) AS rank
  FROM ({source})) WHERE rank <= 10
"""


TOP_KEYWORDS_SQL = f"""
SELECT word, count(*) AS count FROM ({_MEANINGFUL}) GROUP BY word
ORDER BY count DESC, word LIMIT 10
"""

SUBTITLE_WORDS_SQL = f"""
SELECT track_id, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
       unnest(toks) AS word
FROM (SELECT track_id, line_no, {_SPLIT} AS toks FROM subtitle_lines)
"""

CAPTION_LINES_SQL = f"""
SELECT track_id, course_id, line_no, {_CLEAN} AS line FROM subtitle_lines
WHERE {_CLEAN} <> '' AND NOT contains({_CLEAN}, '-->')
"""

SUBTITLE_WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({_MEANINGFUL}) GROUP BY word"

DERIVE_BORING_WORDS_SQL = f"""
SELECT word FROM ({_CANDIDATES}) GROUP BY word
HAVING count(DISTINCT course_id) = (SELECT count(DISTINCT course_id) FROM subtitle_lines)
"""

COURSE_TOP_KEYWORDS_SQL = _ranked(
    f"SELECT course_id, word, count(*) AS count FROM ({_MEANINGFUL}) GROUP BY 1, 2",
    "course_id", "count")

COURSE_KEYWORDS_DERIVED_STOPS_SQL = _ranked(
    f"SELECT course_id, word, count(*) AS count FROM ({_CANDIDATES}) "
    f"WHERE word NOT IN ({DERIVE_BORING_WORDS_SQL}) GROUP BY 1, 2",
    "course_id", "count")

COURSE_KEYWORDS_TFIDF_SQL = _ranked(f"""
SELECT * FROM (
  SELECT course_id, word,
         tf * ln((SELECT count(DISTINCT course_id) FROM subtitle_lines) / df) AS tfidf
  FROM (SELECT course_id, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
        FROM ({_CANDIDATES}) GROUP BY course_id, word))
WHERE tfidf > 0
""", "course_id", "tfidf")

TOP_KEYWORDS_BY_LANGUAGE_SQL = _ranked(
    f"SELECT lang, word, count(*) AS count FROM ({_MEANINGFUL}) GROUP BY 1, 2",
    "lang", "count")

_TIME = "([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})"


def _ms(first: int) -> str:
    parts = [f"CAST(regexp_extract(line, '^{_TIME} --> {_TIME}$', {first + i}) AS BIGINT)" for i in range(4)]
    return f"(({parts[0]} * 60 + {parts[1]}) * 60 + {parts[2]}) * 1000 + {parts[3]}"


SUBTITLE_CUES_SQL = f"""
WITH lines AS (
  SELECT track_id, line_no, any_value(course_id) AS course_id, any_value(lang) AS lang,
         any_value({_CLEAN}) AS line
  FROM subtitle_lines GROUP BY track_id, line_no),
marked AS (
  SELECT *, regexp_full_match(line, '{_TIME} --> {_TIME}') AS timing,
         contains(line, '-->') OR trim(line, ' ') = '' AS ends FROM lines),
pieces AS (
  SELECT *, sum(CAST(ends AS INT)) OVER f AS piece, sum(CAST(timing AS INT)) OVER f AS cue
  FROM marked WINDOW f AS (PARTITION BY track_id ORDER BY line_no))
SELECT h.track_id, h.course_id, h.lang, CAST(h.cue AS INTEGER) AS cue, {_ms(1)} AS start_ms, {_ms(5)} AS end_ms,
       coalesce((SELECT string_agg(t.line, chr(10) ORDER BY t.line_no) FROM pieces t
                 WHERE t.track_id = h.track_id AND t.piece = h.piece AND NOT t.ends), '') AS text
FROM pieces h WHERE h.timing
"""

SUBTITLE_TIMING_REPORT_SQL = f"""
WITH cues AS (
  SELECT *, end_ms > start_ms AS lasts, lag(end_ms) OVER (PARTITION BY track_id ORDER BY cue) AS before
  FROM ({SUBTITLE_CUES_SQL})),
faults AS (
  SELECT track_id, count(*) AS captions, count_if(NOT lasts) AS backwards, count_if(start_ms < before) AS "overlaps",
         count_if(text = '') AS empty,
         max(CASE WHEN lasts THEN length(replace(text, chr(10), '')) / ((end_ms - start_ms) / 1000) END) AS fastest
  FROM cues GROUP BY track_id),
malformed AS (
  SELECT track_id, count(DISTINCT line_no) AS malformed FROM subtitle_lines
  WHERE contains(line, '-->') AND NOT regexp_full_match({_CLEAN}, '{_TIME} --> {_TIME}') GROUP BY track_id)
SELECT track_id, coalesce(captions, 0) AS captions, coalesce(malformed, 0) AS malformed,
       CAST(coalesce(backwards, 0) AS BIGINT) AS backwards, CAST(coalesce("overlaps", 0) AS BIGINT) AS "overlaps",
       CAST(coalesce(empty, 0) AS BIGINT) AS empty, fastest
FROM (SELECT DISTINCT track_id FROM subtitle_lines) LEFT JOIN faults USING (track_id) LEFT JOIN malformed USING (track_id)
"""

SUBTITLE_SEARCH_INDEX_SQL = f"""
SELECT word, course_id, track_id, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM ({_MEANINGFUL}) GROUP BY word, course_id, track_id
"""

KEYWORD_TRENDS_BY_MONTH_SQL = f"""
WITH counts AS (
  SELECT course_id, date_trunc('month', revised_at) AS m, word, count(*) AS n
  FROM ({_MEANINGFUL}) JOIN subtitle_files USING (track_id) WHERE revised_at IS NOT NULL GROUP BY 1, 2, 3),
months AS (SELECT *, lag(m) OVER (PARTITION BY course_id ORDER BY m) AS before
           FROM (SELECT course_id, m, sum(n) AS total FROM counts GROUP BY 1, 2)),
shown AS (SELECT course_id, m, word FROM counts UNION
          SELECT months.course_id, months.m, word FROM months
          JOIN counts ON counts.course_id = months.course_id AND counts.m = months.before)
SELECT s.course_id, CAST(year(s.m) AS INTEGER) AS year, CAST(month(s.m) AS INTEGER) AS month, s.word,
       coalesce(c.n, 0) AS count, coalesce(c.n, 0) / t.total AS frequency,
       coalesce(c.n, 0) / t.total - coalesce(b.n, 0) / p.total AS change
FROM shown s JOIN months t ON t.course_id = s.course_id AND t.m = s.m
LEFT JOIN months p ON p.course_id = s.course_id AND p.m = t.before
LEFT JOIN counts c ON c.course_id = s.course_id AND c.m = s.m AND c.word = s.word
LEFT JOIN counts b ON b.course_id = s.course_id AND b.m = t.before AND b.word = s.word
"""
