"""Timed captions from the raw lines of subtitle files.

A file's lines are taken in order and cut where a caption ends: at an empty line, at a line of
spaces, or at any line with a timing arrow. One window over the lines of each file numbers the
pieces and the captions; the pieces are then put together without another shuffle. A task reads
one file's lines in order and holds one caption.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.functions.text import TIMING_MARKER, strip_carriage_return

_TIME = r"([0-9]{2}):([0-9]{2}):([0-9]{2}),([0-9]{3})"
TIMING_PATTERN = rf"^{_TIME} --> {_TIME}\z"


def is_timing(line: str) -> Column:
    """True for a well-formed timing line, ``HH:MM:SS,mmm --> HH:MM:SS,mmm``."""
    return F.col(line).rlike(TIMING_PATTERN)


def milliseconds(line: str, first_group: int) -> Column:
    """One of the two times of a timing line, whose fields start at ``first_group``."""
    hours, minutes, seconds, rest = (
        F.regexp_extract(line, TIMING_PATTERN, first_group + i).cast("long") for i in range(4))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + rest


def malformed_timings(lines: DataFrame) -> DataFrame:
    """Lines that hold a timing arrow but are no timing line, once for each file and line number."""
    cleaned = lines.withColumn("line", strip_carriage_return("line"))
    return cleaned.where(F.col("line").contains(TIMING_MARKER) & ~is_timing("line")).dropDuplicates(
        ["track_id", "line_no"])


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """One row per timing line: track_id, course_id, lang, cue (1, 2, ...), start_ms, end_ms, text.

    Lines that repeat a file's line number are copies and count once. Text before the first
    timing line, and after a malformed one, belongs to no caption.
    """
    in_file = Window.partitionBy("track_id").orderBy("line_no")
    cleaned = lines.select("track_id", "course_id", "lang", "line_no", strip_carriage_return("line").alias("line"))
    once = cleaned.withColumn("_above", F.lag("line_no").over(in_file)).where("_above IS NULL OR _above <> line_no")
    ends = (F.rtrim("line") == "") | F.col("line").contains(TIMING_MARKER)
    pieces = once.withColumns({
        "_timing": is_timing("line"), "_ends": ends}).withColumns({
            "_piece": F.count_if("_ends").over(in_file), "cue": F.count_if("_timing").over(in_file).cast("int")})
    said = F.sort_array(F.collect_list(F.when(~F.col("_ends"), F.struct("line_no", "line"))))
    head = F.max(F.when(F.col("_timing"), F.struct("course_id", "lang", "line")))
    captions = pieces.groupBy("track_id", "_piece", "cue").agg(head.alias("_head"), said.alias("_said")).where(
        "_head IS NOT NULL").withColumn("_line", F.col("_head.line"))
    return captions.select(
        "track_id", "_head.course_id", "_head.lang", "cue", milliseconds("_line", 1).alias("start_ms"),
        milliseconds("_line", 5).alias("end_ms"), F.array_join("_said.line", "\n").alias("text"))


def timing_report(lines: DataFrame) -> DataFrame:
    """Faults of every subtitle file that a viewer would notice, files without captions included.

    One row per track_id: captions, malformed (lines with an arrow that are no timing line),
    backwards (captions that end no later than they start), overlaps (that start before the
    previous one has ended), empty (without text) and fastest, the greatest reading speed in
    characters per second (NULL without a caption that lasts).
    """
    in_file = Window.partitionBy("track_id").orderBy("cue")
    lasts = F.col("end_ms") > F.col("start_ms")
    characters = F.length(F.replace("text", F.lit("\n"), F.lit("")))
    captions = subtitle_cues(lines).select(
        "track_id", F.lit("caption").alias("kind"), (~lasts).alias("backwards"),
        (F.col("start_ms") < F.lag("end_ms").over(in_file)).alias("overlaps"), (F.col("text") == "").alias("empty"),
        F.when(lasts, characters / ((F.col("end_ms") - F.col("start_ms")) / 1000)).alias("speed"))
    malformed = malformed_timings(lines).select("track_id", F.lit("malformed").alias("kind"))
    files = lines.select("track_id").distinct()
    found = captions.unionByName(malformed, allowMissingColumns=True).unionByName(files, allowMissingColumns=True)
    return found.groupBy("track_id").agg(
        F.count_if(F.col("kind") == "caption").alias("captions"),
        F.count_if(F.col("kind") == "malformed").alias("malformed"), F.count_if("backwards").alias("backwards"),
        F.count_if("overlaps").alias("overlaps"), F.count_if("empty").alias("empty"), F.max("speed").alias("fastest"))
