"""Declared schemas of the platform's tables and readers that apply them.

Every job reads its inputs with a declared schema: nothing is inferred, so a file with
an unexpected column type fails fast instead of silently changing a result. Exam and
log exports arrive as all-text CSV with a header; the catalogue files are headerless
CSV typed by position; subtitles and stop-word lists are plain text. The same tables
may also be stored as Parquet, which is what the readers default to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHAPTERS = T.StructType([
    T.StructField("chapter_id", T.LongType()),
    T.StructField("course_id", T.LongType()),
])

COURSE_TITLES = T.StructType([
    T.StructField("course_id", T.LongType()),
    T.StructField("title", T.StringType()),
])

BORING_WORDS = T.StructType([T.StructField("word", T.StringType())])

CHAPTER_VIEWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("chapter_id", T.LongType()),
    T.StructField("date_and_time", T.StringType()),
])

SUBTITLE_LINES = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("course_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SUBTITLE_FILES = T.StructType([
    T.StructField("track_id", T.LongType()),
    T.StructField("revised_at", T.TimestampType()),
])

EXAM_RESULTS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("student_id", "exam_center_id", "subject", "year", "quarter", "score", "grade")
])

LOG_ENTRIES = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("datetime", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# The fixed column layout of a message-broker (Kafka) source.
VIEW_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "chapters": CHAPTERS,
    "course_titles": COURSE_TITLES,
    "boring_words": BORING_WORDS,
    "chapter_views": CHAPTER_VIEWS,
    "subtitle_lines": SUBTITLE_LINES,
    "subtitle_files": SUBTITLE_FILES,
    "exam_results": EXAM_RESULTS,
    "log_entries": LOG_ENTRIES,
    "log_lines": LOG_LINES,
    "view_records": VIEW_RECORDS,
}


# Exports that arrive as CSV with a header row; the catalogue and view files have none.
CSV_WITH_HEADER = {"exam_results", "log_entries"}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder holding one file (or folder) per table."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``fmt="csv"`` reads ``<name>.csv``: exam results and the log export with their
    header row, the other tables by column position; all values are kept untrimmed, and
    an empty field reads as NULL (CSV does not tell the two apart).
    """
    if fmt == "csv":
        return read_declared(spark, table_path(data_dir, name, "csv"), SCHEMAS[name], fmt="csv",
                             header=name in CSV_WITH_HEADER)
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(data_dir, name, fmt))


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = "parquet", header: bool = False) -> DataFrame:
    """Read ``path`` (a file, folder or glob) in ``fmt`` with a declared schema.

    CSV is read in FAILFAST mode, so a malformed id or an extra field raises instead
    of becoming NULL; quoted fields are honoured and values are not trimmed.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        reader = (reader.option("header", str(header).lower())
                  .option("mode", "FAILFAST")
                  .option("ignoreLeadingWhiteSpace", "false")
                  .option("ignoreTrailingWhiteSpace", "false"))
        return reader.csv(path)
    return reader.format(fmt).load(path)


def scan_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """One row per line of the text file(s) at ``path``; CRLF and LF both end a line."""
    df = spark.read.text(path)
    return df.withColumnRenamed("value", column) if column != "value" else df


def scan_csv_positional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headerless CSV file typed by column position (the catalogue files)."""
    return read_declared(spark, path, schema, fmt="csv", header=False)


def scan_csv_glob(spark: SparkSession, pattern: str, schema: T.StructType,
                  keep: tuple[str, ...] | None = None) -> DataFrame:
    """All files matching ``pattern`` as one table, optionally keeping only ``keep`` columns."""
    df = read_declared(spark, pattern, schema, fmt="csv", header=False)
    return df.select(*keep) if keep else df


def scan_csv_header(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """A CSV export with a header; every column is read as text.

    With ``columns`` the schema is declared up front; otherwise the header names the
    columns and all of them stay strings (no type inference).
    """
    if columns:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        return read_declared(spark, path, schema, fmt="csv", header=True)
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("mode", "FAILFAST").csv(path))
