"""Stream sources: log lines and the view-record topic as streaming DataFrames.

Live deployments read a message-broker topic (``stream_topic``) or a folder that log
shippers drop files into (``stream_lines``). Replays and tests read a table folder as a
file stream (``stream_table``), which delivers the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources.tables import SCHEMAS


def only_path(path: str) -> str:
    """A pattern that matches ``path`` and nothing else.

    Streams read folders and patterns, so this lets them read a single file too.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet file(s) of table ``name`` in ``data_dir`` with the declared schema.

    The table may be one file or a folder of files, whatever their names. New files are
    picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(only_path(f"{data_dir.rstrip('/')}/{name}.parquet"))


def stream_folder(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``path`` with the declared schema of ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def stream_lines(spark: SparkSession, fmt: str = "text", stamp_arrival: bool = True,
                 **options: str) -> DataFrame:
    """Unbounded raw log lines as ``line`` plus arrival time ``received_at``.

    ``fmt="text"`` watches a folder (``path=...``); ``fmt="socket"`` reads a TCP source
    (``host=..., port=...``). Arrival time is stamped when the micro-batch reads the
    line, which is the time base of the arrival-time window counts.
    """
    reader = spark.readStream.format(fmt)
    path = options.pop("path", None)
    for key, value in options.items():
        reader = reader.option(key, value)
    df = reader.load(path) if path else reader.load()
    df = df.withColumnRenamed("value", "line")
    if stamp_arrival:
        df = df.withColumn("received_at", F.current_timestamp())
    return df


def stream_topic(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to a message-broker topic; yields key, value, topic, partition, offset,
    timestamp and timestampType, the same columns as the ``view_records`` table.

    Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
