"""Result sinks: batch result tables and exactly-once changelog tables for streams.

A batch job writes its result to a table and hands back a reader over that table, so
the result is computed once and later readers see exactly what was written.

Streaming jobs write each micro-batch into its own ``_batch=<id>`` partition of a
changelog table with dynamic partition overwrite. A micro-batch that is replayed after
a failure rewrites its own partition, so a restart never double-counts. Readers fold
the changelog: either by summing deltas (pane counts) or by keeping the newest
revision of each key (upserts).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.session import new_run_path

BATCH_COLUMN = "_batch"


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                 partition_by: tuple[str, ...] = ()) -> None:
    """Write a batch result table."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def materialize(spark: SparkSession, df: DataFrame, job: str,
                order_by: list[Column] | None = None) -> DataFrame:
    """Write ``df`` as the result table of one run of ``job`` and return a reader over it.

    ``order_by`` restores a required row order on read (files carry no order).
    """
    path = new_run_path(spark, job)
    write_result(df, path)
    out = spark.read.schema(df.schema).parquet(path)
    return out.orderBy(*order_by) if order_by else out


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition of a changelog table, idempotently."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COLUMN)
       .parquet(path))


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a changelog table, with the ``_batch`` column."""
    return spark.read.parquet(path)


def latest_revision(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Fold an upsert changelog: for each key, the row written by the newest batch."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COLUMN]
    if not values:
        return changelog.select(*keys).distinct()
    latest = (changelog.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def summed_deltas(changelog: DataFrame, keys: list[str], measure: str) -> DataFrame:
    """Fold a delta changelog: for each key, the sum of the deltas of every batch."""
    return changelog.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))


def _fold(rows: DataFrame, keys: list[str], measure: str | None) -> DataFrame:
    if measure:
        return summed_deltas(rows, keys, measure)
    return latest_revision(rows, keys)


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there.

    Any other error, such as a storage failure, is raised: taking it for an empty table
    would reset results or land records twice.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when no row has been written."""
    found = read_if_written(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def _snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    return read_if_written(spark, f"{path}{SNAPSHOT_SUFFIX}")


SNAPSHOT_SUFFIX = "_compacted"


def compact_changelog(spark: SparkSession, path: str, keys: list[str], upto_batch: int,
                      measure: str | None = None) -> None:
    """Fold the changelog at ``path`` up to ``upto_batch`` into a snapshot.

    The snapshot lands in ``<path>_compacted/upto=<batch>`` (rewritten whole, so a
    repeated compaction is harmless). With ``measure`` deltas are summed; without it the
    newest revision of each key is kept. Readers then touch only the snapshot and the
    batches after it, so read cost stops growing with the stream's age.
    """
    if read_if_written(spark, path) is None:
        return
    current = read_folded(spark, path, keys, measure, upto_batch=upto_batch,
                          snapshot_before=upto_batch)
    (current.withColumn(BATCH_COLUMN, F.lit(int(upto_batch)).cast("long"))
     .write.mode("overwrite").parquet(f"{path}{SNAPSHOT_SUFFIX}/upto={int(upto_batch)}"))


def read_folded(spark: SparkSession, path: str, keys: list[str], measure: str | None = None,
                upto_batch: int | None = None, snapshot_before: int | None = None,
                schema: str | None = None) -> DataFrame:
    """The folded changelog: the newest snapshot plus every later batch, folded by key.

    The arguments after ``measure`` are those of ``read_revisions``.
    """
    return _fold(read_revisions(spark, path, upto_batch, snapshot_before, schema), keys, measure)


def read_revisions(spark: SparkSession, path: str, upto_batch: int | None = None,
                   snapshot_before: int | None = None, schema: str | None = None) -> DataFrame:
    """The newest snapshot of a changelog and the rows of every later batch, not folded.

    ``upto_batch`` limits the batches read (a micro-batch reads only its predecessors);
    ``snapshot_before`` ignores snapshots taken at or after that batch. With ``schema``, a
    changelog without any row is an empty table.
    """
    rows = (read_written(spark, path, f"{schema}, {BATCH_COLUMN} long") if schema
            else spark.read.parquet(path))
    if upto_batch is not None:
        rows = rows.where(F.col(BATCH_COLUMN) <= upto_batch)
    snapshots = _snapshots(spark, path)
    if snapshots is not None:
        usable = snapshots if upto_batch is None else snapshots.where(F.col("upto") <= upto_batch)
        if snapshot_before is not None:
            usable = usable.where(F.col("upto") < snapshot_before)
        newest = usable.agg(F.max("upto")).first()[0]
        if newest is not None:
            base = usable.where(F.col("upto") == newest).drop("upto")
            rows = base.unionByName(rows.where(F.col(BATCH_COLUMN) > newest))
    return rows
