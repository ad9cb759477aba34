"""Generic relational building blocks shared by every job.

Scale notes:

* Broadcasts are guarded by a row-count check of the small side; beyond the limit the
  join is left to the planner (sort-merge, or a runtime broadcast chosen by AQE).
* Distinct counts per key are done in two aggregation steps, first on (key, value) and
  then on key, so a hot key (one chapter with a third of all views) is spread over many
  tasks instead of landing in one.
* Top-k per group can first split each group into hash buckets of its rows, take the
  top k of each bucket, then the top k of those candidates. The result is exact (every
  member of a group's top k is in the top k of its bucket) and no single task sorts a
  whole hot group.
* Running aggregates along a long ordered sequence (prefix max of offsets, cumulative
  window counts) are computed block-wise with a carried-in prefix, so no task holds a
  whole partition of a topic or a whole series of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (runs a count of ``df``).

    Tables derived from ``df`` by aggregation or filtering are no larger, so one check
    can cover them too.
    """
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check runs a count of ``df``; use it on catalogue-sized lookup tables.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | list[str], how: str = "inner",
                max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """Join a large fact table to a lookup table, broadcasting the lookup when it is small.

    A broadcast join leaves the fact table where it is: no shuffle of the large side.
    Pass ``small`` when the size is already known (for example from the table the
    lookup was derived from); otherwise the lookup's rows are counted.
    """
    if small is None:
        small = is_small(dim, max_rows)
    return fact.join(F.broadcast(dim) if small else dim, on, how)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Run Spark SQL ``query`` over ``df`` registered as the temporary view ``name``.

    Works for batch and streaming DataFrames alike.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def round_measures(df: DataFrame, columns: Sequence[str], scale: int = 2) -> DataFrame:
    """Round ``columns`` half-up to ``scale`` decimals."""
    return df.select(*[F.round(c, scale).alias(c) if c in columns else F.col(c) for c in df.columns])


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (map-side partial counts, then one small shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, name: str = "count") -> DataFrame:
    """A one-row table with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rows_and_distinct(df: DataFrame, keys: Sequence[str], value: str,
                      rows_name: str = "views", distinct_name: str = "viewers") -> DataFrame:
    """Per key: number of rows, and number of distinct non-NULL ``value``.

    Two aggregations: rows per (key, value) first (hash on both, so a hot key spreads),
    then per key, where each (key, value) is one row and NULL values are not counted.
    """
    pairs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias(rows_name),
        F.count(value).cast("long").alias(distinct_name))


def distinct_count(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Per key: number of distinct non-NULL ``value``, skew-safe (see ``rows_and_distinct``)."""
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a partial top-k, not a full sort."""
    return df.orderBy(*order).limit(int(k))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", split_by: str | None = None,
                    buckets: int = 0) -> DataFrame:
    """Up to ``k`` rows per group in ``order``, numbered 1.. in ``rank_name``.

    ``order`` must be a total order within a group (add a tie-break column). With
    ``split_by`` and ``buckets`` > 1, each group is first cut into hash buckets of
    ``split_by`` and only each bucket's top ``k`` reach the final per-group ranking.
    """
    if split_by and buckets > 1:
        bucket = F.pmod(F.xxhash64(F.col(split_by)), F.lit(int(buckets)))
        inner = Window.partitionBy(*groups, bucket).orderBy(*order)
        df = (df.withColumn("_rn", F.row_number().over(inner))
                .where(F.col("_rn") <= int(k)).drop("_rn"))
    outer = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(outer))
              .where(F.col(rank_name) <= int(k)))


def pivot_fixed(df: DataFrame, row: str, column: str, values: Sequence, *aggs: Column) -> DataFrame:
    """Pivot on a given ordered list of column values; no extra job to discover them."""
    grouped = df.groupBy(row).pivot(column, list(values))
    return grouped.agg(*aggs) if aggs else grouped.count()


def pivot_discovered(df: DataFrame, row: str, column: str, *aggs: Column) -> DataFrame:
    """Pivot on the values found in the data (runs one extra job to find them)."""
    return df.groupBy(row).pivot(column).agg(*aggs)


def fill_missing(df: DataFrame, value: int = 0, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NULL in numeric columns (or in ``columns``) with ``value``."""
    return df.na.fill(value, subset=list(columns)) if columns else df.na.fill(value)


def calendar_order(df: DataFrame, month_number: str = "month_number",
                   then: Sequence[str] = ("level",)) -> DataFrame:
    """Sort by month number then ``then`` and drop the month number."""
    return df.orderBy(month_number, *then).drop(month_number)


def blocked_running(df: DataFrame, partition: Sequence[str], order: str, value: str,
                    how: str = "sum", include_current: bool = True,
                    block_size: int = 1 << 20, name: str = "running") -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` along integer ``order`` within ``partition``.

    Rows are cut into blocks of ``block_size`` consecutive ``order`` values. Each block's
    aggregate is computed in parallel, the blocks' aggregates are prefix-combined (one
    row per block), and every row combines the carried-in prefix of earlier blocks with
    its running value inside its block. Rows with equal ``order`` in a partition are
    combined in an arbitrary order, so ``order`` should be unique there. With
    ``include_current=False`` a row's own value is left out (NULL when nothing precedes).

    When ``df`` already has the blocks as ``_block``, they are used and kept, and the result
    stays partitioned by ``partition`` and ``_block``: later steps per block shuffle nothing.
    """
    has_block = "_block" in df.columns
    agg = {"sum": F.sum, "max": F.max}[how]
    block = F.floor(F.col(order) / int(block_size)).cast("long")
    with_block = df if has_block else df.withColumn("_block", block)
    per_block = with_block.groupBy(*partition, "_block").agg(agg(value).alias("_block_agg"))
    earlier = Window.partitionBy(*partition).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", agg("_block_agg").over(earlier)).drop("_block_agg")
    end = 0 if include_current else -1
    inside = Window.partitionBy(*partition, "_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, end)
    within = with_block.withColumn("_within", agg(value).over(inside))
    joined = within.join(carry, [*partition, "_block"], "left")
    if how == "sum":
        combined = F.when(F.col("_within").isNull() & F.col("_carry").isNull(), None).otherwise(
            F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0)))
    else:
        combined = F.greatest(F.col("_within"), F.col("_carry"))
    running = joined.withColumn(name, combined).drop("_within", "_carry")
    return running if has_block else running.drop("_block")
