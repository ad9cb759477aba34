"""Cut a table down to the rows that a later join can use, before that join shuffles them.

The wanted keys become a bitmap with one hashed bit per key. Its size follows the number of
keys up to a fixed limit, so it can be sent to every task at any scale; with more keys it lets
more unwanted rows through and never loses a wanted one. The join that follows decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap row, as Spark's bitmap functions make them.
ROW_BITS = 8 * 4096
BITS_PER_KEY = 16
#: At most 8192 bitmap rows of 4 KB: 32 MB in all.
MAX_ROWS = 8192


def with_match(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, name: str) -> DataFrame:
    """``rows`` plus boolean ``name``: false only where ``key`` is not among the keys of ``wanted``.

    Both keys are long columns of well-mixed hashes. A null key matches nothing. ``wanted`` is
    counted once, so pass a stored table.
    """
    n = min(MAX_ROWS, wanted.count() * BITS_PER_KEY // ROW_BITS + 1)
    maps = wanted.select(F.pmod(wanted_key, F.lit(n * ROW_BITS)).alias("_spot")).where(
        "_spot IS NOT NULL").groupBy(F.expr(f"_spot DIV {ROW_BITS}").alias("_map")).agg(
        F.bitmap_construct_agg(F.expr(f"_spot % {ROW_BITS}")).alias("_bits"))
    octet = F.expr(f"substring(_bits, CAST(_spot % {ROW_BITS} DIV 8 AS INT) + 1, 1)")
    found = F.getbit(F.conv(F.hex(octet), 16, 10).cast("int"), F.expr("CAST(_spot % 8 AS INT)")) == 1
    return (rows.withColumn("_spot", F.pmod(key, F.lit(n * ROW_BITS)))
            .withColumn("_map", F.expr(f"_spot DIV {ROW_BITS}")).join(F.broadcast(maps), "_map", "left")
            .withColumn(name, F.coalesce(found, F.lit(False))).drop("_spot", "_map", "_bits"))


def may_match(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column) -> DataFrame:
    """The rows whose ``key`` may be among the keys of ``wanted``; nearly all others are gone."""
    return with_match(rows, key, wanted, wanted_key, "_match").where("_match").drop("_match")
