"""Compare a Spark result with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from functools import partial

import duckdb

def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _same(g, w, within):
    """Equal, or floats that differ only in a last digit that was rounded the other way."""
    floats = isinstance(g, float) and isinstance(w, float)
    return g == w or floats and math.isclose(g, w, rel_tol=1e-12, abs_tol=1.001 * within)


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False, digits: int = 6):
    """The Spark DataFrame and the DuckDB query give the same columns and rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v, digits) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(map(partial(_same, within=10.0 ** -digits), g, w)), (g, w)
