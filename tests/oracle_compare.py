"""Comparing a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        # 6 decimals, but no more than 11 significant digits: large running
        # sums (A/D) differ in the last bits when engines add in another order.
        places = 6 if v == 0 else min(6, 10 - int(math.floor(math.log10(abs(v)))))
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[int, int, list]:
    """Returns (spark rows, sql rows, sample of differing rows)."""
    cols = spark_df.columns
    got = normalized(tuple(r) for r in spark_df.select(*cols).collect())
    rel = con.sql(sql)
    want_rows = rel.fetchall()
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in cols]
    want = normalized(tuple(r[i] for i in idx) for r in want_rows)
    diff = list((got - want).items())[:5] + list((want - got).items())[:5]
    return sum(got.values()), sum(want.values()), diff
