"""Compare a Spark result with SQL run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

FEEDS = ("persons", "units", "damages")


def duckdb_rows(data_dir: str, sql: str, tables=FEEDS):
    con = duckdb.connect()
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if isinstance(value, float) and not math.isnan(value):
        return round(value, 9)
    return value


def as_multiset(rows):
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False):
    """The DataFrame's rows equal the SQL result's, as a multiset."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    if ordered:
        assert spark_rows == [tuple(r) for r in duck_rows]
    else:
        left, right = as_multiset(spark_rows), as_multiset(duck_rows)
        missing = right - left
        extra = left - right
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")
