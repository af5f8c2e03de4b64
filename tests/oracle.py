"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

from tasadora.sources.tables import TABLES


def duckdb_rows(sf_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(sf_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9e}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same(df, sf_dir: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as a multiset, columns matched by name; returns the row count."""
    cols, expected = duckdb_rows(sf_dir, sql)
    got = df.select(*cols).collect()
    g, e = as_bag(got), as_bag(expected)
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(expected)} from the reference SQL; "
            f"missing {missing}; unexpected {extra}")
    return len(got)
