"""Comparison of Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = ("trip_messages", "trip_rows", "customer_rows")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, json_text: bool = False):
    if json_text and isinstance(v, str):
        return norm(json.loads(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(cols, rows, json_cols=()) -> Counter:
    idx = {c: i for i, c in enumerate(cols)}
    out = Counter()
    for r in rows:
        out[tuple(norm(r[idx[c]], c in json_cols) for c in sorted(cols))] += 1
    return out


def assert_same(spark_df, data_dir: str, sql: str, json_cols=()) -> None:
    cols, rows = duckdb_rows(data_dir, sql)
    got_rows = spark_df.collect()
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    got = as_multiset(spark_df.columns, [tuple(r) for r in got_rows], json_cols)
    want = as_multiset(cols, rows, json_cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
