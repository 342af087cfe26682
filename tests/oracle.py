"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "user_ratings", "rating_lines", "labelled_lines", "target_lines", "libsvm_lines",
    "vector_lines", "log_lines", "scored_examples",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def rows_of_spark(df, places=6):
    cols = df.columns
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns, places=6):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    index = [names.index(c) for c in columns]
    return sorted((tuple(_norm(row[i], places) for i in index) for row in data), key=repr)


def assert_same(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_duck(con, sql, df.columns, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
