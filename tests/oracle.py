"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["reviews", "review_feed", "lookup_requests", "neighbor_index", "model_vectors",
          "train_checkpoints", "lookup_retries", "city_businesses", "city_reviews", "city_feed"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits):
    if value is None:
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if hasattr(value, "isoformat") and hasattr(value, "to_pydatetime"):
        return value.to_pydatetime()
    return value


def rows_of(records, columns, digits=6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, digits=6):
    cols = df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols, digits), cols


def duck_rows(con, sql, columns, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    records = [dict(zip(names, row)) for row in res.fetchall()]
    return rows_of(records, columns, digits)


def assert_same(df, root, sql, digits=6):
    got, cols = spark_rows(df, digits)
    want = duck_rows(duck(root), sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    assert got == want
