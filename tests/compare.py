"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW = ("counties", "age_bands", "editions", "performers", "audience", "ballots", "doc_store")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, type(x).__name__ if not isinstance(x, (int, float)) else "n",
                  x if x is not None else 0) for x in row)


def rows_equal(a, b, rel=1e-9, abs_=1e-9) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
                continue
            if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, rel=1e-9):
    cols = spark_df.columns
    got = sorted(spark_rows(spark_df), key=_key)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = sorted([tuple(_norm(v) for v in r) for r in res.fetchall()], key=_key)
    assert cols == want_cols, f"columns {cols} != {want_cols}"
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} expected"
    bad = [(g, w) for g, w in zip(got, want) if not rows_equal(g, w, rel=rel)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
