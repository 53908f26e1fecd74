"""Test helpers: run reference SQL on DuckDB and compare row multisets with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["match_info", "match_events", "match_scores", "fit_history", "plays", "shots", "tracking_docs", "play_files", "model_runs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
            con.execute(f"set variable {t}_path = '{path}'")
    return con


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], digits) for i in idx) for r in data), key=_key)


def assert_same_rows(spark_df, con, sql, digits=6, tol=None):
    cols, got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if tol is None:
        mism = [(a, b) for a, b in zip(got, want) if a != b]
        assert not mism, f"{len(mism)} rows differ, first: {mism[:3]}"
    else:
        for a, b in zip(got, want):
            for x, y in zip(a, b):
                if isinstance(x, float) and isinstance(y, float):
                    assert abs(x - y) <= tol, (a, b)
                else:
                    assert x == y, (a, b)
