"""Compare a Spark DataFrame with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb

LAKE_TABLES = ("card_txns", "merchants", "merchant_updates", "card_bins", "chargebacks",
               "stream_batches", "decision_log", "scorer_calls", "access_grants")


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(lake_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return float(v)
    except Exception:
        pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_same(df, sql: str, lake_dir: str, columns=None, digits: int = 6, skip=()):
    columns = list(columns or df.columns)
    con = duck(lake_dir)
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = [dict(zip(duck_cols, r)) for r in res.fetchall()]
    cols = [c for c in columns if c not in skip]
    expected = sorted((tuple(_norm(r[c], digits) for c in cols) for r in duck_rows), key=_key)
    got = sorted((tuple(_norm(v, digits) for v in r) for r in rows_of_spark(df, cols)), key=_key)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        for c, gv, ev in zip(cols, g, e):
            if isinstance(gv, float) and isinstance(ev, float):
                assert math.isclose(gv, ev, rel_tol=1e-9, abs_tol=1e-9), (c, g, e)
            else:
                assert gv == ev, (c, g, e)
