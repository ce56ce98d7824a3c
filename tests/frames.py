"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("shipments", "shipment_batches", "shipment_corrections", "stations", "products")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return duck(tables_dir).execute(sql).fetchdf()


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None).isoformat()
        except Exception:
            return str(v)
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item"):
        v = v.item()
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((0, 0))
        elif isinstance(x, bool) or not isinstance(x, (int, float)):
            out.append((2, str(x)))
        elif isinstance(x, float):
            out.append((1, round(x, 9)))
        else:
            out.append((1, x))
    return tuple(out)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, key=None, rel=1e-6, abs_=1e-9):
    """Same columns, same number of rows and equal values (floats within tolerance)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: got {len(got)}, want {len(want)}"
    cols = list(got.columns)
    order = key or cols
    g = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False)]
    w = [tuple(_norm(v) for v in r) for r in want[cols].itertuples(index=False)]
    idx = [cols.index(k) for k in order]
    g.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    w.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    for rg, rw in zip(g, w):
        for c, a, b in zip(cols, rg, rw):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, rg, rw)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_), (c, rg, rw)
            else:
                assert a == b, (c, rg, rw)


def check_against_sql(df, tables_dir: str, sql: str, key=None, rel=1e-6):
    assert_same(spark_frame(df), sql_frame(tables_dir, sql), key=key, rel=rel)
