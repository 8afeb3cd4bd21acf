"""Comparison helpers: Spark results against DuckDB reference statements."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("customers", "shop_orders", "order_lines", "customer_truth",
          "country_profiles", "product_catalog", "email_domains", "name_lexicon")


def duck_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return str(v)[:10]
    if isinstance(v, (bool,)):
        return v
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    def part(x):
        if x is None:
            return (1, "")
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, f"{float(x):+.4e}")
        return (0, str(x))
    return tuple(part(x) for x in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False,
                     rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for j, (x, y) in enumerate(zip(ra, re_)):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (i, actual.columns[j], ra, re_)
            elif isinstance(x, (int,)) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (i, actual.columns[j], ra, re_)
            else:
                assert x == y, (i, actual.columns[j], ra, re_)
