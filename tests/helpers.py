"""Comparison helpers for the tests."""

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_result(root: str, sql: str, tables) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).df()


def _cell(v):
    """A comparable form of one cell: NULL/NaN as None, dates as ISO text,
    integral floats as ints (pandas turns integer columns with NULLs into floats)."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else v
    if isinstance(v, pd.Timestamp):
        return v.isoformat()[:10] if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()[:10] if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(df: pd.DataFrame) -> list:
    return [tuple(_cell(v) for v in row) for row in df.astype(object).itertuples(index=False)]


def multiset(df: pd.DataFrame) -> list:
    return sorted(rows_of(df), key=lambda r: tuple((x is None, str(x)) for x in r))


def differing_cells(left: pd.DataFrame, right: pd.DataFrame, keys) -> list:
    """Cells that differ between two results matched on ``keys`` (NULL equals NULL)."""
    cols = list(left.columns)
    idx = [cols.index(k) for k in keys]
    lrows = {tuple(r[i] for i in idx): r for r in rows_of(left)}
    rrows = {tuple(r[i] for i in idx): r for r in rows_of(right[cols])}
    bad = [("row", k) for k in set(lrows) ^ set(rrows)]
    for k in set(lrows) & set(rrows):
        for c, a, b in zip(cols, lrows[k], rrows[k]):
            if a != b:
                bad.append((c, k, a, b))
    return bad
