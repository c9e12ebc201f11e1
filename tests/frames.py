"""Comparing a Spark result with an expected pandas frame, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["rate_payloads", "order_lines", "landing_lines", "customer_accounts", "products", "employees",
          "offices", "calendar_days"]


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """A comparable plain value; pandas cannot tell null from NaN, so both become None."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan") if v != v else (2, f"{v:.6g}"))
        else:
            key.append((3, repr(v)))
    return key


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and (a != a or b != b):
        return a != a and b != b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6,
                     sort_columns: list[str] | None = None) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = list(actual.columns)
    order = [cols.index(c) for c in (sort_columns or [])] + [i for i in range(len(cols))
                                                              if cols[i] not in (sort_columns or [])]
    a = sorted(_rows(actual, cols), key=lambda r: _sort_key([r[i] for i in order]))
    e = sorted(_rows(expected, cols), key=lambda r: _sort_key([r[i] for i in order]))
    for ra, re_ in zip(a, e):
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(ra, re_)), (ra, re_)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
