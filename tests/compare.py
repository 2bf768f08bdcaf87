"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("churners", "metrics", "cancel_funnel", "promo_codes", "theme_codes")


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
                vals.append(_norm(v))
                continue
            try:
                if pd.isna(v) is True:
                    vals.append(None)
                    continue
            except (TypeError, ValueError):
                pass
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def _same(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, _dt.date) and isinstance(b, _dt.date):
        da = a.date() if isinstance(a, _dt.datetime) else a
        db = b.date() if isinstance(b, _dt.datetime) else b
        if isinstance(a, _dt.datetime) and isinstance(b, _dt.datetime):
            return a == b
        plain = b if not isinstance(b, _dt.datetime) else a
        other = a if plain is b else b
        return da == db and (not isinstance(other, _dt.datetime) or other.time() == _dt.time(0))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    bad = [(x, y) for x, y in zip(g, e) if not all(_same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:2]}"
