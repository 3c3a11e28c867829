"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return round(float(v), places)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime().isoformat()
    return v


def _is_null(v) -> bool:
    try:
        return v is None or v is pd.NaT or (not isinstance(v, (str, bytes, tuple, list, np.ndarray)) and pd.isna(v))
    except (TypeError, ValueError):
        return False


def rows_of(records, columns, places: int) -> Counter:
    out = Counter()
    for rec in records:
        out[tuple(None if _is_null(rec[c]) else _norm(rec[c], places) for c in columns)] += 1
    return out


def spark_rows(df, places: int = 6) -> Counter:
    cols = df.columns
    return rows_of([r.asDict(recursive=True) for r in df.collect()], cols, places)


def duck_rows(con, sql: str, columns, places: int = 6) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    data = rel.fetchall()
    return rows_of([dict(zip(names, r)) for r in data], columns, places)


def assert_same(df, con, sql: str, places: int = 6) -> None:
    got = spark_rows(df, places)
    want = duck_rows(con, sql, df.columns, places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
