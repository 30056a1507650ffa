"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "__index__"):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import numpy as np

        if isinstance(v, np.bool_):
            return bool(v)
        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = [tuple(_norm(v) for v in rec) for rec in pdf[cols].astype(object).itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, name: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), (name, list(actual.columns), list(expected.columns))
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), f"{name}: {len(a)} rows vs {len(b)} expected"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{name}: {len(diffs)} differing rows, first: {diffs[:3]}"
