"""Multiset comparison of a Spark result with a pandas frame, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return v.date().isoformat() if hasattr(v, "date") else str(v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0))
        elif isinstance(v, (float, int)) and not isinstance(v, bool):
            out.append((1, float(f"{float(v):.9g}")))
        else:
            out.append((2, 0.0, str(v)))
    return out


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9,
                     check_names: bool = True):
    if check_names:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(rows_of(actual), key=_sort_key)
    b = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            numeric = [isinstance(v, (float, int)) and not isinstance(v, bool) for v in (va, vb)]
            if (isinstance(va, float) or isinstance(vb, float)) and (va is None or vb is None or all(numeric)):
                assert va is not None and vb is not None, (ra, rb)
                assert math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)
