"""Order-insensitive comparison of two result frames (Spark vs reference SQL)."""

from __future__ import annotations

import math

import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_datetime64()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(fa, fb, rel_tol=tol, abs_tol=tol)
    return a == b


def frames_equal(got: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> tuple[bool, str]:
    """Same column names in the same order and the same multiset of rows."""
    if list(got.columns) != list(expected.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} vs {len(expected)}"
    g = sorted(_rows(got), key=_key)
    e = sorted(_rows(expected), key=_key)
    for i, (a, b) in enumerate(zip(g, e)):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""
