"""Row-set comparison with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    """Sort key: exact, so distinct prices that differ in the last bits never tie."""
    return tuple((0, 0.0, "") if v is None else (1, v, "") if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (2, 0.0, repr(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, tol=1e-9, exact_cols=None):
    act = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(act) == len(exp), f"row counts differ: {len(act)} vs {len(exp)}"
    for a, e in zip(act, exp):
        assert _close(a, e, tol), f"rows differ:\n  got      {a}\n  expected {e}"
