"""Comparison helpers: results as multisets of rows, floats compared with a tolerance."""

import math
from datetime import date, datetime


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, bytes):
        return v.hex()
    return v


def rows_of(records, columns=None):
    out = []
    for r in records:
        d = r.asDict() if hasattr(r, "asDict") else dict(r)
        keys = columns or list(d)
        out.append(tuple(_norm(d[k]) for k in keys))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(actual, expected, columns=None):
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)} rows"
    for x, y in zip(a, e):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
