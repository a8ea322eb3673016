"""Comparison helpers for tests."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def canon(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want) -> None:
    """The same rows in any order, floats equal to nine digits."""
    def key(row):
        return [f"{v:.6g}" if isinstance(v, float) else repr(norm(v)) for v in row]

    for a, b in zip(sorted(got, key=key), sorted(want, key=key), strict=True):
        for x, y in zip(a, b, strict=True):
            both = isinstance(x, float) and isinstance(y, float)
            assert norm(x) == norm(y) or both and math.isclose(x, y, rel_tol=1e-9), (a, b)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
