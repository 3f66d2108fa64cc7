"""Multiset comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a, e = Counter(actual), Counter(expected)
    if a != e:
        extra = list((a - e).items())[:5]
        lost = list((e - a).items())[:5]
        raise AssertionError(
            f"{label}: {len(actual)} rows vs {len(expected)} expected; "
            f"unexpected {extra}; missing {lost}"
        )
