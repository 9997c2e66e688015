"""Bag comparison of a Spark result with a DuckDB result, floats within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return (2, "nan")
        return (3, f"{float(v):.3e}")
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
    return (4, str(v))


def _same(a, b, rel=1e-9, abs_tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def sorted_rows(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def same_bag(got, want) -> tuple[bool, str]:
    g, w = sorted_rows(got), sorted_rows(want)
    if len(g) != len(w):
        gs, ws = set(map(repr, g)), set(map(repr, w))
        return False, f"{len(g)} rows vs {len(w)}; extra={sorted(gs - ws)[:3]} missing={sorted(ws - gs)[:3]}"
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_same(x, y) for x, y in zip(a, b)):
            return False, f"first difference: got {a} want {b}"
    return True, ""


def assert_same_bag(spark_df, con, sql):
    got = [tuple(r) for r in spark_df.collect()]
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    ok, why = same_bag(got, want)
    assert ok, why
