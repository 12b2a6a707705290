"""Compare Spark results with plain-Python rows as multisets."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def dicts_as_rows(dicts, cols):
    return [tuple(_norm(d[c]) for c in cols) for d in dicts]


def assert_same(df, expected_dicts, cols=None):
    cols = cols or df.columns
    got = Counter(rows_of(df, cols))
    want = Counter(dicts_as_rows(expected_dicts, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:3]}\nextra {len(extra)}: {list(extra)[:3]}")
