"""The jobs that have reference SQL give the same rows as DuckDB does."""

import datetime as dt
from collections import Counter

import duckdb
import pytest

from conftest import folder
from revstar.plans import queries as q
from revstar.plans.sql import reference_sql

SQL = reference_sql()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def duck_rows(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("review_export", "product_export", "load_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("where", ["odd", "sf0.01"])
def test_matches_reference_sql(spark, name, where):
    path = folder(where)
    cols, want = duck_rows(path, SQL[name])
    df = getattr(q, name)(spark, path)
    assert df.columns == cols
    got = [tuple(_norm(r[c]) for c in cols) for r in df.collect()]
    assert Counter(got) == Counter(want)
