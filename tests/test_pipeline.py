"""Load runs: batch-at-a-time loads equal the one-pass rebuild, reruns change
nothing, interrupted runs resume, and a failed write keeps the old state."""

import os
import re
import tempfile
import threading
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from conftest import folder
from helpers import assert_same, rows_of
from revstar.operators import staging as S
from revstar.operators import star
from revstar.operators.contract import enforce_not_null
from revstar.plans import pipeline as P
from revstar.plans import upkeep as U
from revstar.plans.warehouse import Warehouse
from revstar.session import together
from revstar.sources.store import TableStore
from revstar.sources.tables import RawExports, read_exports

DIM_COLS = ["asin", "title", "price", "image_url", "brand", "category", "start_date",
            "end_date", "is_current"]


def new_root():
    return tempfile.mkdtemp(prefix="revstar-store-")


@pytest.fixture(scope="module")
def exports(spark):
    return read_exports(spark, folder("odd"))


@pytest.fixture(scope="module")
def stepwise(spark, exports):
    """Batches 1..4 loaded one at a time."""
    return P.run_loads(spark, exports, new_root(), through=4)


def test_stepwise_equals_replay(spark, exports, stepwise):
    wh = Warehouse(exports, through=4)
    assert stepwise.last_committed() == 4
    assert Counter(rows_of(stepwise.read("fact", columns=star.FACT_COLUMNS))) == Counter(rows_of(wh.fact))
    assert Counter(rows_of(stepwise.read("product_dim"))) == Counter(rows_of(wh.product_dim))
    assert Counter(rows_of(stepwise.read("date_dim"))) == Counter(rows_of(wh.date_dim))


def test_stepwise_matches_model(stepwise):
    data = brute.load(folder("odd"))
    assert_same(stepwise.read("product_dim"), brute.scd2(data, through=4), DIM_COLS)
    assert_same(stepwise.read("fact", columns=star.FACT_COLUMNS), brute.fact_upsert(data, through=4),
                star.FACT_COLUMNS)


def test_rerun_changes_nothing(spark, exports, stepwise):
    before = {t: Counter(rows_of(stepwise.read(t))) for t in P.STATE_TABLES}
    P.rerun_last_batch(spark, exports, stepwise.root)
    after = {t: Counter(rows_of(stepwise.read(t))) for t in P.STATE_TABLES}
    assert before == after


def test_resume_ignores_partial_output(spark, exports):
    root = new_root()
    P.run_loads(spark, exports, root, through=2)
    store = TableStore(spark, root)
    # Partial output of batch 3: a fact version written but never committed.
    store.write(star.review_fact_build(S.stage_reviews(exports.reviews), exports.batches, 3),
                "fact", 3)
    assert store.last_committed() == 2
    P.run_loads(spark, exports, root, through=3)
    wh = Warehouse(exports, through=3)
    assert Counter(rows_of(store.read("fact", columns=star.FACT_COLUMNS))) == Counter(rows_of(wh.fact))


def test_failed_write_keeps_state(spark, exports):
    root = new_root()
    store = P.run_loads(spark, exports, root, through=1)
    fact = store.read("fact", columns=star.FACT_COLUMNS)
    broken = fact.withColumn("asin", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        store.write(enforce_not_null(broken, ["asin"], "fact"), "fact", 2)
    assert store.last_committed() == 1
    assert store.read("fact").count() == fact.count()


def test_full_refresh_tables(spark, exports):
    store = P.full_refresh(spark, exports, new_root())
    wh = Warehouse(exports)
    assert Counter(rows_of(store.read("fact", columns=star.FACT_COLUMNS))) == Counter(rows_of(wh.fact))
    report = {r["check_name"]: r["failing_count"] for r in store.read("quality_report").collect()}
    assert len(report) == 10
    assert report["null_keys_staged"] == 0
    assert report["review_quarantine"] == wh.review_quarantine.count()


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_batch_leaves_untouched_days_alone(spark, exports):
    store = P.run_loads(spark, exports, new_root(), through=2)
    before, old = _files(f"{store.root}/tables/fact"), Counter(rows_of(store.read("fact", columns=star.FACT_COLUMNS)))
    P.run_loads(spark, exports, store.root, through=3)
    added = _files(f"{store.root}/tables/fact") - before
    days = {re.search(r"date_value=([\d-]+)", f)[1] for f in added}
    changes = store.read("fact_changes").collect()
    assert days == {str(r["date_value"]) for r in changes} and before <= _files(f"{store.root}/tables/fact")
    assert Counter(rows_of(store.read("fact", batch=2, columns=star.FACT_COLUMNS))) == old
    after = Counter(r["date_value"] for r in store.read("fact").select("date_value").collect())
    assert all(r["row_count"] == after[r["date_value"]] and r["inserted_rows"] + r["updated_rows"] > 0 for r in changes)


def test_gaps_and_old_batches_are_refused(spark, exports):
    store = P.run_loads(spark, exports, new_root(), through=1)
    for batch in (3, 0):
        with pytest.raises(ValueError):
            P.load_batch(store, exports, batch, "2014-01-01 00:00:00")


def test_first_batch_again_keeps_a_negative_price(spark, exports):
    products = exports.products.filter("batch_id = 1 AND asin IS NOT NULL").limit(3).withColumn("price", F.lit("-5.00"))
    few = RawExports(exports.reviews.filter("batch_id = 1"), products.cache(), exports.batches)
    store = P.run_loads(spark, few, new_root(), through=1)
    before = Counter(rows_of(store.read("product_dim")))
    assert Counter(rows_of(P.rerun_last_batch(spark, few, store.root).read("product_dim"))) == before


def test_steps_of_a_load_run_together(spark):
    """Each step waits for the other, so they only end if they run at the same time."""
    both = threading.Barrier(2, timeout=30)
    count = lambda n: both.wait() * 0 + spark.range(n).count()
    assert together(lambda: count(3), lambda: count(5)) == [3, 5]


def test_old_days_are_joined_once_in_a_merge(spark, exports, monkeypatch):
    """The merge and its change report come from one join with the stored days."""
    store, merges, reads = TableStore(spark, new_root()), [], []
    merge, read = U.M.merge_upsert, TableStore.read_parts
    monkeypatch.setattr(U.M, "merge_upsert", lambda old, new, **kw: merges.append(old.columns) or merge(old, new, **kw))
    monkeypatch.setattr(TableStore, "read_parts", lambda *a, **kw: reads.append(a[1]) or read(*a, **kw))
    staged = S.stage_reviews(exports.reviews)
    parts = {}
    for batch in (1, 2):
        parts, path, _ = U.merge_fact_days(store, star.review_fact_build(staged, exports.batches, batch), batch, parts)
    assert reads == ["fact"] * 2 and all("_old" in columns for columns in merges)
    held = Counter(r.date_value for r in read(store, "fact", parts).collect())
    changes = spark.read.parquet(path).collect()
    assert changes and all(r.row_count == held[r.date_value] and r.inserted_rows + r.updated_rows <= r.row_count for r in changes)


def test_a_merge_writes_only_new_and_changed_rows(spark):
    """The stored rows of a touched day stay in their files; readers see each key's newest row."""
    def rows(loaded, *ratings):
        made = [(key, "A1", "B1", "20150105", 5, rating) for key, rating in ratings]
        return spark.createDataFrame(made, "reviewer_rating_pk string, reviewerID string, asin string, date_id string, unixReviewTime long, "
                                           "average_rating double").selectExpr(
            "*", "DATE'2015-01-05' AS date_value", "1L AS review_count", f"DATE'{loaded}' AS start_date",
            f"TIMESTAMP'{loaded} 02:00:00' AS load_timestamp").select(*star.FACT_COLUMNS)

    store, parts, written = TableStore(spark, new_root()), {}, []
    for batch, came in ((1, rows("2016-01-04", ("a", 1.0), ("b", 2.0), ("c", 3.0))), (2, rows("2016-02-01", ("b", 4.0), ("d", 5.0))),
                        (3, rows("2016-03-01", ("b", 3.0))), (3, rows("2016-03-01", ("b", 3.0)))):
        before = _files(store.root)
        parts, path, altered = U.merge_fact_days(store, came, batch, parts)
        new = [f for f in _files(store.root) - before if "/tables/fact/" in f]
        written.append((spark.read.parquet(*new).count() if new else 0, spark.read.parquet(path).first().row_count, altered.count()))
    assert written == [(3, 3, 3), (2, 4, 2), (1, 4, 1), (0, 4, 0)]
    got = {r.reviewer_rating_pk: (r.average_rating, r.start_date.month, r.load_timestamp.month) for r in store.read_parts("fact", parts).collect()}
    assert got == {"a": (1.0, 1, 1), "b": (3.0, 3, 1), "c": (3.0, 1, 1), "d": (5.0, 2, 2)}
