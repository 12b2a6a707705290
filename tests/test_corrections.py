"""Stored tables through a life of loads and corrections, against tables computed in one go."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import brute
import pytest
from conftest import folder
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from revstar.operators import metrics as R
from revstar.operators import star
from revstar.plans import corrections as C
from revstar.plans import pipeline as P
from revstar.plans.warehouse import Warehouse
from revstar.sources.tables import RawExports, read_exports, read_products

LATE = 4


def _without(exports, batch):
    other = F.col("batch_id") != batch
    return RawExports(exports.reviews.filter(other), exports.products.filter(other), exports.batches)


def _same(store, wh, fact=None):
    """Every stored table equals the one computed from the exports."""
    fact = wh.fact if fact is None else fact
    want = {"fact": fact, "product_dim": wh.product_dim, "metrics_category": R.monthly_rating(fact, wh.product_dim, "category"),
            "metrics_brand": R.monthly_rating(fact, wh.product_dim, "brand"), "staged_products": wh.staged_products}
    for table, df in want.items():
        assert Counter(rows_of(store.read(table), df.columns)) == Counter(rows_of(df)), table


def _files(store, table):
    return {f for part in store.folders(table, store.parts()[table]) for f in os.listdir(part) if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def exports(spark):
    ex = read_exports(spark, folder("sf0.001"))
    return RawExports(ex.reviews.cache(), ex.products.cache(), ex.batches)


@pytest.fixture(scope="module")
def store(spark, exports):
    """All batches but one, loaded one at a time."""
    few = _without(exports, LATE)
    return P.run_loads(spark, RawExports(few.reviews, few.products, exports.batches.filter(F.col("batch_id") != LATE)),
                       tempfile.mkdtemp(prefix="revstar-store-"))


def test_reports_follow_every_load(spark, exports, store):
    _same(store, Warehouse(_without(exports, LATE)))
    for batch in (2, 5):
        wh = Warehouse(_without(exports, LATE), through=batch)
        got = store.read("metrics_category", batch=batch)
        assert Counter(rows_of(got)) == Counter(rows_of(R.monthly_rating(wh.fact, wh.product_dim, "category")))
    written = {r.year_month for r in store.read("report_changes").filter("report = 'category'").collect()}
    before, after = (store.parts(batch)["metrics_category"] for batch in (6, 7))
    assert {p.removeprefix("year_month=") for p in after if after[p] != before.get(p)} == written
    assert written < {p.removeprefix("year_month=") for p in after}


def test_touched_months_are_those_of_the_model(spark, store):
    data = brute.load(folder("sf0.001"))
    for table in ("review_export", "product_export"):
        data[table] = [r for r in data[table] if r["batch_id"] != LATE]
    got = {(r.report, r.batch_id, r.year_month): (r.report_rows, r.total_reviews)
           for r in spark.read.parquet(*store.latest_paths("report_changes")).collect()}
    want, facts, labels = {}, {}, {}
    for batch in (1, 2, 3, 5, 6, 7):
        now = {f["reviewer_rating_pk"]: (f["average_rating"], f["review_count"], f["asin"], f["date_value"].strftime("%Y-%m"))
               for f in brute.fact_upsert(data, through=batch)}
        current = {v["asin"]: v for v in brute.scd2(data, through=batch) if v["is_current"]}
        for label in ("category", "brand"):
            new = {asin: v[label] for asin, v in current.items()}
            old = labels.get(label, {})
            months = {f[3] for pk, f in now.items() if facts.get(pk) != f or new.get(f[2]) != old.get(f[2])}
            for month in months:
                rows = [f for f in now.values() if f[3] == month]
                want[label, batch, month] = len({new.get(f[2]) for f in rows}), sum(f[1] for f in rows)
            labels[label] = new
        facts = now
    assert got == want


def test_closed_versions_are_written_once(store):
    closed = {batch: {f for part, fs in store.parts(batch)["product_dim"].items() if part.startswith("closed=1") for f in fs}
              for batch in (5, 6, 7)}
    assert closed[5] <= closed[6] <= closed[7] and closed[7]


def test_compaction_leaves_one_sorted_file_a_day(spark, exports, store):
    rows = store.read("fact", columns=star.FACT_COLUMNS)
    day = rows.groupBy("date_value").count().orderBy(F.desc("count")).first()[0]
    split = store.write_parts(rows.filter(F.col("date_value") == day).repartition(3), "fact", 7, ["date_value"])
    state = store.parts()
    store.commit(7, {}, state | {"fact": state["fact"] | split})
    old = Counter(rows_of(rows))
    report = {r.date_value: r for r in C.compact_fact(store).collect()}
    assert report[day].files_before == 3 and all(r.files_after == 1 for r in report.values())
    assert Counter(rows_of(store.read("fact", columns=star.FACT_COLUMNS))) == old
    assert sum(r.row_count for r in report.values()) == sum(old.values())
    for part in store.folders("fact", store.parts()["fact"]):
        for file in os.listdir(part):
            if file.endswith(".parquet"):
                asins = pq.read_table(f"{part}/{file}", columns=["asin"], partitioning=None)["asin"].to_pylist()
                assert asins == sorted(asins)
    files = _files(store, "fact")
    assert all(r.files_before == r.files_after == 1 for r in C.compact_fact(store).collect()) and _files(store, "fact") == files


def test_a_late_batch_and_its_withdrawal(spark, exports, store):
    C.load_late_batch(store, exports, LATE)
    _same(store, Warehouse(exports))
    files = _files(store, "fact")
    C.load_late_batch(store, exports, LATE)
    assert _files(store, "fact") == files
    C.withdraw_batch(store, exports.batches, LATE)
    _same(store, Warehouse(_without(exports, LATE)))
    files = _files(store, "fact")
    C.withdraw_batch(store, exports.batches, LATE)
    assert _files(store, "fact") == files
    with pytest.raises(ValueError):
        C.load_late_batch(store, exports, 8)


def test_no_file_holds_an_erased_reviewer(spark, exports, store):
    wh = Warehouse(_without(exports, LATE))
    chosen = [r[0] for r in wh.staged_reviews.select("reviewerID").distinct().orderBy("reviewerID").limit(40).collect()]
    ids = spark.createDataFrame([(i,) for i in [*chosen, "nobody", None]], "reviewerID string")
    bad_line = exports.reviews.join(wh.review_quarantine, "row_index", "left_semi").filter("reviewerID IS NOT NULL").first()
    ids = ids.unionByName(spark.createDataFrame([(bad_line.reviewerID,)], "reviewerID string"))
    gone = {*chosen, bad_line.reviewerID}
    assert C.erase_reviewers(store, ids, exports.reviews) == []
    kept = wh.fact.filter(~F.col("reviewerID").isin(*gone))
    _same(store, wh, kept)
    assert bad_line.row_index not in {r.row_index for r in store.read("review_quarantine").collect()}
    for where, _, names in os.walk(f"{store.root}/tables"):
        for name in names:
            if name.endswith(".parquet"):
                table = pq.read_table(f"{where}/{name}", partitioning=None)
                if "reviewerID" in table.column_names:
                    assert not gone & set(table["reviewerID"].to_pylist()), where
    files = _files(store, "fact")
    C.erase_reviewers(store, ids, exports.reviews)
    assert _files(store, "fact") == files


def test_orphan_reviews_find_their_product(spark, exports):
    path = folder("sf0.001")
    data, sellers = brute.load(path), read_products(spark, path, "seller_export")
    own = brute.scd2(data)
    lacked = {v["asin"] for v in own}
    dim = own + [v for v in brute.scd2(data | {"product_export": [r.asDict() for r in sellers.collect()]}) if v["asin"] not in lacked]
    known = {v["asin"] for v in dim}
    form = lambda asin: asin.upper() if asin and asin not in known and asin.upper() in known else asin
    mended = data | {"review_export": [r | {"asin": form(r["asin"])} for r in data["review_export"]]}
    assert mended["review_export"] != data["review_export"] and len(dim) > len(own)
    facts = brute.fact_upsert(mended)

    store = P.full_refresh(spark, exports, tempfile.mkdtemp(prefix="revstar-store-"))
    for _ in range(2):
        unknown = C.repair_orphans(store, sellers, exports.batches)
        assert Counter(r.asin for r in unknown.collect()) == Counter(f["asin"] for f in facts if f["asin"] not in known)
        assert_same(store.read("product_dim"), dim)
        assert_same(store.read("fact", columns=star.FACT_COLUMNS), facts)
        report = R.monthly_rating(store.read("fact"), store.read("product_dim"), "category")
        assert Counter(rows_of(store.read("metrics_category"), report.columns)) == Counter(rows_of(report))
        files = {table: _files(store, table) for table in ("fact", "product_dim", "staged_reviews", "metrics_brand")}
    C.repair_orphans(store, sellers, exports.batches)
    assert files == {table: _files(store, table) for table in files}

    C.withdraw_batch(store, exports.batches, 7)
    rest = mended | {"review_export": [r for r in mended["review_export"] if r["batch_id"] != 7]}
    assert_same(store.read("fact", columns=star.FACT_COLUMNS), brute.fact_upsert(rest))
