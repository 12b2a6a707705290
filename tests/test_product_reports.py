"""Products reviewed together, ratings by version, partial dimension writes, categories from text, odd CSV lines."""

from collections import Counter, defaultdict
from itertools import combinations

import brute
import pytest
from conftest import folder
from helpers import assert_same, rows_of
from pyspark.sql import functions as F

from revstar import schemas
from revstar.operators import analytics as A
from revstar.plans import queries as q
from revstar.sources import csv as C
from revstar.sources.tables import read_exports, read_products
from revstar.plans.warehouse import Warehouse
from revstar.sources.tables import RawExports


@pytest.fixture(scope="module")
def data():
    return brute.load(folder("odd"))


def _co_reviewed(reviews, k):
    products, shared = defaultdict(set), Counter()
    for reviewer, asin in reviews:
        products[reviewer].add(asin)
    for own in products.values():
        for pair in combinations(sorted(own), 2):
            shared[pair] += 1
            shared[pair[::-1]] += 1
    out = defaultdict(list)
    for (asin, other), n in shared.items():
        out[asin].append((-n, other))
    return [(asin, other, -n, rank) for asin, others in out.items() for rank, (n, other) in enumerate(sorted(others)[:k], 1)]


def test_co_reviewed_products(spark, data):
    want = _co_reviewed([(r["reviewerID"], r["asin"]) for r in brute.current_reviews(data)], 10)
    assert sorted(rows_of(q.co_reviewed_products(spark, folder("odd")))) == sorted(want)


def test_a_busy_reviewer_is_dealt_into_chunks(spark):
    reviews = [("busy", f"p{i}") for i in range(45)] + [(f"r{i}", f"p{i % 9}") for i in range(30)] + [("r1", "p7"), ("r1", "p7")]
    df = spark.createDataFrame(reviews, "reviewerID string, asin string")
    assert sorted(rows_of(A.co_reviewed(df, k=3, chunk=10))) == sorted(_co_reviewed(reviews, 3))


def test_tasks_grow_with_the_pairs_of_products(spark):
    """A task counts its pairs in memory, so a busy reviewer's pairs go to many groups and tasks."""
    reviews = [("busy", f"p{i}") for i in range(60)] + [(f"r{i}", f"p{i % 9}") for i in range(30)] + [("r1", "p7")]
    df = spark.createDataFrame(reviews, "reviewerID string, asin string")
    got = A.co_reviewed(df, k=3, task_pairs=100)
    assert sorted(rows_of(got)) == sorted(_co_reviewed(reviews, 3))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [reviewerID" in plan and ", 37" in plan     # 60 * 60 + 2 * 2 pairs


def test_ratings_by_product_version(spark, data):
    import datetime as dt
    from fractions import Fraction
    versions, ratings = defaultdict(list), defaultdict(list)
    for v in brute.scd2(data):
        versions[v["asin"]].append(v)
    for r in brute.current_reviews(data):
        if r["asin"] in versions:
            at = dt.datetime.combine(r["reviewDate"], dt.time())
            own = sorted(versions[r["asin"]], key=lambda v: v["start_date"])
            naive = lambda t: t.replace(tzinfo=None)
            valid = [v for v in own if naive(v["start_date"]) <= at < naive(v["end_date"])] or own[:1]
            ratings[r["asin"], valid[0]["start_date"]].append(r["overall"])
    want = [{"asin": a, "start_date": v["start_date"], "price": v["price"], "reviews": len(got := ratings[a, v["start_date"]]),
             "mean_rating": brute.round_half_away(Fraction(sum(got), len(got))) if got else None}
            for a, own in versions.items() for v in own]
    assert_same(q.rating_by_product_version(spark, folder("odd")), want)


def test_snapshots_write_only_changed_groups(spark, tmp_path):
    path = folder("sf0.001")
    report = q.product_dimension_partial_write(spark, path, root=str(tmp_path)).collect()
    dim = q.product_dimension_scd2_load(spark, path)
    from revstar.sources.store import TableStore
    assert Counter(rows_of(TableStore(spark, str(tmp_path)).read("product_dim"))) == Counter(rows_of(dim))
    assert len(report) == 7 and all(r.groups_written <= min(r.versions_opened, r.groups_total) for r in report)
    assert sum(r.versions_opened - r.versions_closed for r in report) == dim.select("asin").distinct().count()


def test_suggested_categories_are_mostly_right(spark):
    path = folder("sf0.001")
    exports = read_exports(spark, path)
    got = q.product_category_backfill(spark, path).cache()
    start = got.agg(F.max("start_date")).first()[0]
    filled = {r.asin: r.category for r in got.filter(F.col("start_date") == start).collect()}
    left = got.filter("is_current AND category = 'Not Mapped'").count()
    assert len(filled) >= left and got.filter("is_current").count() == got.select("asin").distinct().count()
    wh = Warehouse(RawExports(exports.reviews, read_products(spark, path, "seller_export"), exports.batches))
    later = {r.asin: r.category for r in wh.standardized_products.filter("batch_id = 7 AND category <> 'Not Mapped'").collect()}
    both = filled.keys() & later.keys()
    assert len(both) > 50 and sum(filled[a] == later[a] for a in both) >= 0.85 * len(both)


def test_ratings_from_text_beat_the_median(spark):
    path = folder("sf0.01")
    wh = Warehouse(read_exports(spark, path))
    stars = {r.row_index: (r.batch_id, r.overall) for r in
             wh.current_reviews.filter("overall BETWEEN 1 AND 5").select("row_index", "batch_id", "overall").collect()}
    early = sorted(s for b, s in stars.values() if b <= 5)
    median = early[len(early) // 2]
    guesses = q.rating_from_text_model(spark, path).collect()
    assert len(guesses) == sum(b > 5 for b, _ in stars.values())
    assert sum(abs(g.predicted_rating - stars[g.row_index][1]) for g in guesses) < \
        sum(abs(median - stars[g.row_index][1]) for g in guesses)


def test_inferred_types(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,price,name,day\n1,2.50,"a, ""b""\nc",2013-01-05\n2,,,2013-01-06\n')
    df = C.read_csv_inferred(spark, str(tmp_path))
    assert dict(df.dtypes) == {"id": "int", "price": "double", "name": "string", "day": "date"}
    assert df.filter("id = 1").first().name == 'a, "b"\nc' and df.count() == 2


def test_bad_lines_leave_their_neighbours_alone(spark, tmp_path):
    """Made-up lines: fields missing, too many, a quote never closed, text where a number belongs."""
    schema = schemas.REVIEW_EXPORT
    good = '{},A1,B1,"N, ""x""","[0, 1]",text,5.0,sum,1357344000,"01 5, 2013",1'
    lines = [",".join(schema.names), good.format(1), "2,A1,B1", good.format(3) + ",0", '4,"A1,B1,n,"[0, 1]",t,5.0,s,1,"01 5, 2013",1',
             good.format("five"), "", good.format(6), "2,A1,B1"]
    (tmp_path / "r").mkdir()
    (tmp_path / "r" / "one.csv").write_text("\n".join(lines) + "\n")
    rows, bad = C.sort_lines(spark, str(tmp_path / "r"), schema)
    assert sorted(r.row_index for r in rows.collect()) == [1, 6] and rows.first().reviewerName == 'N, "x"'
    assert sorted((r.row_index or 0, r.review_file, r.reason) for r in bad.collect()) == [
        (0, "one.csv", "bad_type"), (0, "one.csv", "too_few_fields"), (2, "one.csv", "too_few_fields"),
        (3, "one.csv", "too_many_fields"), (4, "one.csv", "open_quote")]
