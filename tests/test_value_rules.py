"""Single rules on the values that are easy to get wrong."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from revstar import functions as X
from revstar.operators import maintenance as M
from revstar.operators import quality as Q
from revstar.operators.graph import ALSO_BOUGHT
from revstar.operators.similarity import minhashes
from revstar.session import build_session, shared_root
from revstar.sources.store import TableStore
from revstar.sources.tables import RawExports, read_exports

from conftest import folder


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column(F.col("v"))).first()[0]


@pytest.mark.parametrize("text, want", [
    ("[['A', 'B'], ['C']]", "A"), ("[['A'], 'flat']", "A"), ("[['A', None]]", "A"), ("[['A'],]", "A"), ("[['A',],]", "A"),
    ('[["Men\'s, & more"]]', "Men's, & more"), (r"[['It\'s'], 3]", "It's"), ("[['A'], [['B'], 1]]", "A"),
    ("[['A']] x]", None), ("[['A']", None), ("['A']", None), ("[[]]", None), ("[]", None), ("[[None, 'A']]", None),
    ("not a list", None), (None, None)])
def test_first_category(spark, text, want):
    assert one(spark, X.first_category, text) == want


def test_first_category_of_a_long_list(spark):
    assert one(spark, X.first_category, "[" + ", ".join(["['A', 'B']"] * 5000) + "]") == "A"


def test_numbers_and_dates_reject_a_final_line_break(spark):
    assert not one(spark, X.is_int_literal, "1357344000\n") and one(spark, X.is_int_literal, "1357344000")
    assert one(spark, X.safe_double, "12.50\n") is None and one(spark, X.safe_double, "12.50") == 12.5
    assert not one(spark, X.is_int_array, "[2, 3]\n") and not one(spark, X.is_review_date, "01 5, 2013\n")


def test_instants_follow_the_session_time_zone(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        got = spark.range(1).select(X.open_end().cast("string"), X.instant(dt.datetime(2016, 3, 15)).cast("string")).first()
        assert tuple(got) == ("9999-12-31 23:59:59", "2016-03-15 00:00:00")
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_also_bought_beside_other_content(spark):
    text = "{'also_viewed': None, 'n': 3, 'also_bought': ['B01', 'B02',], 'buy_after_viewing': ['B03']}"
    assert one(spark, lambda c: F.regexp_extract(c, ALSO_BOUGHT, 1), text) == "'B01', 'B02',"


def test_min_hashes_differ(spark):
    hashes = spark.range(1).select(minhashes(F.array(*map(F.lit, "abcdefgh")))).first()[0]
    assert len(set(hashes)) == 24


def test_checks_of_empty_exports_keep_their_rows(spark):
    exports = read_exports(spark, folder("odd"))
    none = RawExports(exports.reviews.limit(0), exports.products.limit(0), exports.batches)
    assert [tuple(r) for r in Q.row_count_difference(none, none.reviews, none.products).collect()] == [
        ("review_export", 0, 0, 0), ("product_export", 0, 0, 0)]
    assert Q.distinct_counts(none, none.reviews, none.products).count() == 2


def test_unreadable_store_is_not_an_empty_one(spark, tmp_path):
    assert TableStore(spark, f"{tmp_path}/none").last_committed() is None
    store = TableStore(spark, str(tmp_path))
    store.commit(1, {"t": "p"})
    next((tmp_path / "commits").glob("*/part-*")).chmod(0o644)
    assert store.last_committed() == 1 and store.latest_paths("t") == ["p"]


def test_session_keeps_what_is_configured(spark):
    same = build_session()
    assert same.sparkContext.master == spark.sparkContext.master
    assert same.conf.get("spark.sql.shuffle.partitions") == spark.conf.get("spark.sql.shuffle.partitions")
    assert shared_root(spark)
