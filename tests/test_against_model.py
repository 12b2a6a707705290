"""Spark jobs against the plain-Python model on whole small export folders,
including the folder of odd rows (NULLs, repeated lines, repeated keys)."""

import pytest

import brute
from conftest import folder
from helpers import assert_same
from revstar.plans import queries as q

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    path = folder(request.param)
    return path, brute.load(path)


def test_validation_errors(spark, case):
    path, data = case
    assert_same(q.review_validation_errors(spark, path), brute.validation_errors(data))


def test_stage_reviews(spark, case):
    path, data = case
    assert_same(q.stage_reviews(spark, path), brute.stage_reviews(data))


def test_missing_tokens(spark, case):
    path, data = case
    assert_same(q.product_missing_tokens(spark, path), brute.missing_tokens(data))


def test_clean_products(spark, case):
    path, data = case
    assert_same(q.clean_product_metadata(spark, path), brute.clean_products(data))


def test_stage_products(spark, case):
    path, data = case
    assert_same(q.stage_product_metadata(spark, path), brute.stage_products(data))


def test_standardize(spark, case):
    path, data = case
    assert_same(q.standardize_products(spark, path), brute.standardize(data))


@pytest.mark.parametrize("null_safe", [False, True])
def test_scd2(spark, case, null_safe):
    path, data = case
    fn = q.product_dimension_scd2_null_safe if null_safe else q.product_dimension_scd2_load
    assert_same(fn(spark, path), brute.scd2(data, null_safe=null_safe))


def test_fact_build(spark, case):
    path, data = case
    cols = q.review_fact_build(spark, path).columns
    assert_same(q.review_fact_build(spark, path, batch=1), brute.fact_rows(data, batch=1), cols)


def test_fact_upsert(spark, case):
    path, data = case
    df = q.review_fact_upsert(spark, path)
    assert_same(df, brute.fact_upsert(data), df.columns)


def test_date_dim(spark, case):
    path, data = case
    assert_same(q.date_dimension_merge(spark, path), brute.date_dim(data))


@pytest.mark.parametrize("label", ["category", "brand"])
def test_monthly(spark, case, label):
    path, data = case
    fn = q.monthly_rating_by_category if label == "category" else q.monthly_rating_by_brand
    assert_same(fn(spark, path), brute.monthly(data, label))


def test_monthly_rows(spark, case):
    path, data = case
    assert_same(q.monthly_fact_rows_by_category(spark, path),
                brute.monthly(data, "category", count_rows=True))


def test_monthly_weighted(spark, case):
    path, data = case
    assert_same(q.weighted_monthly_rating_by_category(spark, path),
                brute.monthly(data, "category", weighted=True))


def test_monthly_as_of(spark, case):
    path, data = case
    assert_same(q.monthly_rating_by_category_as_of_batch(spark, path, batch=3),
                brute.monthly(data, "category", through=3))


def test_current_reviews_total(spark, case):
    path, data = case
    fact = q.review_fact_upsert(spark, path)
    total = fact.agg({"review_count": "sum"}).first()[0]
    assert total == len(brute.current_reviews(data))
