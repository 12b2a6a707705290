"""Reports over many rows shuffle short rows, and those once."""

import re

from revstar.operators import analytics as A
from revstar.operators import recommend as REC


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_complaint_words_are_not_shuffled_by_product(spark):
    staged = spark.createDataFrame([(1, "p", 1, "bad seam"), (2, "p", 5, "good seam"), (3, "q", 2, "bad")],
                                   "row_index bigint, asin string, overall bigint, reviewText string")
    products = spark.createDataFrame([("p", "Shoes"), ("q", "Shoes")], "asin string, category string")
    words = A.complaint_words(staged, staged, products)
    assert not re.search(r"hashpartitioning\(asin#\d+, word#\d+", plan(words))
    assert [(r.word, r.poor_share, r.good_share) for r in words.collect()] == [("bad", 1.0, 0.0)]


def test_candidates_are_dealt_out_by_reviewer_once(spark):
    reviews = spark.createDataFrame([("a", "p"), ("a", "q"), ("b", "p"), ("c", "r")], "reviewerID string, asin string")
    best = REC.recommend(reviews)
    # A reviewer's own products come with the candidates: no join looks them up by reviewer and product.
    assert "LeftAnti" not in plan(best)
    assert [r.asin for r in best.filter("reviewerID = 'b'").orderBy("rank").collect()] == ["q", "r"]
