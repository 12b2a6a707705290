"""Recommendations against the same estimate computed for every reviewer and product."""

from collections import Counter, defaultdict

import pytest
from conftest import folder

from revstar.operators import recommend as REC
from revstar.plans.warehouse import Warehouse


def _by_hand(pairs, k):
    seen = defaultdict(set)
    for reviewer, asin in pairs:
        seen[reviewer].add(asin)
    n = Counter(asin for asins in seen.values() for asin in asins)
    shared = defaultdict(Counter)
    for asins in seen.values():
        for a in asins:
            shared[a].update(asins - {a})
    part = lambda value, asin: int(value * REC.UNIT / (n[asin] + REC.PRIOR))
    related = {a: dict(sorted(shared[a].items(), key=lambda e: (-e[1], e[0]))[:REC.RELATED]) for a in n}
    out = {}
    for reviewer, asins in seen.items():
        open_part = sum(part(REC.PRIOR, a) for a in asins)
        score = {j: sum(part(related[a].get(j, 0), a) for a in asins) + float(open_part) * n[j] / len(seen)
                 for j in n if j not in asins}
        out[reviewer] = sorted(score, key=lambda j: (-score[j], j))[:k]
    return out


def _got(df):
    out = defaultdict(dict)
    for r in df.collect():
        assert r["rank"] not in out[r.reviewerID]
        out[r.reviewerID][r["rank"]] = r.asin
    assert all(sorted(ranks) == list(range(1, len(ranks) + 1)) for ranks in out.values())
    return {reviewer: [ranks[i] for i in sorted(ranks)] for reviewer, ranks in out.items()}


def test_real_reviews(spark):
    reviews = Warehouse.read(spark, folder("sf0.001"), through=5).current_reviews
    pairs = [(r.reviewerID, r.asin) for r in reviews.select("reviewerID", "asin").collect()]
    assert _got(REC.recommend(reviews)) == _by_hand(pairs, 10)


@pytest.mark.parametrize("k", [2, 10])
def test_tastes_ties_and_reviewers_of_everything(spark, k):
    """Two circles of readers, one who reviewed all products and one whose only product nobody else has."""
    pairs = [(f"{side}{i}", f"{side}-{(i + j) % 6}") for side in "xy" for i in range(40) for j in range(3)]
    pairs += [("all", asin) for asin in sorted({p[1] for p in pairs})] + [("all", "own"), ("new", "own"), ("x0", "x-0")]
    got = _got(REC.recommend(spark.createDataFrame(pairs, "reviewerID string, asin string"), k))
    assert got == {reviewer: asins for reviewer, asins in _by_hand(pairs, k).items() if asins}
    assert "all" not in got and all(asin.startswith("x") for asin in got["x1"][:2])


def test_no_reviews(spark):
    assert REC.recommend(spark.createDataFrame([], "reviewerID string, asin string")).collect() == []
