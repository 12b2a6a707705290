"""Approximate, graph and similarity jobs against exact brute force, and the
checks and reports on the folder of odd rows."""

import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

import brute
from conftest import folder
from helpers import assert_same
from revstar.plans import queries as q


@pytest.fixture(scope="module")
def odd():
    return folder("odd"), brute.load(folder("odd"))


def _cur_products(data):
    return {v["asin"]: v for v in brute.scd2(data) if v["is_current"]}


def _shingles(text):
    w = [x for x in re.split(r"\s+", text.lower()) if x]
    if len(w) < 20:
        return None
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def test_near_duplicates(spark, odd):
    path, data = odd
    sets = {r["row_index"]: s for r in brute.stage_reviews(data)
            if r["reviewText"] is not None and (s := _shingles(r["reviewText"])) is not None}
    index = defaultdict(set)
    for rid, s in sets.items():
        for sh in s:
            index[sh].add(rid)
    exact = {}
    for ids in index.values():
        for a, b in itertools.combinations(sorted(ids), 2):
            if (a, b) not in exact:
                exact[(a, b)] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    got = {(r["row_index_a"], r["row_index_b"]): r["jaccard"]
           for r in q.near_duplicate_reviews(spark, path).collect()}
    high = {k for k, v in exact.items() if v >= 0.9}
    assert len(high & set(got)) >= 0.9 * len(high)
    for k, v in got.items():
        assert v >= 0.7 and abs(v - exact[k]) < 1e-12


def _graph(data):
    best = {}
    for r in brute.missing_tokens(data):
        if r["asin"] is None:
            continue
        key = (r["batch_id"], int(r["metadataid"]))
        if r["asin"] not in best or key > best[r["asin"]][0]:
            best[r["asin"]] = (key, r["related"])
    edges, nodes = set(), set(best)
    import ast
    for a, (_, rel) in best.items():
        try:
            d = ast.literal_eval(rel) if rel is not None else {}
        except (ValueError, SyntaxError):
            d = {}
        for b in (d.get("also_bought") or []) if isinstance(d, dict) else []:
            nodes.add(b)
            if b != a:
                edges.add((a, b))
    return nodes, edges


def test_components(spark, odd):
    path, data = odd
    nodes, edges = _graph(data)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = [{"asin": n, "component_id": min(m), "component_size": len(m)}
            for m in members.values() for n in m]
    assert_same(q.related_product_components(spark, path), want)


def test_pagerank(spark, odd):
    path, data = odd
    nodes, edges = _graph(data)
    ids = sorted(nodes)
    pos = {n: i for i, n in enumerate(ids)}
    n = len(ids)
    out = Counter(a for a, _ in edges)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n + 0.85 * sum(r[pos[v]] for v in ids if out[v] == 0) / n)
        for a, b in edges:
            nxt[pos[b]] += 0.85 * r[pos[a]] / out[a]
        if np.abs(nxt - r).sum() < 1e-14:
            r = nxt
            break
        r = nxt
    got = {row["asin"]: row["rank"] for row in q.related_product_rank(spark, path).collect()}
    assert set(got) == set(ids)
    for v in ids:
        assert abs(got[v] - r[pos[v]]) <= 1e-3 * r[pos[v]]


def test_checks_on_odd_rows(spark, odd):
    path, data = odd
    raw = data["review_export"]
    staged = brute.stage_reviews(data)
    row = q.null_key_count(spark, path).first()
    assert row["null_count_external"] == sum(1 for r in raw if r["reviewerID"] is None or r["asin"] is None)
    assert row["null_count_staged"] == 0
    assert_same(q.rating_range_violations(spark, path),
                [r for r in staged if r["overall"] is not None and not 1 <= r["overall"] <= 5],
                ["row_index", "reviewerID", "asin", "overall"])
    lines = brute.distinct_by(raw, "row_index")
    want = [{"row_index": r["row_index"], "column_name": c, "batch_id": r["batch_id"]}
            for r in lines for c in ["reviewerID", "asin", "unixReviewTime", "reviewTime", "overall"]
            if r[c] is None]
    assert_same(q.not_null_violations(spark, path), want)
    report = {r["check_name"]: r for r in q.data_quality_report(spark, path).collect()}
    assert len(report) == 10
    assert report["review_quarantine"]["failing_count"] == len(brute.validation_errors(data))
    assert report["review_row_count"]["failing_count"] == len(raw) - len(staged)
    assert not report["review_quarantine"]["passed"]


def test_monthly_derivations(spark, odd):
    path, data = odd
    rows = brute.monthly(data, "category")
    share = q.category_review_share_by_month(spark, path).collect()
    by_month = defaultdict(float)
    for r in share:
        by_month[r["year_month"]] += r["review_share"]
    assert all(abs(v - 1) < 1e-9 for v in by_month.values())
    known = {(r["year_month"], r["category"]): r["avg_review_rating"] for r in rows if r["category"]}

    def prev(ym):
        y, m = map(int, ym.split("-"))
        return f"{y - 1}-12" if m == 1 else f"{y}-{m - 1:02d}"
    want = []
    for (ym, c), v in known.items():
        p = known.get((prev(ym), c))
        want.append({"year_month": ym, "category": c, "avg_review_rating": v,
                     "prev_avg_review_rating": p,
                     "rating_change": None if p is None else round(v * 100 - p * 100) / 100})
    assert_same(q.monthly_rating_change_by_category(spark, path), want)


def test_top_brand_trends(spark, odd):
    path, data = odd
    rows = [r for r in brute.monthly(data, "brand") if r["brand"] is not None
            and not re.search("not mapped|unknown|generic", r["brand"].lower())]
    months = Counter(r["brand"] for r in rows)
    top = sorted(months, key=lambda b: (-months[b], b))[:2]
    import datetime as dt
    want = [{"brand": r["brand"], "brand_rank": top.index(r["brand"]) + 1,
             "month_start": dt.date(int(r["year_month"][:4]), int(r["year_month"][5:]), 1),
             "avg_review_rating": r["avg_review_rating"], "total_reviews": r["total_reviews"]}
            for r in rows if r["brand"] in top]
    assert_same(q.top_brand_trends(spark, path), want)


def test_exact_rounding_tie():
    assert brute.round_half_away(Fraction(37, 8)) == 4.63
    assert brute.round_half_away(Fraction(-37, 8)) == -4.63


def test_changed_and_new_products(spark, odd):
    path, data = odd
    std = brute.standardize(data)
    batches = sorted(b["batch_id"] for b in data["load_batches"])
    want_changed, want_new, seen = [], [], set()
    for b in batches:
        rows = [r for r in std if r["batch_id"] == b]
        if b > batches[0]:
            cur = {v["asin"]: v for v in brute.scd2(data, through=b - 1) if v["is_current"]}
            for r in rows:
                if r["asin"] not in seen:
                    want_new.append({"batch_id": b, "asin": r["asin"]})
                if r["asin"] in cur:
                    diff = [k for k in brute.TRACKED if brute.differs(cur[r["asin"]][k], r[k], False)]
                    if diff:
                        want_changed.append({"batch_id": b, "asin": r["asin"], "changed_columns": diff})
        seen |= {r["asin"] for r in rows}
    assert_same(q.changed_products_in_batch(spark, path), want_changed)
    assert_same(q.new_products_in_batch(spark, path), want_new)


def test_batch_load_summary(spark, odd):
    path, data = odd
    la = brute.loaded_at(data)
    staged = brute.stage_reviews(data)
    quarantine = brute.validation_errors(data)
    facts = brute.fact_rows(data)
    first_fact = {}
    for f in sorted(facts, key=lambda f: f["batch_id"]):
        first_fact.setdefault(f["reviewer_rating_pk"], f["batch_id"])
    latest = brute.latest_per_batch_asin(brute.stage_products(data))
    first_seen = {}
    for (b, a) in sorted(latest):
        first_seen.setdefault(a, b)
    dim = brute.scd2(data)
    at_batch = {v: k for k, v in la.items()}
    want = []
    for b in sorted(la):
        want.append({
            "batch_id": b, "loaded_at": la[b],
            "review_lines": sum(1 for r in data["review_export"] if r["batch_id"] == b),
            "staged_reviews": sum(1 for r in staged if r["batch_id"] == b),
            "quarantined_reviews": sum(1 for r in quarantine if r["batch_id"] == b),
            "fact_keys_inserted": sum(1 for f in facts if f["batch_id"] == b
                                      and first_fact[f["reviewer_rating_pk"]] == b),
            "fact_keys_updated": sum(1 for f in facts if f["batch_id"] == b
                                     and first_fact[f["reviewer_rating_pk"]] < b),
            "product_records": sum(1 for r in data["product_export"] if r["batch_id"] == b),
            "products_new": sum(1 for a, fb in first_seen.items() if fb == b),
            "products_changed": len({v["asin"] for v in dim
                                     if not v["is_current"] and at_batch.get(v["end_date"]) == b}),
        })
    assert_same(q.batch_load_summary(spark, path), want)
