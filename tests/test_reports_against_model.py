"""Reports, checks and dimension views on the folder of odd rows against plain Python."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import brute
import pytest
from conftest import folder
from helpers import assert_same, rows_of

from revstar.operators import star
from revstar.plans import queries as q


@pytest.fixture(scope="module")
def data():
    return brute.load(folder("odd"))


@pytest.fixture(scope="module")
def run(spark):
    return lambda job, **kw: job(spark, folder("odd"), **kw)


@pytest.fixture(scope="module")
def dim(data):
    return brute.scd2(data)


@pytest.fixture(scope="module")
def category(dim):
    return defaultdict(lambda: None, {v["asin"]: v["category"] for v in dim if v["is_current"]})


def grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def month(day):
    return day.strftime("%Y-%m")


def mean(values):
    return brute.round_half_away(Fraction(sum(values), len(values)))


def hundredths(value):
    return round(value * 100)


def test_product_validation_errors(run, data):
    records = brute.distinct_by(brute.missing_tokens(data), "metadataid")
    want = [(r["metadataid"], r["batch_id"], None, "null_asin") for r in records if r["asin"] is None]
    for (batch, asin), rows in grouped((r for r in records if r["asin"] is not None),
                                       lambda r: (r["batch_id"], r["asin"])).items():
        best = max(rows, key=lambda r: int(r["metadataid"]))
        want += [(r["metadataid"], batch, asin, "duplicate_asin") for r in rows if r is not best]
    assert Counter(rows_of(run(q.product_validation_errors))) == Counter(want)


def test_profile_and_lookup(run, data):
    lines = data["review_export"]
    got = {r["column_name"]: (r["row_count"], r["non_null_count"]) for r in run(q.profile_review_columns).collect()}
    assert got == {c: (len(lines), sum(r[c] is not None for r in lines)) for c in lines[0]}
    asin = next(r["asin"] for r in data["product_export"] if r["asin"])
    assert run(q.lookup_product_records, asin=asin).count() == sum(r["asin"] == asin for r in data["product_export"])


def test_dimension_views(run, data, dim):
    columns = q.DIM_COLUMNS
    assert_same(run(q.product_dimension_initial_load), brute.scd2(data, through=1), columns)
    assert_same(run(q.product_latest_version), [v for v in dim if v["is_current"]], columns)
    at = dt.datetime(2016, 3, 15)
    assert_same(run(q.product_dimension_as_of, instant=at), [v for v in dim if v["start_date"] <= at < v["end_date"]], columns)
    history, prices = [], []
    for asin, versions in grouped(dim, lambda v: v["asin"]).items():
        versions.sort(key=lambda v: v["start_date"])
        history.append({"asin": asin, "version_count": len(versions), "first_start_date": versions[0]["start_date"],
                        "current_start_date": versions[-1]["start_date"],
                        "distinct_prices": len({v["price"] for v in versions} - {None}),
                        "distinct_categories": len({v["category"] for v in versions})})
        prices += [{"asin": asin, "changed_at": b["start_date"], "old_price": a["price"], "new_price": b["price"]}
                   for a, b in zip(versions, versions[1:]) if a["price"] != b["price"]]
    assert_same(run(q.product_version_history), history)
    assert_same(run(q.price_change_log), prices)


def test_brand_variants(run, dim):
    spelled = grouped((v["brand"] for v in dim if v["is_current"]), lambda b: b.strip().lower())
    assert_same(run(q.brand_variant_groups), [{"brand_key": k, "spellings": sorted(set(v)), "products": len(v)}
                                              for k, v in spelled.items() if len(set(v)) > 1])


def test_corrections_and_drift(run, data):
    keys, drift = [], defaultdict(list)
    for pk, rows in grouped(brute.fact_rows(data), lambda r: r["reviewer_rating_pk"]).items():
        if len(rows) > 1:
            first, last = (f(rows, key=lambda r: r["batch_id"]) for f in (min, max))
            a, b = first["average_rating"], last["average_rating"]
            keys.append({"reviewer_rating_pk": pk, "first_batch": first["batch_id"], "last_batch": last["batch_id"],
                         "batch_count": len(rows), "first_average_rating": a, "last_average_rating": b, "rating_changed": a != b})
            drift[first["reviewerID"]].append((hundredths(a), hundredths(b)))
    assert keys
    assert_same(run(q.review_corrections), keys)
    exact = lambda values: brute.round_half_away(Fraction(sum(values), 100 * len(values)))
    assert_same(run(q.reviewer_rating_drift), [
        {"reviewerID": who, "corrected_reviews": len(p), "changed_reviews": sum(a != b for a, b in p),
         "mean_rating_before": exact([a for a, _ in p]), "mean_rating_after": exact([b for _, b in p]),
         "rating_drift": exact([b - a for a, b in p])} for who, p in drift.items()])


def test_rejected_fact_rows(run, data):
    staged = brute.stage_reviews(data)
    key = lambda r: (r["batch_id"], r["reviewerID"], r["asin"], r["reviewDate"], r["unixReviewTime"])
    rated = {key(r) for r in staged if r["overall"] is not None}
    reason = lambda r: ("null_date" if r["reviewDate"] is None else "null_epoch" if r["unixReviewTime"] is None
                        else "null_ratings" if key(r) not in rated else None)
    assert_same(run(q.rejected_fact_rows), [r | {"reason": reason(r)} for r in staged if reason(r)])


def test_touched_days(spark, run, data, tmp_path):
    from revstar.sources.store import TableStore
    held, want = {}, []
    for batch, rows in sorted(grouped(brute.fact_rows(data), lambda r: r["batch_id"]).items()):
        for day, own in grouped(rows, lambda r: r["date_value"]).items():
            new = sum(r["reviewer_rating_pk"] not in held for r in own)
            held.update({r["reviewer_rating_pk"]: day for r in own})
            want.append({"batch_id": batch, "date_value": day, "inserted_rows": new, "updated_rows": len(own) - new,
                         "row_count": sum(d == day for d in held.values())})
    assert_same(run(q.fact_merge_touched_days, root=str(tmp_path)), want)
    assert_same(TableStore(spark, str(tmp_path)).read("fact", columns=star.FACT_COLUMNS), brute.fact_upsert(data), star.FACT_COLUMNS)


def test_late_reviews(run, data):
    loaded, late = brute.loaded_at(data), defaultdict(lambda: [0, 0])
    staged = brute.stage_reviews(data)
    key = lambda r: (r["reviewerID"], r["asin"], r["reviewDate"], r["unixReviewTime"])
    first = {}
    for r in staged:
        first[key(r)] = min(r["batch_id"], first.get(key(r), 99))
    for r in staged:
        before = loaded.get(r["batch_id"] - 1)
        if before and r["reviewDate"] and r["reviewDate"] < before.date():
            late[r["batch_id"], month(r["reviewDate"])][0] += 1
            late[r["batch_id"], month(r["reviewDate"])][1] += r["unixReviewTime"] is not None and first[key(r)] < r["batch_id"]
    assert Counter(rows_of(run(q.late_reviews_by_month))) == Counter((*k, *v) for k, v in late.items())


def test_report_views(run, data):
    reports = {name: brute.monthly(data, name) for name in ("category", "brand")}
    for name, job in (("category", q.monthly_rating_by_category), ("brand", q.monthly_rating_by_brand)):
        order = sorted(reports[name], key=lambda r: (r[name] is not None, (r[name] or "").encode()))
        order = sorted(order, key=lambda r: (r["year_month"], r["avg_review_rating"]), reverse=False)
        order.sort(key=lambda r: r["avg_review_rating"], reverse=True)
        order.sort(key=lambda r: r["year_month"], reverse=True)
        assert rows_of(run(job)) == [tuple(r.values()) for r in order]
    real = [r for r in reports["brand"] if r["brand"] and not any(
        x in r["brand"].lower() for x in ("not mapped", "unknown", "generic"))]
    ranked = []
    for ym, rows in grouped(real, lambda r: r["year_month"]).items():
        for r in rows:
            rank = 1 + sum(o["total_reviews"] > r["total_reviews"] for o in rows)
            if rank <= 3:
                ranked.append((ym, r["brand"], rank, r["total_reviews"]))
    assert Counter(rows_of(run(q.brand_rank_by_month))) == Counter(ranked)
    counts = Counter(r["brand"] for r in reports["brand"] if r["brand"] is not None)
    assert rows_of(run(q.brand_value_counts)) == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    counts = Counter(r["category"] for r in reports["category"] if r["category"] is not None)
    top = sorted(counts, key=lambda c: (-counts[c], c.encode()))[:2]
    assert {(r["category"], r["category_rank"]) for r in run(q.top_category_trends).collect()} == {(c, i + 1) for i, c in enumerate(top)}
    index = lambda ym: int(ym[:4]) * 12 + int(ym[5:])
    rolled = []
    for r in (x for x in reports["category"] if x["category"] is not None):
        near = [o for o in reports["category"] if o["category"] == r["category"]
                and 0 <= index(r["year_month"]) - index(o["year_month"]) < 3]
        rating = brute.round_half_away(Fraction(sum(hundredths(o["avg_review_rating"]) for o in near), 100 * len(near)))
        rolled.append((r["year_month"], r["category"], rating, sum(o["total_reviews"] for o in near), len(near)))
    assert Counter(rows_of(run(q.rolling_three_month_rating_by_category))) == Counter(rolled)


def test_reports_are_published(spark, run):
    for job, view in ((q.monthly_rating_by_category, q.CATEGORY_VIEW), (q.monthly_rating_by_brand, q.BRAND_VIEW)):
        assert Counter(rows_of(run(job))) == Counter(rows_of(spark.table(view)))


def test_report_changes(run, data):
    want, old = [], None
    for batch in sorted(brute.loaded_at(data)):
        new = {(r["year_month"], r["category"]): (r["avg_review_rating"], r["total_reviews"])
               for r in brute.monthly(data, "category", through=batch)}
        for key in (set(old) | set(new) if old is not None else ()):
            a, b = old.get(key, (None, None)), new.get(key, (None, None))
            if a != b:
                want.append((batch, *key, a[0], b[0], a[1], b[1]))
        old = new
    assert Counter(rows_of(run(q.report_changes_by_batch))) == Counter(want)


def test_current_review_reports(run, data, dim, category):
    current = brute.current_reviews(data)
    stars = Counter((category[r["asin"]], r["overall"]) for r in current)
    assert Counter(rows_of(run(q.rating_distribution_by_category))) == Counter((*k, n) for k, n in stars.items())
    helpful = []
    for label, rows in grouped(current, lambda r: category[r["asin"]]).items():
        votes = [r["helpful"] for r in rows if len(r["helpful"]) == 2]
        yes, total = sum(v[0] for v in votes), sum(v[1] for v in votes)
        helpful.append((label, len(rows), sum(v[1] > 0 for v in votes), yes, total, yes / total if total else None))
    assert Counter(rows_of(run(q.helpful_vote_ratio_by_category))) == Counter(helpful)
    spans = lambda rows: (min(r["reviewDate"] for r in rows), max(r["reviewDate"] for r in rows))
    assert Counter(rows_of(run(q.reviewer_activity))) == Counter(
        (who, len(rows), len({r["asin"] for r in rows}), *spans(rows), mean([r["overall"] for r in rows]))
        for who, rows in grouped(current, lambda r: r["reviewerID"]).items())
    now = {v["asin"]: (v["title"], v["brand"], v["category"]) for v in dim if v["is_current"]}
    assert Counter(rows_of(run(q.product_rating_summary))) == Counter(
        (asin, len(rows), mean([r["overall"] for r in rows]), *spans(rows), *now.get(asin, (None,) * 3))
        for asin, rows in grouped(current, lambda r: r["asin"]).items())


def test_complaint_words(run, data, category):
    want = []
    for label, rows in grouped((r for r in brute.current_reviews(data) if r["overall"] in (1, 2, 4, 5)),
                               lambda r: category[r["asin"]]).items():
        sides = [[set((brute.scrub(r["reviewText"]) or "").lower().split()) for r in rows if (r["overall"] <= 2) == poor]
                 for poor in (True, False)]
        gaps = []
        for word in set().union(*sides[0]):
            p, g = (Fraction(sum(word in s for s in side), max(len(side), 1)) for side in sides)
            gap = brute.round_half_away(p - g, 6)
            if gap > 0:
                gaps.append((label, word, float(p), float(g), gap))
        want += sorted(gaps, key=lambda x: (-x[4], x[1].encode()))[:20]
    assert Counter(rows_of(run(q.complaint_words_by_category))) == Counter(want)


def test_checks(run, data, dim):
    staged, products = brute.stage_reviews(data), brute.stage_products(data)
    raw = {"review_export": len(data["review_export"]), "product_export": len(data["product_export"])}
    assert {r[0]: tuple(r[1:]) for r in rows_of(run(q.row_count_difference))} == {
        t: (raw[t], n, raw[t] - n) for t, n in (("review_export", len(staged)), ("product_export", len(products)))}
    ids = {"reviewerID": (data["review_export"], staged), "metadataid": (data["product_export"], products)}
    counts = {c: tuple(len({r[c] for r in rows} - {None}) for rows in sides) for c, sides in ids.items()}
    assert {r[0]: tuple(r[1:]) for r in rows_of(run(q.distinct_count_check))} == {c: n for c, n in counts.items() if n[0] != n[1]}
    known = {v["asin"] for v in dim}
    orphans = [r for r in brute.fact_upsert(data) if r["asin"] not in known]
    assert Counter(rows_of(run(q.orphan_fact_products))) == Counter((r["reviewer_rating_pk"], r["asin"]) for r in orphans)
    assert Counter(rows_of(run(q.orphan_reviews_by_month))) == Counter(
        (ym, len(rows), sum(r["review_count"] for r in rows), sum(r["asin"].upper() in known for r in rows))
        for ym, rows in grouped(orphans, lambda r: month(r["date_value"])).items())
    twice = Counter((r["batch_id"], r["asin"]) for r in products)
    assert Counter(rows_of(run(q.duplicate_product_ids))) == Counter((*k, n) for k, n in twice.items() if n > 1)
    assert Counter(rows_of(run(q.partitioned_review_fact_write))) == Counter(
        Counter(r["date_value"] for r in brute.fact_upsert(data)).items())
