"""A slow, obviously-correct model of the jobs in plain Python.

Rows are dicts; every rule is a loop. Tests compare the Spark jobs with
these functions on small export folders.
"""

from __future__ import annotations

import ast
import datetime as dt
import hashlib
import json
import math
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow.parquet as pq

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
          "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)
TRACKED = ["title", "price", "image_url", "brand", "category"]


def load(folder):
    out = {}
    for t in ("review_export", "product_export", "load_batches"):
        rows = pq.read_table(f"{folder}/{t}.parquet").to_pylist()
        for r in rows:
            for k, v in list(r.items()):
                if isinstance(v, dt.datetime) and v.tzinfo is not None:
                    r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out[t] = rows
    return out


def round_half_away(q: Fraction, places: int = 2) -> float:
    scaled = abs(q) * 10 ** places
    n = math.floor(scaled + Fraction(1, 2))
    return (-n if q < 0 else n) / 10 ** places


def distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


# ------------------------------------------------------------------ reviews

def review_reason(r):
    if r["reviewerID"] is None:
        return "null_reviewer"
    if r["asin"] is None:
        return "null_asin"
    h = r["helpful"]
    if h is not None:
        try:
            v = json.loads(h)
            ok = isinstance(v, list) and all(type(x) is int for x in v)
        except ValueError:
            ok = False
        if not ok:
            return "bad_helpful"
    u = r["unixReviewTime"]
    if u is not None and not re.fullmatch(r"[+-]?[0-9]+", u):
        return "bad_unix_time"
    t = r["reviewTime"]
    if t is not None and parse_day(t) is None:
        return "bad_review_date"
    return None


def parse_day(t):
    m = re.fullmatch(r"([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{4})", t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def validation_errors(data):
    return [{"row_index": r["row_index"], "batch_id": r["batch_id"], "reason": review_reason(r)}
            for r in distinct_by(data["review_export"], "row_index") if review_reason(r)]


def stage_reviews(data):
    out = []
    for r in distinct_by(data["review_export"], "row_index"):
        if review_reason(r):
            continue
        o = r["overall"]
        out.append({
            "row_index": r["row_index"], "reviewerID": r["reviewerID"], "asin": r["asin"],
            "reviewerName": r["reviewerName"],
            "helpful": json.loads(r["helpful"]) if r["helpful"] is not None else [],
            "reviewText": r["reviewText"],
            "overall": None if o is None else int(math.copysign(math.floor(abs(o) + 0.5), o)),
            "summary": r["summary"],
            "unixReviewTime": None if r["unixReviewTime"] is None else int(r["unixReviewTime"]),
            "reviewDate": None if r["reviewTime"] is None else parse_day(r["reviewTime"]),
            "batch_id": r["batch_id"]})
    return out


# ------------------------------------------------------------------ products

def missing_tokens(data):
    return [{k: (None if isinstance(v, str) and v in TOKENS else v) for k, v in r.items()}
            for r in data["product_export"]]


def first_category(text):
    if text is None:
        return None
    try:
        v = ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if isinstance(v, list) and v and isinstance(v[0], list) and v[0] and isinstance(v[0][0], str):
        return v[0][0]
    return None


def scrub(text):
    if text is None:
        return None
    return re.sub(r"[^a-zA-Z0-9\s]", "", text.strip())


def jsonish(text):
    return None if text is None else text.replace("'", '"').replace(", ", "; ")


def clean_products(data):
    rows = distinct_by(missing_tokens({"product_export": data["product_export"]}), "metadataid")
    out = []
    for r in rows:
        r = dict(r)
        r["categories"] = first_category(r["categories"])
        r["title"], r["description"] = scrub(r["title"]), scrub(r["description"])
        r["salesrank"], r["related"] = jsonish(r["salesrank"]), jsonish(r["related"])
        out.append(r)
    return out


def stage_products(data):
    out = []
    for r in clean_products(data):
        if r["asin"] is None:
            continue
        r = dict(r)
        for k in ("categories", "title", "description", "brand"):
            if r[k] is None or r[k] == "":
                r[k] = "Not Mapped"
        p = r["price"]
        r["price"] = float(p) if p is not None and re.fullmatch(
            r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", p) else None
        out.append(r)
    return out


def latest_per_batch_asin(staged):
    best = {}
    for r in staged:
        k = (r["batch_id"], r["asin"])
        if k not in best or int(r["metadataid"]) > int(best[k]["metadataid"]):
            best[k] = r
    return best


def loaded_at(data):
    return {b["batch_id"]: b["loaded_at"] for b in data["load_batches"]}


def standardize(data):
    la = loaded_at(data)
    out = []
    for (b, a), r in latest_per_batch_asin(stage_products(data)).items():
        p = r["price"]
        ptxt = "" if p is None else "%.2f" % p
        h = hashlib.md5((r["title"] + ptxt + (r["imurl"] or "") + r["brand"] + r["categories"])
                        .encode()).hexdigest()
        out.append({"batch_id": b, "asin": a, "title": r["title"],
                    "price": 0.0 if p is None else abs(p), "image_url": r["imurl"],
                    "brand": r["brand"], "category": r["categories"],
                    "dw_ingest_timestamp": la[b], "m_hash": h})
    return out


def differs(a, b, null_safe):
    if null_safe:
        return a != b  # None == None; None != value
    return a is not None and b is not None and a != b


def scd2(data, null_safe=False, through=None):
    la = loaded_at(data)
    batches = sorted(b for b in la if through is None or b <= through)
    first = batches[0]
    staged = [r for r in stage_products(data) if through is None or r["batch_id"] <= through]
    latest = latest_per_batch_asin(staged)
    std = {(r["batch_id"], r["asin"]): r for r in standardize(data)}
    current, history = {}, []
    for b in batches:
        now = la[b]
        for (bb, a), r in sorted(latest.items(), key=lambda kv: kv[0][1]):
            if bb != b:
                continue
            if b == first:
                current[a] = {"asin": a, "title": r["title"], "price": r["price"],
                              "image_url": r["imurl"], "brand": r["brand"],
                              "category": r["categories"], "start_date": now,
                              "end_date": OPEN_END, "is_current": True}
                continue
            s = std[(b, a)]
            if a not in current:
                current[a] = {"asin": a, **{k: s[k] for k in TRACKED}, "start_date": now,
                              "end_date": OPEN_END, "is_current": True}
                continue
            cur = current[a]
            changed = False
            for k in TRACKED:
                old = cur[k]
                if null_safe and k == "price" and old is None:
                    old = 0.0
                if differs(old, s[k], null_safe):
                    changed = True
            if changed:
                history.append({**cur, "end_date": now, "is_current": False})
                current[a] = {"asin": a, **{k: s[k] for k in TRACKED}, "start_date": now,
                              "end_date": OPEN_END, "is_current": True}
    return history + list(current.values())


def fact_rows(data, batch=None, through=None):
    la = loaded_at(data)
    groups = defaultdict(list)
    for r in stage_reviews(data):
        if batch is not None and r["batch_id"] != batch:
            continue
        if through is not None and r["batch_id"] > through:
            continue
        if r["reviewDate"] is None or r["unixReviewTime"] is None:
            continue
        groups[(r["batch_id"], r["reviewerID"], r["asin"], r["reviewDate"], r["unixReviewTime"])].append(r["overall"])
    out = []
    for (b, rv, a, d, u), vals in groups.items():
        vals = [v for v in vals if v is not None]
        if not vals:
            continue
        pk = hashlib.md5("~".join([a, rv, d.isoformat(), str(u)]).encode()).hexdigest()
        out.append({"reviewer_rating_pk": pk, "reviewerID": rv, "asin": a,
                    "date_id": d.strftime("%Y%m%d"), "date_value": d, "unixReviewTime": u,
                    "average_rating": round_half_away(Fraction(sum(vals), len(vals))),
                    "review_count": len(vals), "start_date": la[b].date(),
                    "load_timestamp": la[b], "batch_id": b, "_sum": sum(vals)})
    return out


def fact_upsert(data, through=None):
    table = {}
    for r in sorted(fact_rows(data, through=through), key=lambda r: r["batch_id"]):
        k = r["reviewer_rating_pk"]
        if k in table:
            t = table[k]
            t.update(average_rating=r["average_rating"], review_count=r["review_count"],
                     start_date=r["start_date"], batch_id=r["batch_id"])
        else:
            table[k] = dict(r)
    return list(table.values())


def date_dim(data, through=None):
    days = {r["reviewDate"] for r in stage_reviews(data)
            if r["reviewDate"] is not None and (through is None or r["batch_id"] <= through)}
    return [{"date_id": d.strftime("%Y%m%d"), "date_value": d, "year": d.year, "month": d.month,
             "year_month": d.strftime("%Y-%m")} for d in days]


def monthly(data, label, count_rows=False, through=None, weighted=False):
    cur = {v["asin"]: v for v in scd2(data, through=through) if v["is_current"]}
    g = defaultdict(list)
    for f in fact_upsert(data, through=through):
        lab = cur[f["asin"]][label] if f["asin"] in cur else None
        g[(f["date_value"].strftime("%Y-%m"), lab)].append(f)
    out = []
    for (ym, lab), fs in g.items():
        if weighted:
            num = sum(Fraction(round(f["average_rating"] * 100)) * f["review_count"] for f in fs)
            den = sum(f["review_count"] for f in fs) * 100
            out.append({"year_month": ym, label: lab, "weighted_rating": round_half_away(num / den),
                        "total_reviews": sum(f["review_count"] for f in fs)})
            continue
        avg = round_half_away(Fraction(sum(round(f["average_rating"] * 100) for f in fs), len(fs) * 100))
        total = len(fs) if count_rows else sum(f["review_count"] for f in fs)
        out.append({"year_month": ym, label: lab, "avg_review_rating": avg, "total_reviews": total})
    return out


def current_reviews(data):
    staged = [r for r in stage_reviews(data) if r["reviewDate"] is not None
              and r["unixReviewTime"] is not None and r["overall"] is not None]
    last = {}
    for r in staged:
        k = (r["reviewerID"], r["asin"], r["reviewDate"], r["unixReviewTime"])
        last[k] = max(last.get(k, 0), r["batch_id"])
    return [r for r in staged
            if r["batch_id"] == last[(r["reviewerID"], r["asin"], r["reviewDate"], r["unixReviewTime"])]]
