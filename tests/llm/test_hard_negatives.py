"""Hard negatives against a search through all pairs; all vectors are made up."""

import math

import numpy as np
from pyspark.sql import functions as F

from revstar.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def _plain(rows, anchors):
    held = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in held:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in held if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(n, i) for n, i, other in scored if other != label and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(fit[:3])]
    return sorted(out)


def _rows(count, seed, size=8):
    r = np.random.default_rng(seed)
    centres = r.normal(size=(6, size))
    vectors = centres[r.integers(0, 6, count)] + r.normal(size=(count, size)) * 0.3
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1)[:, None], 1)      # rounding makes ties
    return [(i, int(r.integers(0, 4)), [float(np.float32(x)) for x in v], "x") for i, v in enumerate(vectors)]


def test_equals_all_pairs_with_odd_rows_and_many_copies(spark, monkeypatch):
    monkeypatch.setattr(H, "BLOCK_ROWS", 150)
    monkeypatch.setattr(H, "STEP", 32)
    rows = _rows(400, 1)
    same = rows[3][2]
    rows += [(1000 + i, i % 4, same, None) for i in range(60)]
    rows += [(2000, None, same, "x"), (2010, 1, None, "x"), (2020, 1, [None] * 8, "x"), (2030, 1, [math.nan] * 8, "x"),
             (2040, 1, [math.inf] * 8, "x"), (2050, 2, [0.0] * 8, "x"), (2060, 2, [], "x"), (2070, 1, same[:3], "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = H.mine_hard_negatives(df, F.col("vec_id") % 10 == 0)
    want = _plain(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert sorted(map(tuple, got.collect())) == want and len(want) > 200


def test_empty_and_alone(spark):
    df = spark.createDataFrame(_rows(1, 2), SCHEMA)
    for few in (df, df.limit(0)):
        assert H.mine_hard_negatives(few, F.lit(True)).count() == 0


def test_walk_stops_early_where_vectors_are_clustered(monkeypatch):
    r = np.random.default_rng(5)
    centres = r.normal(size=(20, 16))
    rows = np.floor(256 * (centres[r.integers(0, 20, 6000)] + 0.05 * r.normal(size=(6000, 16))))
    anchors, labels = rows[:40], np.zeros(6000, int)
    steps = []
    monkeypatch.setattr(H, "STEP", 100)
    plain = H.np.partition
    monkeypatch.setattr(H.np, "partition", lambda *a, **k: steps.append(1) or plain(*a, **k))
    far = np.full((40, 1), 1 << 43)
    anchor, _, row, score = H.walk(anchors, np.arange(40), labels[:40], rows, np.arange(6000), labels, H.Walk(-far, far, 5, True))
    everything = (anchors @ rows.T).astype(int)
    np.fill_diagonal(everything[:, :40], -(1 << 40))
    for a in range(40):
        best = sorted(zip(-everything[a], range(6000)))[:5]
        assert sorted((-s, i) for s, i in zip(score[anchor == a], row[anchor == a])) == sorted((int(s), i) for s, i in best)
    assert len(steps) < 60 * len(H.clusters(anchors)[0]) / 2
