"""Components and ranks on shapes that stop naive label passing."""

import random

import pytest

from revstar.operators.graph import component_labels, connected_components, pagerank


def test_long_path_giant_hub_and_small_parts(spark):
    ids = list(range(5000))
    random.Random(1).shuffle(ids)
    path = list(zip(ids, ids[1:]))
    hub = [(10_000 + i, 9_999) for i in range(1, 3000)]
    small = [(20_000, 20_001), (20_001, 20_000), (20_002, 20_002), (None, 5)]
    edges = spark.createDataFrame(path + hub + small, "src long, dst long")
    got = {r.label: r["count"] for r in component_labels(edges).groupBy("label").count().collect()}
    assert got == {0: 5000, 9_999: 3000, 20_000: 2}


def test_nodes_without_edges(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame([("c", "b")], "src string, dst string")
    assert sorted(map(tuple, connected_components(edges, nodes).collect())) == [("a", "a", 1), ("b", "b", 2), ("c", "b", 2)]
    assert component_labels(edges.limit(0)).count() == 0


def test_rank_against_plain_iteration(spark):
    r = random.Random(2)
    edges = sorted({(r.randrange(40), r.randrange(30)) for _ in range(120)})
    edges = [(a, b) for a, b in edges if a != b]
    out = {n: [b for a, b in edges if a == n] for n in range(40)}
    want = dict.fromkeys(range(40), 1 / 40)
    for _ in range(200):
        loose = sum(want[n] for n in out if not out[n])
        new = dict.fromkeys(range(40), 0.15 / 40 + 0.85 * loose / 40)
        for n, listed in out.items():
            for b in listed:
                new[b] += 0.85 * want[n] / len(listed)
        want = new
    got = pagerank(spark.createDataFrame(edges, "src long, dst long"), spark.range(40).withColumnRenamed("id", "node"))
    assert {x.asin: x["rank"] for x in got.collect()} == pytest.approx(want, rel=1e-3)
