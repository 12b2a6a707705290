import re

import pytest
from rows import COLUMNS, ODD, documents, prose

from revstar.llm.mixing import mix_sources, mixed_documents


def _targets(sizes):
    """Share the total by weight, cap at three times a source, share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-6 and open_:
        share = {s: target[s] + left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        left = 0.0
        for s, t in share.items():
            target[s] = min(t, 3.0 * sizes[s])
            left += t - target[s]
            if t >= 3 * sizes[s]:
                open_.discard(s)
    return target


@pytest.mark.parametrize("shape", [{"a": 40, "b": 3, "é": 2, None: 1, "B": 9}, {"a": 5}, {"a": 1, "b": 90, "c": 1}])
def test_targets_and_exact_budgets(spark, shape):
    rows = [(i, prose(i, 5 + i % 60), "en", s, 0) for i, s in enumerate(s for s, n in shape.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = mix_sources(docs).collect()
    source, sizes, taken, target = {r[0]: r[3] for r in rows}, {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s], taken[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert target == pytest.approx(_targets(sizes))
    assert all(target[s] - 1.001 <= taken[s] <= target[s] + 0.001 for s in sizes)
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(again) == sorted(got)


def test_mix_holds_as_many_words_as_taken(spark):
    docs = documents(spark, ODD[:9] + [prose(i, 30 + i) for i in range(40)])
    taken = {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    got = dict.fromkeys(taken, 0)
    mixed = mixed_documents(docs)
    assert set(mixed.columns) == set(docs.columns)
    for r in mixed.collect():
        got[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert got == taken and not any(taken[i] for i in range(3))


def test_empty_and_wordless(spark):
    assert mix_sources(documents(spark, ["a"]).limit(0)).count() == 0
    assert [r.taken for r in mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]
