"""Ranked search against scoring every document for every item; all texts are made up."""

import math
import re
from collections import Counter

import pytest
from rows import ODD, documents, prose

from revstar.llm import lexical_search as L

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _split(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _plain(texts, items, k=10):
    docs = [Counter(_split(t)) for t in texts]
    sizes = [sum(d.values()) for d in docs]
    n, total = sum(1 for s in sizes if s), sum(sizes)
    holders = Counter(t for d in docs for t in d)
    out = []
    for item, text in items.items():
        scored = []
        for i, d in enumerate(docs):
            cost = 8 * (25 + 75 * sizes[i] * n // max(total, 1))
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + cost))
                        for t in _split(text) if d[t])
            scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_docs, block", [(60_000, 128), (70, 8)])
def test_equals_scoring_everything(spark, monkeypatch, shard_docs, block):
    monkeypatch.setattr(L, "SHARD_DOCS", shard_docs)
    monkeypatch.setattr(L, "BLOCK", block)
    texts = ODD + [prose(i, 5 + i % 90) for i in range(500)] + [prose(7)] * 30 + ["ÉTÉ été Straße rare-Word", "x" * 70_000 + " rare"]
    items = {i: " ".join(_split(prose(1000 + i, 3 + i))) for i in range(20)}
    items |= {50: "ÉTÉ, RARE word word word", 51: prose(7), 52: "nothing-here", 53: "tie"}
    rows = [(i, t, "y") for i, t in items.items()] + [(60, None, "y"), (61, "", "y"), (51, prose(7), "y")]
    df = documents(spark, texts).repartition(3)
    got = L.search_documents(df, spark.createDataFrame(rows, "item_id long, text string, score string"))
    assert sorted(map(tuple, got.collect())) == _plain(texts, items)


def test_items_in_several_blocks_and_texts_of_one_item(spark):
    texts = [prose(i, 40) for i in range(60)]
    items = {i: prose(i, 6) for i in range(12)}
    rows = [(i, t) for i, t in items.items()] + [(3, "zonset"), (None, "bara")]
    items[3] += " zonset"
    got = L.search_documents(documents(spark, texts), spark.createDataFrame(rows, "item_id long, text string"), 4, 100)
    assert sorted(tuple(r) for r in got.collect() if r.item_id is not None) == _plain(texts, items, 4)


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b", None]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert L.search_documents(docs.limit(0), items).count() == 0
    assert L.search_documents(docs, items.limit(0)).count() == 0


def test_blocks_without_a_chance_stay_packed(monkeypatch):
    import numpy as np
    n = 4000
    common = np.arange(n)
    text, term = np.concatenate([common, [5, 9]]), np.concatenate([np.zeros(n, int), [1, 1]])
    shard = L.Shard(common, np.full(n, 20), text, term, np.ones(n + 2, int), L.Weights(np.array([1, 900]), n, 20 * n))
    unpacked, plain = [], L.Shard.unpack
    monkeypatch.setattr(L.Shard, "unpack", lambda self, blocks: unpacked.append(blocks) or plain(self, blocks))
    found, _ = L.search_shard(shard, np.array([0, 1]), np.array([1, 900]), 2, 0)
    assert found.tolist() == [5, 9] and [np.arange(40)[b].tolist() for b in unpacked[1:]] == [[0]]
