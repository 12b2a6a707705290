import itertools
import random

import numpy as np
import pyarrow as pa
from rows import ODD, documents, prose

from revstar.llm.near_duplicates import _HASH, _TEXT, near_duplicate_groups, prob_minhash
from revstar.llm.tokens import words_of


def _changed(text, places, seed):
    words, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(words)), places):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def _similarity(a, b):
    a, b = ([tuple(t.lower().split()[i:i + 5]) for i in range(len(t.split()) - 4)] for t in (a, b))
    both = sum(min(a.count(x), b.count(x)) for x in set(a) & set(b))
    return both / (len(a) + len(b) - both)


def _brute_force(texts, least=0.8):
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if _similarity(texts[i], texts[j]) >= least:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_groups_equal_all_pairs(spark):
    texts = [prose(i, 150) for i in range(12)]
    base = prose(99, 300)
    texts += [_changed(base, k % 12, k) for k in range(40)]      # a large group, some members far from the first
    texts += [texts[3], texts[3].upper(), "  " + texts[3].replace(" ", "\n")]
    want = _brute_force(texts)
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == want


def test_odd_rows_and_extra_columns(spark):
    texts = ODD + ["one two", "ONE  two", None, ""]
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(documents(spark, texts)).collect()}
    n = len(ODD)
    same = {5: 4, n + 1: n}
    assert got == {i: same.get(i, i) for i in range(len(texts))}


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_registers_agree_as_often_as_sets_are_similar():
    words = [f"w{i}" for i in range(500)]
    for size in (300, 40, 7):
        for shift in (0, size // 10, size // 3):
            rows = next(words_of(pa.array([" ".join(words[:size]), " ".join(words[shift:size + shift])] * 2)))
            keys = np.concatenate([np.sort((rows.hashes[a:b] & _HASH) | (np.uint64(i) << _TEXT))
                                            for i, (a, b) in enumerate(zip(rows.bounds[:-1], rows.bounds[1:], strict=True))])
            found = prob_minhash(keys, np.ones(len(keys)), 4, registers=4096)
            assert (found[0] == found[2]).all()
            similarity = (size - shift) / (size + shift)
            assert abs((found[0] == found[1]).mean() - similarity) < 0.04
