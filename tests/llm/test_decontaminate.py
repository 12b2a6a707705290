import random

import numpy as np
import pyarrow as pa
from rows import ODD, documents, prose

from revstar.llm.decontaminate import benchmark_matches, find_passages, index_passages


def _distance(item, text):
    """Fewest edits that turn the item into some part of the text."""
    above = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        row = [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        above = row
    return min(above)


def test_finds_what_full_alignment_finds():
    r, items = random.Random(4), [prose(i, 20) for i in range(6)]
    texts = []
    for k in range(60):
        letters = list(items[k % 6].replace(" ", ""))
        for _ in range(k % 9):
            at = r.randrange(len(letters))
            letters[at:at + r.randrange(2)] = r.choice(["", "q", "zz"])
        texts.append(prose(100 + k, 5) + " " + "".join(letters) + prose(200 + k, 5))
    index = index_passages(list(range(6)), items)
    got = {(t, i): e for t, i, e in find_passages(pa.array(texts), index)}
    squeezed = lambda x: x.replace(" ", "")
    want = {(t, i): d for t, text in enumerate(texts) for i, item in enumerate(items)
            if (d := _distance(squeezed(item), squeezed(text))) <= index.edits[i]}
    assert got == want and 20 < len(want) < 60


def test_odd_rows_case_blocks_and_short_items(spark):
    item = prose(1, 30)
    texts = ODD + [f"{prose(5)} {item.upper()} {prose(6)}", prose(7), item, item[:60]]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "word"), (4, prose(2, 30)), (5, item)],
                                  "item_id long, text string").selectExpr("*", "0 AS doc_id")
    docs, n = documents(spark, texts), len(ODD)
    want = [(n, 1, 0), (n, 5, 0), (n + 2, 1, 0), (n + 2, 5, 0)]
    assert sorted(map(tuple, benchmark_matches(docs, bench).collect())) == want
    assert sorted(map(tuple, benchmark_matches(docs, bench, block_chars=100).collect())) == want
    assert benchmark_matches(docs, bench.limit(0)).count() == 0
    assert benchmark_matches(docs.limit(0), bench).count() == 0


def test_parts_of_long_items_and_short_items(spark):
    long = prose(3, 200)
    bench = spark.createDataFrame([(1, long), (2, "日本の首都はどこですか"), (3, "Is it on top?")], "item_id long, text string")
    texts = [f"{prose(5)} {long[:len(long) * 3 // 4]} {prose(6)}", long[:90], "問題：日本の首都はどこですか。東京",
             "So is it  on top? Yes", "this it on top?"]
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(documents(spark, texts), bench).collect()}
    assert got == {(0, 1), (2, 2), (3, 3)}


def test_items_that_share_a_sentence():
    """The sentence alone makes no candidates; edited items are still found."""
    start = prose(9, 14)
    items = [f"{start} {prose(1000 + i, 25)}" for i in range(3000)]
    index = index_passages(list(range(3000)), items)
    assert np.diff(index.first).max() <= 50 and index.least.min() >= 8
    damaged = [items[i].replace("lo", "l", 2) for i in range(5)]
    texts = [f"{prose(i, 9)} {start} {prose(i, 20)}" for i in range(50)] + damaged + items[5:9]
    assert {(t, i) for t, i, _ in find_passages(pa.array(texts), index)} == {(50 + i, i) for i in range(9)}
