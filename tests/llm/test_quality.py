import re
from collections import Counter

import pandas as pd
import pyarrow as pa
from rows import ODD, documents, prose

from revstar.llm.quality_classifier import quality_scores, score_quality, train_quality_model
from revstar.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _junk(seed):
    return " | ".join(prose(seed, 60).split()) if seed % 2 else " ".join(w + "%%%" for w in prose(seed, 60).split())


def test_classifier_on_unseen_texts():
    sample = pd.DataFrame([(prose(i), 1) for i in range(150)] + [(_junk(i), 0) for i in range(40)],
                          columns=["text", "label"])
    model = train_quality_model(sample, steps=2000)
    good = quality_scores(pa.array([prose(i) for i in range(500, 600)]), model)
    bad = quality_scores(pa.array([_junk(i) for i in range(500, 600)]), model)
    assert (good >= 0.7).all() and (bad < 0.5).all()


def test_classifier_scores_every_row(spark):
    model = train_quality_model(pd.DataFrame({"text": ["a", "b |"], "label": [1, 0]}), steps=10)
    got = {r.doc_id: r.score for r in score_quality(documents(spark, ODD), model).collect()}
    assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert got[0] == got[1] == got[2] and got[4] == got[5]
    assert score_quality(documents(spark, ODD).limit(0), model).count() == 0


def test_classifier_without_both_labels_is_constant():
    model = train_quality_model(pd.DataFrame({"text": ["a"], "label": [1]}))
    assert set(quality_scores(pa.array(["a", "zzz", None]), model)) == {0.5}
    assert len(quality_scores(pa.array([], pa.string()), train_quality_model(pd.DataFrame({"text": [], "label": []})))) == 0


def _figures(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_rules_against_plain_python(spark):
    passage = prose(9, 7)
    texts = ODD + [prose(i) for i in range(30)] + [_junk(i) for i in range(10)] + [
        f"{prose(50)}\n{passage} {prose(51)}\n{passage} {prose(52)}", "same line here\n" * 9, "a b c d e a b c d e a b"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in apply_quality_rules(docs, docs.limit(0)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == _figures(text)
        assert r.kept == (not r.base_failed) and r.ratio == 0


def test_texts_unlike_the_trusted_ones_go(spark):
    docs = documents(spark, [prose(i) for i in range(500)] + [_junk(i) for i in range(50)] + [None])
    got = {r.doc_id: r.kept for r in apply_quality_rules(docs, docs.filter("doc_id < 400")).collect()}
    assert got == {i: i < 500 for i in range(551)}


def test_rules_on_empty_tables(spark):
    docs = documents(spark, [prose(1), None])
    assert apply_quality_rules(docs.limit(0), docs).count() == 0
    assert [r.kept for r in apply_quality_rules(docs, docs.limit(0)).orderBy("doc_id").collect()] == [True, False]
