import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from rows import ODD, documents

from revstar.llm.language_id import (_features, _posteriors, forward_backward, identify_languages, language_sample,
                                     predict_languages, train_language_model)
from revstar.llm.tokens import LETTERS, words_of

PARTS = {"aa": ("bro", "tek", "und", "ich"), "bb": ("eau", "oi", "ment", "que"), "cc": ("cion", "ado", "rra", "os")}


def _text(lang, seed, words=40):
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choice(PARTS[lang]) for _ in range(r.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model():
    rows = [(_text(lang, i), lang) for lang in PARTS for i in range(40)]
    return train_language_model(pd.DataFrame(rows, columns=["text", "lang"]), sequences=400)


def test_unseen_and_mixed_texts(model):
    texts = [_text(lang, i) for lang in PARTS for i in range(500, 520)]
    names, shares = predict_languages(pa.array(texts), model)
    assert names.to_pylist() == [lang for lang in PARTS for _ in range(20)] and (shares > 0.9).all()
    mixed = f"{_text('aa', 1, 90)} {_text('bb', 2, 30)}"
    names, shares = predict_languages(pa.array([mixed]), model)
    assert names.to_pylist() == ["aa"] and shares[0] == pytest.approx(0.75, abs=0.05)


def test_forward_backward_against_all_labellings():
    random = np.random.default_rng(0)
    scores, moves = random.normal(size=(1, 4, 3)), random.normal(size=(3, 3))
    want, total = np.zeros((4, 3)), 0.0
    for labels in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        for t, k in enumerate(labels):
            want[t, k] += weight
    got, _ = forward_backward(scores, np.ones((1, 4), bool), moves)
    assert np.allclose(got[0], want / total)


def test_long_texts_are_one_chain(model):
    texts = [" ".join(_text(lang, i, 37) for i in range(4) for lang in PARTS), "", _text("bb", 3, 64), _text("cc", 4, 65), "bro"]
    for words in words_of(pa.array(texts), LETTERS):
        fixed, triples, first = _features(words, model.lexicon)
        scores = model.weights[fixed].sum(1) + np.add.reduceat(model.weights[triples], first, axis=0)
        got = _posteriors(model, words)
        for start, end in zip(words.bounds, words.bounds[1:]):
            if end > start:
                whole, _ = forward_backward(scores[None, start:end].astype(float), np.ones((1, end - start), bool), model.transitions)
                assert np.allclose(got[start:end], whole[0], atol=1e-4)


def test_odd_rows(spark, model):
    docs = documents(spark, ODD + ["12 34 !"])
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {0, 1, 2, 3, len(ODD)} and len(got) == len(ODD) + 1
    assert all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(docs.limit(0), model).count() == 0
    nothing = train_language_model(language_sample(docs.limit(0)))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_sample_is_bounded_by_language(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'some text' AS text", "if(id < 5950, 'aa', 'bb') AS lang")
    counts = language_sample(docs, 300).groupby("lang").size()
    assert 200 < counts["aa"] < 400 and counts["bb"] == 50
