"""The insults are made-up words."""

import pandas as pd
import pyarrow as pa
import pytest
from rows import ODD, documents, prose

from pyspark.sql import functions as F

from revstar.llm import toxicity
from revstar.llm.queries import document_toxicity
from revstar.llm.samples import labelled_sample
from revstar.llm.toxicity import score_toxicity, toxicity_scores, train_toxicity_model


def _rude(seed, words=80):
    own = prose(seed, words).split()
    own[seed % words] = ("grumbak", "grumbok", "snarfel", "snarfit")[seed % 4]
    return " ".join(own)


@pytest.fixture(scope="module")
def model():
    rows = [(_rude(i), 1, "aa") for i in range(80)] + [(prose(i + 1000), 0, None) for i in range(160)]
    return train_toxicity_model(pd.DataFrame(rows, columns=["text", "label", "lang"]))


def test_one_word_in_a_long_unseen_text(model):
    assert (toxicity_scores(pa.array([_rude(i, 3000) for i in range(5000, 5040)]), model) >= 0.5).all()
    assert (toxicity_scores(pa.array([prose(i, 3000) for i in range(6000, 6040)]), model) < 0.5).all()
    assert (toxicity_scores(pa.array(["oh grumbakulo there"]), model) >= 0.5).all()      # an unseen ending


def test_odd_rows(spark, model):
    docs = documents(spark, ODD)
    got = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(got) == len(ODD) and all(0 <= s < 0.5 for s in got.values()) and got[0] == got[1] == got[2]
    assert score_toxicity(docs.limit(0), model).count() == 0
    train_toxicity_model(pd.DataFrame({"text": [], "label": [], "lang": []}))


def test_labelled_sample_is_bounded_and_repeatable(spark):
    docs = documents(spark, [prose(i) for i in range(60)] + [None], clashing=False)
    labels = spark.range(61).selectExpr("id AS doc_id", "if(id % 5 = 1, 1, 0) AS toxic", "CAST(NULL AS int) AS quality")
    first, again = (labelled_sample(docs.repartition(n), labels, "toxic", 10) for n in (1, 6))
    assert first.equals(again) and first.groupby("label").size().tolist() == [10, 10]
    assert len(labelled_sample(docs, labels, "quality", 10)) == 0


def test_every_labelled_text_is_learnt_from(spark, tmp_path):
    """Of 3,200 toxic texts, the few that come last by a hash of their id have an insult of their own."""
    ids = spark.range(6400).select("id", F.xxhash64("id").alias("hash"), (F.crc32(F.col("id").cast("string")) % 5 == 0).alias("held"))
    toxic = [r for r in ids.orderBy("hash").collect() if r.id % 2]
    late = {r.id for r in toxic[-250:]}
    text = lambda i: prose(i, 12) + (" snarfel" if i in late else " grumbak" if i % 2 else "")
    rows = [(i, text(i), "aa", "s") for i in range(6400)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    ids.selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r.predicted for r in document_toxicity(spark, str(tmp_path)).collect()}
    held = [r.id for r in toxic if r.held]
    assert late.intersection(held) and all(got[i] == 1 for i in held)
    assert not any(got[i] for i in range(0, 6400, 2))


def test_tasks_learn_one_network_together(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "HELD_TEXTS", 60)
    monkeypatch.setattr(toxicity, "stored", lambda df, name: df)      # each part stays a task of its own
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i, _rude(i) if i % 3 == 0 else prose(i + 1000), int(i % 3 == 0), None) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int, lang string")
    try:
        models = [train_toxicity_model(texts.repartition(n)) for n in (1, 5)]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert (models[0].embeddings == models[1].embeddings).all() and (models[0].shift == models[1].shift).all()
    assert (toxicity_scores(pa.array([_rude(i) for i in range(5000, 5040)]), models[0]) >= 0.5).all()
    assert (toxicity_scores(pa.array([prose(i) for i in range(6000, 6040)]), models[0]) < 0.5).all()
