"""The pipeline over a folder of small made-up tables."""

import corpus_pipeline
from rows import ODD, documents, prose


def test_each_stage_takes_effect(spark, tmp_path):
    clean = [prose(i, 60 + i) for i in range(40)]
    leak, copy = f"{prose(70)} {prose(500, 30)}", clean[5] + " more"
    texts = ODD[:9] + clean + [leak, copy, clean[7] + " 4111 1111 1111 1111"]
    documents(spark, texts, clashing=False).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    n, left = len(ODD[:9]), {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        left[name] = {r.doc_id: r.text for r in out.collect()}
        if name != "mix":
            assert out.columns == docs.columns
            docs = out
    good = set(range(n, n + 40))
    assert good <= set(left["language"]) and not {0, 1, 2, 3} & set(left["language"])
    assert good <= set(left["near_copies"]) and n + 41 not in left["near_copies"] and n + 42 not in left["near_copies"]
    assert good <= set(left["benchmark_leaks"]) and n + 40 not in left["benchmark_leaks"]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(left["mix"])
