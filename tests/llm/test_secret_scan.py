"""All credentials here are made up: digests of numbers."""

import hashlib

from pyspark.sql import functions as F
from rows import ODD, documents, prose

from revstar.llm.secret_scan import find_candidates, scan_secrets


def _hex(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def _findings(spark):
    rows = []
    for i in range(80):
        rows += [(_hex(i), f'{prose(i, 4)} token = "', '"', "src", 1), (_hex(i + 500), f"{prose(i, 4)} commit ", " ", "src", 0),
                 ("balo" * 5 + "min" * (i % 4), prose(i, 5) + " ", " ", "src", 0), (_hex(i), 'token = "', '"', "tests/a", 0)]
    return spark.createDataFrame(rows, "candidate string, before string, after string, path string, label int")


def test_credentials_and_false_alarms(spark):
    texts = [f'{prose(i, 30)} token = "{_hex(i + 9000)}" {prose(i, 3)}, commit {_hex(i + 9500)} {"deset" * 5}.' for i in range(20)]
    docs = documents(spark, ODD + texts)
    got = scan_secrets(docs, _findings(spark), F.col("source")).filter(F.col("doc_id") >= len(ODD)).collect()
    assert {(r.doc_id, r.nth): r.is_secret for r in got} == {
        (len(ODD) + i, n): n == 1 for i in range(20) for n in (1, 2, 3)}


def test_candidates_of_odd_rows(spark):
    docs = documents(spark, ["abcdefghij0123456789", "éabcdefghij0123456789", None, "", "short"])
    got = find_candidates(docs, F.lit(None).cast("string")).collect()
    assert [(r.doc_id, r.nth, r.candidate, r.before, r.after) for r in got] == [(0, 1, "abcdefghij0123456789", "", "")]
    assert scan_secrets(docs.limit(0), _findings(spark), F.lit("")).count() == 0
    assert scan_secrets(docs.limit(0), _findings(spark).limit(0), F.lit("")).count() == 0
    assert [tuple(r) for r in scan_secrets(docs, _findings(spark).limit(0), F.lit("")).collect()] == [
        (0, 1, "abcdefghij0123456789", 1.0, True)]


def test_assigned_values_and_url_parts_are_candidates(spark):
    key = _hex(1)
    texts = [f"API_KEY={key}", f"https://a.io/x?token={key}&b=1", f"see https://a.io/hooks/{key}/run", f"AWS_SECRET_ACCESS_KEY={key}"]
    got = find_candidates(documents(spark, texts), F.lit("")).orderBy("doc_id", "nth").collect()
    assert [(r.doc_id, r.candidate, r.before) for r in got] == [
        (0, key, "API_KEY="), (1, key, "https://a.io/x?token="), (2, key, "see https://a.io/hooks/"),
        (3, "AWS_SECRET_ACCESS_KEY", ""), (3, key, "AWS_SECRET_ACCESS_KEY=")]
    secret = scan_secrets(documents(spark, texts), _findings(spark), F.lit("src")).filter("is_secret").collect()
    assert {(r.doc_id, r.candidate) for r in secret} >= {(0, key), (1, key), (3, key)}
