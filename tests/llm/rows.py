"""Small tables of documents that the tests share; all texts are made up."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "mar", "ne", "pol", "ri", "sta") for b in
         ("lo", "min", "ra", "set", "tu", "vek", "zon")]


def prose(seed, words=80):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(words))


def documents(spark, texts, clashing=True):
    """Documents numbered from 0; extra columns carry names that operators use themselves."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, COLUMNS)
    if clashing:
        for name in ("size", "taken", "label", "score", "key", "bucket", "hub", "group_id", "copy", "range", "words"):
            df = df.selectExpr("*", f"'x' AS {name}")
    return df


#: NULL, empty, blank, symbols only, one word, repeated rows, line breaks and a very long text.
ODD = [None, "", " \t\n", "!!! ???", "word", "word", "tie tie tie tie tie", "a\n\na\r\nb\x0bc", "\U0001F600 été 123",
       "x" * 3_000_000, "long words " * 60_000]
