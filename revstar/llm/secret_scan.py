"""Credentials in text, with a random forest that removes false alarms.

Long unbroken strings are candidates. A forest trained on labelled findings
tells credentials from checksums, identifiers, placeholders and long words by
the string itself, the words around it and the path it was found under. Features
are native column expressions and the forest is Spark's own.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unbroken strings of at least 16 letters, digits and the signs of encoded keys. After a slash, as in
#: URLs, a string ends at the next slash; elsewhere slashes may belong to the key.
CANDIDATE = (r"(?:(?<![\p{L}\p{N}+/_.-])[A-Za-z0-9][A-Za-z0-9+/_.-]{15,}+|(?<=/)[A-Za-z0-9][A-Za-z0-9+_.-]{15,}+)"
             r"={0,2}(?![\p{L}\p{N}])")
NEAR = 48
_CREDENTIAL_WORDS = r"(?i)token|secret|passw|api.?key|access.?key|auth|bearer|credential|private"
_HARMLESS_WORDS = r"(?i)sha\d*|hash|commit|checksum|digest|uuid|revision|etag|build|example|sample|placeholder"
_TEST_PATHS = r"(?i)test|example|sample|fixture|mock|docs?\b|readme"


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """One row per candidate: doc_id, nth, candidate, before, after, path.

    ``nth`` numbers a document's candidates from 1. NULL texts have none. A long
    variable name is a candidate too, and part of what stands before its value.
    """
    text = F.col("text")
    gaps, found = F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    return (docs.filter(text.rlike(CANDIDATE)).select("doc_id", path.alias("path"), gaps.alias("gaps"), found.alias("found"))
            .select("doc_id", "path", "gaps", "found", F.posexplode("found").alias("at", "candidate"))
            .select("doc_id", (F.col("at") + 1).alias("nth"), "candidate",
                    F.right(F.concat(F.coalesce(F.get("found", F.col("at") - 1), F.lit("")),
                                     F.get("gaps", F.col("at"))), F.lit(NEAR)).alias("before"),
                    F.left(F.get("gaps", F.col("at") + 1), F.lit(NEAR)).alias("after"), "path"))


def dictionary(docs: DataFrame, words: int = 400) -> str:
    """Pattern of the corpus's most frequent words of three letters or more.

    All documents are counted; the list itself has a fixed length.
    """
    every = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})[a-z]{3,12}(?!\p{L})"), F.lit(0)))
                        .alias("word"))
    top = (every.groupBy("word").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(words).collect())
    return "|".join(sorted((r["word"] for r in top), key=lambda w: (-len(w), w))) or "(?!)"


def features(findings: DataFrame, words: str) -> DataFrame:
    """``findings`` with the numbers that the forest sees.

    NULL in any text column counts as empty.
    """
    own, before, after = (F.coalesce(c, F.lit("")) for c in ("candidate", "before", "after"))
    size = F.greatest(F.length(own), F.lit(1)).cast("double")
    share = lambda pattern: F.regexp_count(own, F.lit(pattern)) / size
    flag = lambda test: test.cast("double")
    return findings.withColumns({
        "length": size,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "signs": share("[^A-Za-z0-9]"),
        # How often the kind of character changes, and how often vowels and consonants alternate.
        "changes": share("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"),
        "spoken": share("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "distinct": F.size(F.array_distinct(F.regexp_extract_all(own, F.lit("."), F.lit(0)))) / size,
        "known_words": 1 - F.length(F.regexp_replace(F.lower(own), words, "")) / size,
        "assigned": flag(before.rlike(r"""[=:]>?\s*["'`]?$""")), "quoted": flag(after.rlike("""^["'`]""")),
        "credential_words": flag(before.rlike(_CREDENTIAL_WORDS)),
        "harmless_words": flag(before.rlike(_HARMLESS_WORDS)),
        "test_path": flag(F.coalesce("path", F.lit("")).rlike(_TEST_PATHS)),
    })


FEATURES = ["length", "digits", "capitals", "signs", "changes", "spoken", "distinct", "known_words", "assigned",
            "quoted", "credential_words", "harmless_words", "test_path"]


def train_secret_forest(findings: DataFrame, words: str, trees: int = 30, depth: int = 8) -> PipelineModel:
    """Learn from findings (candidate, before, after, path, label); label 1 marks a credential."""
    rows = features(findings, words).select(*FEATURES, F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=3, featuresCol="seen", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="seen"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame, path: Column, threshold: float = 0.5) -> DataFrame:
    """One row per candidate: doc_id, nth, candidate, score, is_secret.

    ``findings`` are labelled ones to learn from. Without any, nothing is known to be a
    false alarm, so every candidate is a secret with score 1. A document without candidates
    has no row.
    """
    if findings.isEmpty():
        return find_candidates(docs, path).select("doc_id", "nth", "candidate", F.lit(1.0).alias("score"), F.lit(True).alias("is_secret"))
    words = dictionary(docs)
    model = train_secret_forest(findings, words)
    scored = model.transform(features(find_candidates(docs, path), words))
    return (scored.withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
            .select("doc_id", "nth", "candidate", "score", (F.col("score") >= threshold).alias("is_secret")))
