"""From raw documents to a training mix: language, near copies, benchmark leaks, personal data, proportions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revstar.llm.decontaminate import benchmark_matches
from revstar.llm.language_id import UNKNOWN, identify_languages, language_sample, train_language_model
from revstar.llm.mixing import mixed_documents
from revstar.llm.near_duplicates import near_duplicate_groups
from revstar.llm.pseudonyms import pseudonymise
from revstar.llm.queries import documents, pseudonym_key
from revstar.session import stored
from revstar.sources.tables import read_table

#: A document goes if no language holds at least this share of its words.
LEAST_LANGUAGE_SHARE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    found = identify_languages(docs, train_language_model(language_sample(docs)))
    kept = found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    firsts = near_duplicate_groups(docs).filter("doc_id = group_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the new text."""
    masked = pseudonymise(docs, pseudonym_key(spark))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share; ``copy`` numbers repeats."""
    return mixed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
