"""The text operators as jobs over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_settings
from ..sources.tables import read_table
from .byte_bpe import decode_ids, encode_texts, read_ranks
from .decontaminate import benchmark_matches
from .hard_negatives import mine_hard_negatives
from .language_id import identify_languages, language_sample, train_language_model
from .lexical_search import search_documents
from .mixing import mix_sources
from .near_duplicates import near_duplicate_groups
from .pseudonyms import pseudonymise
from .quality_classifier import score_quality, train_quality_model
from .quality_rules import apply_quality_rules
from .samples import fold, labelled_sample, labelled_texts
from .secret_scan import scan_secrets
from .toxicity import score_toxicity, train_toxicity_model
from .url_filter import judge_urls

#: Labelled texts of either label that the quality classifier learns from, at most.
TRAINING_ROWS = 2000
#: Documents labelled good that stand for the trusted corpus, at most.
TRUSTED_ROWS = 10_000
#: Spark setting with the key of pseudonyms. Whoever holds it can undo them. Event logs leave out settings named "secret".
KEY_SETTING = "spark.revstar.pseudonymSecret"
#: Stands in for the setting: drawn once a process and never shown, so pseudonyms are linked within it and can't be undone.
_OWN_KEY = secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, None) or _OWN_KEY


def documents(spark: SparkSession, folder: str) -> DataFrame:
    apply_settings(spark)
    return read_table(spark, folder, "documents")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of the held-out quarter are never read."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_quality_model(labelled_sample(docs, labels.filter(~held_out), "quality", TRAINING_ROWS))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document."""
    docs = documents(spark, folder)
    good = (read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS))
    return apply_quality_rules(docs, docs.join(F.broadcast(good), "doc_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weight takes of every document."""
    return mix_sources(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_matches(documents(spark, folder), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page's address."""
    apply_settings(spark)
    return judge_urls(read_table(spark, folder, "pages"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(documents(spark, folder).select("doc_id", "text"), pseudonym_key(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the held-out fifth is never learnt from."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_language_model(language_sample(docs.filter(~held_out)))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fifth are never read."""
    docs, labels = documents(spark, folder), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train_toxicity_model(labelled_texts(docs, labels.filter(~held_out), "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets_found(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Scored candidates of all documents, shown by their first characters and a digest."""
    return scan_secrets(docs, findings, F.col("source")).select(
        "doc_id", "nth", F.substring("candidate", 1, 4).alias("begins"), F.sha2("candidate", 256).alias("digest"),
        "score", "is_secret")


def token_digests(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh vector gets another label first, so classes overlap."""
    apply_settings(spark)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", label)
    return mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return search_documents(documents(spark, folder), read_table(spark, folder, "benchmark"))
