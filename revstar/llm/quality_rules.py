"""Quality rules with figures for every document, in native expressions only.

Base rules count words, symbols, repeated lines and repeated passages. Documents
that pass them are held against two multinomials of hashed word 1- and 2-grams:
one of trusted documents, one of the whole corpus. The log-likelihood ratio per
n-gram says whether a text looks more like the trusted ones, and a fixed
threshold on it decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .expressions import SPACES, let

WORD = r"[^\x20\x09-\x0D]+"
PASSAGE_WORDS = 5
BUCKETS = 1 << 14
PRIOR_GRAMS = 100
#: Letters and digits, or symbols, in a row.
_TOKEN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+"


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, size: int = PASSAGE_WORDS) -> Column:
    """Words that lie in a run of ``size`` words found at least twice in the text."""
    def covered(places: Column) -> Column:
        steps = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))),
                           lambda here, after: F.least(F.lit(size), F.coalesce(after - here, F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def places(ranked: Column) -> Column:
        same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
        twice = F.filter(ranked, lambda one, k: same(one, F.get(ranked, k - 1)) | same(one, F.get(ranked, k + 1)))
        return F.array_sort(F.transform(twice, lambda one: one["at"]))

    def count(runs: Column) -> Column:
        ranked = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            let(let(ranked, places), covered))

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                           lambda at: F.xxhash64(*[F.get(hashes, at + i) for i in range(size)]))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) < size, 0).otherwise(let(let(hashes, runs), count))


def base_figures(docs: DataFrame) -> DataFrame:
    """doc_id, tokens' buckets and the figures of the base rules; a NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: _without(line, SPACES) > 0)
    return docs.select(
        "doc_id", text.alias("text"),
        let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).cast("long").alias("n_repeat_words"))).alias("counted"),
        _without(text, SPACES).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, "#*$%&|<>")).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "text", "counted.n_words", "word_chars", "n_symbols", "n_dup_lines", "counted.n_repeat_words")


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def with_grams(text: Column, then: Callable[[Column, Column], Column]) -> Column:
    """``then(1-gram bucket, 2-gram bucket)`` for each token of a text.

    The last token pairs with the end of the text.
    """
    return let(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0)), lambda tokens: F.zip_with(
        tokens, F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
        lambda one, after: then(_bucket(one), _bucket(one, F.coalesce(after, F.lit(""))))))


def gram_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with an array: for each bucket the log of its trusted over its corpus frequency.

    The corpus is counted in full. The trusted side starts from ``PRIOR_GRAMS``
    n-grams spread like the corpus, so little evidence means a ratio near zero,
    and none a ratio of zero.
    """
    def counts(rows: DataFrame, name: str) -> DataFrame:
        return (rows.select(F.explode(F.flatten(with_grams(F.col("text"), F.array))).alias("bucket"))
                .groupBy("bucket").agg(F.count(F.lit(1)).alias(name)))

    both = (docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
            .join(counts(trusted, "trusted"), "bucket", "left").join(counts(docs, "corpus"), "bucket", "left")
            .select("bucket", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("trusted", "corpus")]))
    entries = both.agg(F.array_sort(F.collect_list(F.struct("bucket", "trusted", "corpus"))).alias("all"),
                       F.sum("trusted").alias("sum_trusted"), F.sum("corpus").alias("sum_corpus"))
    share = lambda one: one["corpus"] / F.col("sum_corpus")
    return entries.select(F.transform("all", lambda one: F.when(one["corpus"] == 0, 0.0).otherwise(F.log(
        (one["trusted"] / share(one) + PRIOR_GRAMS) / (F.col("sum_trusted") + PRIOR_GRAMS)))).alias("ratios"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, least_ratio: float = -0.6) -> DataFrame:
    """One row per document: the base figures, base_failed, ratio and kept.

    ``trusted`` (text) holds documents known to be good; without any, every
    ratio is zero and only base rules decide. A document fails the base
    rules with fewer than 10 words or with over 20 % of its words in repeated
    passages. Of the others, those whose mean log-likelihood ratio reaches
    ``least_ratio`` are kept. NULL and empty texts have no words and fail.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    each = with_grams(F.col("text"), lambda one, two: F.get("ratios", one) + F.get("ratios", two))
    mean = let(each, lambda sums: F.aggregate(sums, F.lit(0.0), lambda total, x: total + x)
               / F.greatest(2 * F.size(sums), F.lit(1)))
    return (base_figures(docs).select("*", gram_ratios(docs, trusted).scalar().alias("ratios"))
            .select("*", failed.alias("base_failed"), mean.alias("ratio")).drop("text", "ratios")
            .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "ratio"))
