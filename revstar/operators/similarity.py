"""Near-duplicate texts by MinHash with banding (locality-sensitive hashing).

Each text becomes its set of word 5-shingles; K min-hashes summarise the set
and are cut into bands. Two texts are candidates when any band matches
exactly, which an equi-join on (band, band hash) finds without comparing
all pairs; candidates are then scored with their exact Jaccard index.
All of it runs as native expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored

SHINGLE_WORDS = 5
MIN_WORDS = 20
# 24 min-hashes in 6 bands of 4: a pair with Jaccard 0.9 becomes a candidate
# with probability 1 - (1 - 0.9^4)^6 > 0.999; one with 0.3 with about 0.05.
NUM_HASHES = 24
BAND_ROWS = 4


def words(text: Column) -> Column:
    """Lower-cased words split on any whitespace, empty pieces dropped."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != F.lit(""))


def shingles(tokens: Column, n: int = SHINGLE_WORDS) -> Column:
    """Distinct sets of n consecutive words, each joined into one string."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(tokens) - n + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), "\u0001"))
    return F.array_distinct(grams)


def minhashes(sh: Column, k: int = NUM_HASHES) -> Column:
    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(sh, lambda s: F.xxhash64(F.lit(seed), s)))

    return F.array(*[smallest(seed) for seed in range(k)])


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str,
                         min_jaccard: float = 0.7, min_words: int = MIN_WORDS) -> DataFrame:
    """Pairs (id_a < id_b) of texts whose shingle sets have Jaccard >= min_jaccard.

    The search runs among distinct texts, so a text posted many times is one
    candidate; its copies are paired up only in the result.
    """
    toks = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("w")).filter(F.size("w") >= min_words)
    copies = stored(toks.select("id", F.md5(F.array_join("w", " ")).alias("text_key"), "w"), "texts")
    sets = copies.groupBy("text_key").agg(F.first("w").alias("w")).select("text_key", shingles(F.col("w")).alias("sh"))
    sets = stored(sets, "shingles")
    bands = (sets.select("text_key", minhashes(F.col("sh")).alias("mh"))
             .select("text_key", F.posexplode(F.array(*[
                 F.xxhash64(F.slice(F.col("mh"), b * BAND_ROWS + 1, BAND_ROWS))
                 for b in range(NUM_HASHES // BAND_ROWS)])).alias("band", "bucket")))
    a, b = bands.withColumnRenamed("text_key", "key_a"), bands.withColumnRenamed("text_key", "key_b")
    cand = a.join(b, ["band", "bucket"]).filter("key_a < key_b").select("key_a", "key_b").distinct()
    side = lambda name: sets.select(F.col("text_key").alias(f"key_{name}"), F.col("sh").alias(f"sh_{name}"))
    scored = (cand.join(side("a"), "key_a").join(side("b"), "key_b")
              .select("key_a", "key_b", jaccard(F.col("sh_a"), F.col("sh_b")).alias("jaccard"))
              .filter(F.col("jaccard") >= min_jaccard))
    same = copies.groupBy("text_key").count().filter("count > 1").select(
        F.col("text_key").alias("key_a"), F.col("text_key").alias("key_b"), F.lit(1.0).alias("jaccard"))
    ids = lambda name: copies.select(F.col("text_key").alias(f"key_{name}"), F.col("id").alias(f"id_{name}"))
    return (scored.unionByName(same).join(ids("a"), "key_a").join(ids("b"), "key_b")
            .filter((F.col("key_a") != F.col("key_b")) | (F.col("id_a") < F.col("id_b")))
            .select(F.least("id_a", "id_b").alias("id_a"), F.greatest("id_a", "id_b").alias("id_b"), "jaccard"))
