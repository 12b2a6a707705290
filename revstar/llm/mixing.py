"""Mix sources to target weights, to the exact word.

Every document gets a hash-random key, which puts each source in a fixed random
order. A source's target is filled by whole passes over the source and then by
the beginning of its order, cut where the running number of words meets the
target. Running sums are taken in two steps: within equal ranges of the key, and
over the ranges' totals. A source of n documents has about the square root of n
ranges with as many documents each, so neither step meets a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

#: No source is used more often than this.
MOST_PASSES = 3
_WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take of each source: (source, source_size) with target.

    Sources in code point order, NULL last, weigh ``weights`` in turn and share
    the total. No target passes ``MOST_PASSES`` times its source; what is cut
    off goes to the others by weight. With sources ordered by size over weight,
    the capped ones come first, which gives the result in one pass over the
    sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).cast("double"),
                                 "most": F.col("source_size") * F.lit(float(MOST_PASSES))})
    ranked = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    summed = weighed.withColumns({
        "before": F.sum("most").over(ranked.rowsBetween(Window.unboundedPreceding, -1)),
        "left_weight": F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing)),
        "total": F.sum("source_size").over(everything)})
    # The level per weight if all sources before this one are capped and it isn't.
    level = (F.col("total") - F.coalesce("before", F.lit(0.0))) / F.col("left_weight")
    free = F.col("most") > level * F.col("weight")
    shared_level = F.first(F.when(free, level), ignorenulls=True).over(
        ranked.rowsBetween(Window.unboundedPreceding, 0))
    return (summed.withColumn("target", F.coalesce(shared_level * F.col("weight"), F.col("most")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, seed: int = 1, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    ``taken`` counts the words that the mix takes of the document, repeats
    included. In each source they add up to the target, rounded down. At most
    one document a source is cut inside. Documents without words take nothing.
    A NULL source is a source of its own. Reruns agree, whatever the
    partitioning. Other columns are ignored.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    # Written once: counting the words again would read every text again.
    sized = stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), key.alias("key")), "document-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    targets = source_targets(sizes.select("source", "source_size"), weights)
    ranges = F.ceil(F.sqrt("rows"))
    plan = (targets.join(sizes.select(F.col("source").alias("_source"), ranges.alias("ranges")),
                         F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumnRenamed("source", "_source"))
    share = (F.shiftrightunsigned(F.col("key"), 11) * F.lit(2.0 ** -53) * F.col("ranges")).cast("long")
    placed = (sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("range", share))
    totals = placed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    past = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("_source"), F.col("range").alias("_range"),
                           F.coalesce(F.sum("range_size").over(past), F.lit(0)).alias("before_range"))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_range") + F.coalesce("before", F.lit(0))
    budget = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - before
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return (placed.withColumn("before", F.sum("size").over(inside))
            .join(totals, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
            .select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 1, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mix itself: ``docs`` repeated as often as the mix takes them.

    ``copy`` numbers the repeats from 1 and replaces a column of that name. The
    one document of a source that the target cuts appears last with its first
    words only. Documents that the mix doesn't take are left out.
    """
    share = (mix_sources(docs, seed, weights).filter("taken > 0")
             .select("doc_id", F.struct("size", "taken").alias("_mix")))
    size, taken = F.col("_mix.size"), F.col("_mix.taken")
    copies = F.sequence(F.lit(1), F.ceil(taken / size).cast("int"))
    words = F.least(size, taken - (F.col("copy") - 1) * size)
    pieces = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(words == size, F.col("text")).otherwise(F.array_join(F.slice(pieces, 1, words.cast("int")), ""))
    return docs.join(share, "doc_id").withColumn("copy", F.explode(copies)).withColumn("text", cut).drop("_mix")
