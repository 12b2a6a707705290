"""Reports over current reviews and the product dimension's history.

Per-product and per-reviewer reports reduce reviews by their own key first
and only then attach product attributes, so a product with a large share of
reviews reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as X
from ..schemas import FACT_GRAIN
from ..session import stored
from .maintenance import changed_column_names, TRACKED_PRODUCT_COLUMNS


def first_appearances(standardized: DataFrame, first_batch: int) -> DataFrame:
    """(batch_id, asin) where a product appears for the first time after the
    first batch."""
    first_seen = standardized.groupBy("asin").agg(F.min("batch_id").alias("batch_id"))
    return first_seen.filter(F.col("batch_id") > first_batch).select("batch_id", "asin")


def changed_in_batch(dim: DataFrame, standardized: DataFrame, first_batch: int) -> DataFrame:
    """Per later batch, the products whose current version the snapshot changes.

    The version current just before batch B is the one with
    start_date < loaded_at(B) <= end_date, so the final dimension answers for
    every batch with one equi-join on the product id (a product has at most
    one version per batch).
    """
    c = F.col
    src = standardized.filter(c("batch_id") > first_batch).alias("s")
    d = dim.alias("d")
    cond = ((c("d.asin") == c("s.asin")) & (c("d.start_date") < c("s.dw_ingest_timestamp"))
            & (c("d.end_date") >= c("s.dw_ingest_timestamp")))
    old = F.struct(*[c(f"d.{n}").alias(n) for n in TRACKED_PRODUCT_COLUMNS])
    new = F.struct(*[c(f"s.{n}").alias(n) for n in TRACKED_PRODUCT_COLUMNS])
    changed = d.join(src, cond).select(c("s.batch_id").alias("batch_id"), c("s.asin").alias("asin"),
                                       changed_column_names(old, new).alias("changed_columns"))
    return changed.filter(F.size("changed_columns") > 0)


def version_history(dim: DataFrame) -> DataFrame:
    """Per product: versions, first and current start, distinct prices and categories."""
    return dim.groupBy("asin").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.min("start_date").alias("first_start_date"),
        F.max(F.when(F.col("is_current"), F.col("start_date"))).alias("current_start_date"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("category").alias("distinct_categories"))


def price_changes(dim: DataFrame) -> DataFrame:
    """Consecutive versions of a product whose prices differ (NULL-aware)."""
    w = Window.partitionBy("asin").orderBy("start_date")
    prev = dim.select("asin", "start_date", "price",
                      F.lag("price").over(w).alias("old_price"),
                      F.row_number().over(w).alias("_n"))
    return (prev.filter((F.col("_n") > 1) & ~F.col("old_price").eqNullSafe(F.col("price")))
            .select("asin", F.col("start_date").alias("changed_at"), "old_price",
                    F.col("price").alias("new_price")))


def brand_variants(current_products: DataFrame) -> DataFrame:
    """Brand keys (trimmed, lower case) spelled two or more ways."""
    keyed = current_products.select(X.trim_lower_key(F.col("brand")).alias("brand_key"), "brand")
    spellings = keyed.groupBy("brand_key", "brand").agg(F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy("brand_key")
            .agg(F.array_sort(F.collect_list("brand")).alias("spellings"),
                 F.sum("_n").cast("bigint").alias("products"))
            .filter(F.size("spellings") >= 2))


def corrections(fact_by_batch: DataFrame, *kept: str) -> DataFrame:
    """Fact keys built in two or more batches, first and standing rating, with
    those ``kept`` columns that the key determines."""
    return (fact_by_batch.groupBy("reviewer_rating_pk")
            .agg(F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
                 F.count(F.lit(1)).alias("batch_count"),
                 F.min_by("average_rating", "batch_id").alias("first_average_rating"),
                 F.max_by("average_rating", "batch_id").alias("last_average_rating"),
                 *[F.first(name).alias(name) for name in kept])
            .filter(F.col("batch_count") >= 2)
            .withColumn("rating_changed",
                        F.col("first_average_rating") != F.col("last_average_rating")))


def rating_drift(fact_by_batch: DataFrame) -> DataFrame:
    """Per reviewer with corrected reviews: how many, and their mean rating as
    first delivered, as it stands, and the mean difference (exact, two decimals)."""
    first, last = X.hundredths(F.col("first_average_rating")), X.hundredths(F.col("last_average_rating"))
    mean = lambda value: X.mean_of_hundredths(F.sum(value), F.count(F.lit(1)))
    return corrections(fact_by_batch, "reviewerID").groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("corrected_reviews"), F.count_if("rating_changed").alias("changed_reviews"),
        mean(first).alias("mean_rating_before"), mean(last).alias("mean_rating_after"),
        mean(last - first).alias("rating_drift"))


def complaint_words(staged: DataFrame, current: DataFrame, current_products: DataFrame, k: int = 20) -> DataFrame:
    """Per category, the k words whose share of poor reviews (1 or 2 stars) most
    exceeds their share of good ones (4 or 5).

    ``current`` and the products decide on each line's category by their short columns.
    Only then is it joined to the text in ``staged``, which is dealt out by line already.
    Words are added up by category within every task, so few rows are shuffled. The
    empty word stands for the review itself and carries the totals.
    """
    c = F.col
    rated = current.filter(c("overall").isin(1, 2, 4, 5))
    words = F.split(F.lower(X.scrub_text(F.coalesce("reviewText", F.lit("")))), r"(?U)\s+")
    lines = rated.select("row_index", "asin", "overall").join(_labels(current_products, "category"), "asin", "left")
    labelled = staged.select("row_index", "reviewText").join(lines.drop("asin"), "row_index")
    seen = labelled.select("category", (c("overall") <= 2).alias("poor"),
                           F.explode(F.array_union(F.array_distinct(words), F.array(F.lit("")))).alias("word"))
    counts = seen.groupBy("category", "word").agg(*[F.count_if(side).cast("decimal(18,0)").alias(n)
                                                    for n, side in (("p", c("poor")), ("g", ~c("poor")))])
    total = lambda n: F.greatest(c(f"all_{n}"), F.lit(1)).cast("decimal(18,0)")
    totals = counts.filter("word = ''").select(c("category").alias("_category"), c("p").alias("all_p"), c("g").alias("all_g"))
    joined = counts.filter("word != ''").join(totals, c("category").eqNullSafe(c("_category")))
    top, bottom = c("p") * total("g") - c("g") * total("p"), total("p") * total("g")
    gap = F.call_function("div", top * 2_000_000 + bottom, bottom * 2) / 1_000_000
    order = Window.partitionBy("category").orderBy(F.desc("share_gap"), "word")
    return (joined.filter(top > 0)
            .select("category", "word", (c("p").cast("double") / total("p").cast("double")).alias("poor_share"),
                    (c("g").cast("double") / total("g").cast("double")).alias("good_share"), gap.alias("share_gap"))
            .filter("share_gap > 0").withColumn("_n", F.row_number().over(order)).filter(c("_n") <= k).drop("_n"))


def late_reviews(staged_reviews: DataFrame, batches: DataFrame) -> DataFrame:
    """Reviews whose day precedes the previous batch's load, per batch and month.

    The schedule has one row per load, so its ordering window runs on a
    handful of rows.
    """
    c = F.col
    sched = batches.select("batch_id", F.lag("loaded_at").over(Window.orderBy("batch_id"))
                           .alias("_prev_loaded"), F.lag("batch_id").over(Window.orderBy("batch_id"))
                           .alias("_prev_batch"))
    late = (staged_reviews.join(F.broadcast(sched), "batch_id")
            .filter(c("_prev_loaded").isNotNull() & (c("_prev_batch") == c("batch_id") - 1)
                    & c("reviewDate").isNotNull()
                    & (c("reviewDate") < X.utc_date(c("_prev_loaded")))))
    first_seen = (staged_reviews.filter(c("reviewDate").isNotNull() & c("unixReviewTime").isNotNull())
                  .groupBy(*FACT_GRAIN).agg(F.min("batch_id").alias("_first")))
    return (late.join(first_seen, FACT_GRAIN, "left")
            .groupBy("batch_id", F.date_format("reviewDate", "yyyy-MM").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("late_reviews"),
                 F.count_if(c("_first") < c("batch_id")).alias("corrected_reviews")))


def _labels(current_products: DataFrame, *cols: str) -> DataFrame:
    return current_products.select("asin", *cols)


def rating_distribution(current: DataFrame, current_products: DataFrame) -> DataFrame:
    """Current reviews per category and star value."""
    per = current.groupBy("asin", F.col("overall").alias("stars")).agg(F.count(F.lit(1)).alias("_n"))
    return (per.join(_labels(current_products, "category"), "asin", "left")
            .groupBy("category", "stars").agg(F.sum("_n").cast("bigint").alias("review_count")))


def helpful_ratio(current: DataFrame, current_products: DataFrame) -> DataFrame:
    """Helpful votes over all votes on current reviews, per category."""
    c = F.col
    pair = F.size("helpful") == 2
    yes = F.when(pair, F.get(c("helpful"), 0))
    total = F.when(pair, F.get(c("helpful"), 1))
    per = current.groupBy("asin").agg(
        F.count(F.lit(1)).alias("_reviews"), F.count_if(total > 0).alias("_voted"),
        F.sum(yes).alias("_yes"), F.sum(total).alias("_total"))
    g = (per.join(_labels(current_products, "category"), "asin", "left").groupBy("category")
         .agg(F.sum("_reviews").cast("bigint").alias("reviews"),
              F.sum("_voted").cast("bigint").alias("voted_reviews"),
              F.coalesce(F.sum("_yes"), F.lit(0)).cast("bigint").alias("helpful_yes"),
              F.coalesce(F.sum("_total"), F.lit(0)).cast("bigint").alias("helpful_total")))
    return g.withColumn("helpful_ratio", F.when(c("helpful_total") != 0,
                                                c("helpful_yes") / c("helpful_total")))


def reviewer_activity(current: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, date range and mean rating."""
    return current.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("asin").alias("products"),
        F.min("reviewDate").alias("first_review_date"),
        F.max("reviewDate").alias("last_review_date"),
        X.mean_to_hundredths(F.sum("overall"), F.count("overall")).alias("mean_rating"))


def product_summary(current: DataFrame, current_products: DataFrame) -> DataFrame:
    """Per product: reviews, mean rating, dates and current title, brand, category."""
    per = current.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        X.mean_to_hundredths(F.sum("overall"), F.count("overall")).alias("mean_rating"),
        F.min("reviewDate").alias("first_review_date"),
        F.max("reviewDate").alias("last_review_date"))
    return per.join(_labels(current_products, "title", "brand", "category"), "asin", "left")


def batch_summary(wh) -> DataFrame:
    """Per load batch: lines in, staged, quarantined, fact keys inserted and
    updated, product records, products new and changed (zeros when none).

    Every measure is a count per batch; they are tagged, unioned and
    aggregated once, then attached to the schedule.
    """
    c = F.col

    def per_batch(df, name, batch_col="batch_id"):
        return df.groupBy(c(batch_col).alias("batch_id")).agg(F.count(F.lit(1)).alias("n")) \
            .withColumn("measure", F.lit(name))

    first_fact = wh.fact_by_batch.withColumn(
        "_first", F.min("batch_id").over(Window.partitionBy("reviewer_rating_pk")))
    first_version = wh.dimension_events.groupBy("asin").agg(F.min("batch_id").alias("batch_id"))
    closed = (wh.product_dim.filter(~c("is_current"))
              .join(F.broadcast(wh.exports.batches.select("batch_id", c("loaded_at").alias("end_date"))),
                    "end_date"))
    parts = [
        per_batch(wh.exports.reviews, "review_lines"),
        per_batch(wh.staged_reviews, "staged_reviews"),
        per_batch(wh.review_quarantine, "quarantined_reviews"),
        per_batch(first_fact.filter(c("_first") == c("batch_id")), "fact_keys_inserted"),
        per_batch(first_fact.filter(c("_first") < c("batch_id")), "fact_keys_updated"),
        per_batch(wh.exports.products, "product_records"),
        per_batch(first_version, "products_new"),
        per_batch(closed.select("batch_id", "asin").distinct(), "products_changed"),
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    names = ["review_lines", "staged_reviews", "quarantined_reviews", "fact_keys_inserted",
             "fact_keys_updated", "product_records", "products_new", "products_changed"]
    wide = tagged.groupBy("batch_id").agg(
        *[F.sum(F.when(c("measure") == n, c("n"))).alias(n) for n in names])
    sched = wh.exports.batches.select("batch_id", "loaded_at")
    return sched.join(wide, "batch_id", "left").select(
        "batch_id", "loaded_at", *[F.coalesce(c(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def co_reviewed(current_reviews: DataFrame, k: int = 10, chunk: int = 1000, task_pairs: int = 2_000_000) -> DataFrame:
    """Per product, the ``k`` others with the most reviewers in common; ties go by product id.

    A reviewer's products are dealt into chunks of about ``chunk``, or fewer where a chunk would
    make more than ``task_pairs`` pairs. Each chunk meets all of the reviewer's products in a group
    of its own, so the busiest reviewers are spread over tasks. There are as many tasks as
    the pairs need at about ``task_pairs`` each, since a task counts its pairs in memory. Each
    pair is counted once, in one order, with partial sums before the shuffle.
    """
    c, spark = F.col, current_reviews.sparkSession
    products = F.count(F.lit(1)).over(Window.partitionBy("reviewerID"))
    chunks = F.ceil(F.greatest(c("_n") / chunk, c("_n") * c("_n") / task_pairs)).cast("int")
    dealt = stored(current_reviews.select("reviewerID", "asin").distinct().withColumn("_n", products).filter("_n > 1")
                   .select("reviewerID", "asin", "_n", chunks.alias("chunks")), "reviewed")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (dealt.agg(F.sum("_n")).first()[0] or 0) // task_pairs + 1)
    one = dealt.select("reviewerID", "asin", F.pmod(F.xxhash64("asin"), c("chunks")).cast("int").alias("chunk"))
    others = dealt.select("reviewerID", c("asin").alias("other_asin"), F.explode(F.sequence(F.lit(0), c("chunks") - 1)).alias("chunk"))
    group = ["reviewerID", "chunk"]
    shared = (one.repartition(tasks, *group).join(others.repartition(tasks, *group), group).filter(c("asin") < c("other_asin"))
              .groupBy("asin", "other_asin").agg(F.count(F.lit(1)).alias("shared_reviewers")))
    both = shared.unionByName(shared.select(c("other_asin").alias("asin"), c("asin").alias("other_asin"), "shared_reviewers"))
    order = Window.partitionBy("asin").orderBy(F.desc("shared_reviewers"), "other_asin")
    return (both.withColumn("rank", F.row_number().over(order)).filter(c("rank") <= k)
            .select("asin", "other_asin", "shared_reviewers", c("rank").cast("bigint").alias("rank")))


def version_ratings(current_reviews: DataFrame, dim: DataFrame) -> DataFrame:
    """Reviews and mean rating of each product version, by the version valid at the start of the review day.

    Reviews from before a product's first version count for that one. They are added up by
    product and day first, so a product with very many reviews joins as a row a day.
    """
    c = F.col
    days = (current_reviews.groupBy("asin", "reviewDate")
            .agg(F.sum("overall").alias("_stars"), F.count(F.lit(1)).alias("_reviews")))
    first = F.min("start_date").over(Window.partitionBy("asin"))
    versions = dim.select("asin", "start_date", "end_date", "price", (c("start_date") == first).alias("_first"))
    at = c("reviewDate").cast("timestamp")
    valid = (c("asin") == c("_asin")) & (at < c("end_date")) & (c("_first") | (at >= c("start_date")))
    return (versions.join(days.withColumnRenamed("asin", "_asin"), valid, "left")
            .groupBy("asin", "start_date").agg(
                F.first("price").alias("price"), F.coalesce(F.sum("_reviews"), F.lit(0)).alias("reviews"),
                X.mean_to_hundredths(F.sum("_stars"), F.sum("_reviews")).alias("mean_rating")))
