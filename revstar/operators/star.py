"""Star-schema builders: date dimension, review facts and their final state.

The final state of an insert-only or upsert table after loading batches in
order can be computed in one pass over all batches (a "replay"): group by
the table key and keep the measures of the latest batch. This is what a
full rebuild runs; the batch-at-a-time merges in ``maintenance`` are what an
incremental load runs, and both give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as X
from ..schemas import FACT_GRAIN, REVIEW_FACT

FACT_COLUMNS = [f.name for f in REVIEW_FACT.fields]


def build_date_dim(staged_reviews: DataFrame) -> DataFrame:
    """One row per distinct non-NULL review date, with its calendar parts.

    The distinct runs on a single date column with map-side combining, so
    the shuffle carries at most one row per day per task.
    """
    days = (staged_reviews.select(F.col("reviewDate").alias("d"))
            .filter(F.col("d").isNotNull()).distinct())
    parts = X.date_parts(F.col("d"))
    return days.select(*[col.alias(name) for name, col in parts.items()])


def schedule(batches: DataFrame) -> DataFrame:
    """The load schedule as a broadcast side: one row per load, bounded by the
    number of loads ever run, never by data volume."""
    return F.broadcast(batches.select("batch_id", "loaded_at"))


def fact_rows_by_batch(staged_reviews: DataFrame, batches: DataFrame) -> DataFrame:
    """Review fact rows as each batch builds them, for all batches at once.

    Per (batch, reviewer, product, day, epoch): the exact rounded mean of the
    non-NULL ratings, their count and the hashed key. Groups whose ratings
    are all NULL and rows without a day or epoch are rejected. Extra columns
    ``batch_id`` and ``_sum`` (sum of stars) support later merging.
    """
    c = F.col
    valid = staged_reviews.filter(c("reviewDate").isNotNull() & c("unixReviewTime").isNotNull())
    grouped = (valid.groupBy("batch_id", *FACT_GRAIN)
               .agg(F.sum("overall").alias("_sum"), F.count("overall").alias("review_count"))
               .filter(c("review_count") > 0))
    return (grouped.join(schedule(batches), "batch_id", "left")
            .select(
                X.surrogate_key(c("asin"), c("reviewerID"), c("reviewDate"),
                                c("unixReviewTime")).alias("reviewer_rating_pk"),
                "reviewerID", "asin",
                F.date_format(c("reviewDate"), "yyyyMMdd").alias("date_id"),
                c("reviewDate").alias("date_value"),
                "unixReviewTime",
                X.mean_to_hundredths(c("_sum"), c("review_count")).alias("average_rating"),
                "review_count",
                X.utc_date(c("loaded_at")).alias("start_date"),
                c("loaded_at").alias("load_timestamp"),
                "batch_id", "_sum"))


def review_fact_build(staged_reviews: DataFrame, batches: DataFrame, batch_id: int) -> DataFrame:
    """The fact rows one batch contributes."""
    rows = fact_rows_by_batch(staged_reviews.filter(F.col("batch_id") == batch_id), batches)
    return rows.select(*FACT_COLUMNS)


def rejected_fact_rows(staged_reviews: DataFrame) -> DataFrame:
    """Staged reviews the fact load rejects, with the reason.

    'null_date' or 'null_epoch' for a missing day or epoch; 'null_ratings'
    for every row of a fact group whose ratings are all NULL.
    """
    c = F.col
    keyed = staged_reviews.withColumn(
        "reason", F.when(c("reviewDate").isNull(), F.lit("null_date"))
        .when(c("unixReviewTime").isNull(), F.lit("null_epoch")))
    missing_key = keyed.filter(c("reason").isNotNull())
    complete = keyed.filter(c("reason").isNull())
    # A rated row is in a rated group, so only unrated rows need the join.
    rated = complete.filter(c("overall").isNotNull()).select("batch_id", *FACT_GRAIN).distinct()
    unrated = (complete.filter(c("overall").isNull()).join(rated, ["batch_id", *FACT_GRAIN], "left_anti")
               .withColumn("reason", F.lit("null_ratings")))
    return (missing_key.unionByName(unrated)
            .select("row_index", "batch_id", "reviewerID", "asin", "reviewDate", "unixReviewTime", "reason"))


def replay_fact_upsert(fact_by_batch: DataFrame) -> DataFrame:
    """Final fact table after upserting every batch in batch order.

    Measures and start date come from the latest batch holding the key; the
    load timestamp from the earliest. One grouped aggregation on the key,
    combining map-side, stands in for one full outer join per batch.
    Extra column ``last_batch_id`` tells which batch's ratings stand.
    """
    latest = F.struct("batch_id", "average_rating", "review_count", "start_date")
    kept = ["reviewerID", "asin", "date_id", "date_value", "unixReviewTime"]
    agg = (fact_by_batch.groupBy("reviewer_rating_pk")
           .agg(*[F.first(k).alias(k) for k in kept],
                F.max_by(latest, F.col("batch_id")).alias("_last"),
                F.min_by(F.col("load_timestamp"), F.col("batch_id")).alias("load_timestamp")))
    return agg.select(
        "reviewer_rating_pk", *kept,
        F.col("_last.average_rating").alias("average_rating"),
        F.col("_last.review_count").alias("review_count"),
        F.col("_last.start_date").alias("start_date"),
        "load_timestamp",
        F.col("_last.batch_id").alias("last_batch_id"))


def current_reviews(staged_reviews: DataFrame) -> DataFrame:
    """The staged ratings behind the final fact table.

    Rows with a day, epoch and rating whose batch is the latest among such
    rows of the same fact key: a re-sent review replaces the earlier one.
    Their number equals the fact table's total review count.
    """
    c = F.col
    rated = staged_reviews.filter(c("reviewDate").isNotNull() & c("unixReviewTime").isNotNull()
                                  & c("overall").isNotNull())
    last = rated.groupBy(*FACT_GRAIN).agg(F.max("batch_id").alias("batch_id"))
    return rated.join(last, [*FACT_GRAIN, "batch_id"], "left_semi")
