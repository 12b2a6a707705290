"""Monthly rating reports and the trend views built on them.

Facts are first reduced per (month, product), so the join with the product
dimension sees one row per product and month rather than one per review;
a product holding a large share of reviews then costs one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as X

# Brand labels that stand for "no real brand" (matched in lower case).
PLACEHOLDER_BRAND_PATTERN = "not mapped|unknown|generic"


def current_versions(dim: DataFrame) -> DataFrame:
    return dim.filter(F.col("is_current"))


def with_year_month(fact: DataFrame, date_dim: DataFrame | None = None) -> DataFrame:
    """Attach year_month to fact rows, from the date dimension when given.

    The date dimension holds one row per calendar day that has reviews, so
    its size is bounded by the calendar and it is always broadcast.
    """
    if date_dim is None:
        return fact.withColumn("year_month", F.date_format("date_value", "yyyy-MM"))
    days = F.broadcast(date_dim.select("date_id", "year_month"))
    return fact.join(days, "date_id", "left")


def product_months(fact: DataFrame, date_dim: DataFrame | None = None) -> DataFrame:
    """Per (year_month, asin): sum of rating hundredths, fact rows, reviews, and
    the hundredths weighted by reviews. Sums, so any report adds them up further."""
    c, sums = F.col, lambda value, name: F.sum(value).cast("bigint").alias(name)
    hundredths = X.hundredths(c("average_rating"))
    return (with_year_month(fact, date_dim).groupBy("year_month", "asin")
            .agg(sums(hundredths, "rating_hundredths"), F.count(F.lit(1)).alias("fact_rows"),
                 sums(c("review_count"), "reviews"), sums(hundredths * c("review_count"), "weighted_hundredths")))


def product_month_changes(altered: DataFrame) -> DataFrame:
    """What new and changed fact rows add to ``product_months``.

    ``altered`` holds the rows as they are now, with the measures before in ``_old`` (NULL for new rows).
    """
    before = altered.filter(F.col("_old").isNotNull()).select("date_value", "asin", "_old.average_rating", "_old.review_count")
    less = product_months(before)
    return product_months(altered).unionByName(less.select(
        "year_month", "asin", *[(-F.col(name)).alias(name) for name in less.columns[2:]]))


def label_months(months: DataFrame, dim: DataFrame, label: str) -> DataFrame:
    """``product_months`` added up by the current ``label`` of each product."""
    labels = current_versions(dim).select("asin", label)
    sums = ["rating_hundredths", "fact_rows", "reviews", "weighted_hundredths"]
    return (months.join(labels, "asin", "left").groupBy("year_month", label)
            .agg(*[F.sum(name).alias(name) for name in sums]))


def order_metrics(df: DataFrame, label: str, rating: str = "avg_review_rating") -> DataFrame:
    """Newest month first, best rating first, then label."""
    return df.orderBy(F.desc("year_month"), F.desc(rating), F.asc(label))


def monthly_rating(fact: DataFrame, dim: DataFrame, label: str, count_rows: bool = False,
                   date_dim: DataFrame | None = None) -> DataFrame:
    """Monthly report by the current ``label`` of each product.

    avg_review_rating is the plain mean of the fact rows' ratings, exact and
    rounded half away from zero; total_reviews sums review counts, or counts
    fact rows when ``count_rows``. Products without a current version form a
    NULL label group.
    """
    return order_metrics(rating_report(product_months(fact, date_dim), dim, label, count_rows), label)


def rating_report(months: DataFrame, dim: DataFrame, label: str, count_rows: bool = False) -> DataFrame:
    """``monthly_rating``, unordered, from the months' product sums."""
    total = F.col("fact_rows") if count_rows else F.col("reviews")
    return label_months(months, dim, label).select(
        "year_month", label,
        X.mean_of_hundredths(F.col("rating_hundredths"), F.col("fact_rows")).alias("avg_review_rating"),
        total.cast("bigint").alias("total_reviews"))


def weighted_monthly_rating(fact: DataFrame, dim: DataFrame, label: str = "category") -> DataFrame:
    """Monthly rating weighting each fact row by its review count."""
    parts = label_months(product_months(fact), dim, label)
    return parts.select("year_month", label,
                        X.mean_of_hundredths(F.col("weighted_hundredths"), F.col("reviews")).alias("weighted_rating"),
                        F.col("reviews").cast("bigint").alias("total_reviews"))


def exclude_placeholders(df: DataFrame, label: str = "brand",
                         pattern: str = PLACEHOLDER_BRAND_PATTERN) -> DataFrame:
    """Drop NULL labels and placeholder labels such as 'Generic'."""
    return df.filter(F.col(label).isNotNull() & ~F.lower(F.col(label)).rlike(pattern))


def value_counts(df: DataFrame, label: str, name: str = "row_count") -> DataFrame:
    """Rows per non-NULL value, most frequent first, then by value."""
    return (df.filter(F.col(label).isNotNull()).groupBy(label)
            .agg(F.count(F.lit(1)).alias(name))
            .orderBy(F.desc(name), F.asc(label)))


def top_k_values(df: DataFrame, label: str, k: int = 2) -> DataFrame:
    """The k most frequent values with their rank (1 = most rows).

    orderBy + limit plans as a per-partition top-k merged on one task, so
    only k rows per partition ever move; the ranking window then sees k rows.
    """
    top = value_counts(df, label, "_rows").limit(k)
    return top.withColumn(f"{label}_rank",
                          F.row_number().over(Window.orderBy(F.desc("_rows"), F.asc(label))))


def top_trends(metrics: DataFrame, label: str, k: int = 2) -> DataFrame:
    """Every monthly row of the k labels present in the most months."""
    top = F.broadcast(top_k_values(metrics, label, k).select(label, f"{label}_rank"))
    return (metrics.join(top, label)
            .select(label, F.col(f"{label}_rank").cast("int").alias(f"{label}_rank"),
                    X.parse_year_month(F.col("year_month")).alias("month_start"),
                    "avg_review_rating", "total_reviews"))


def month_index(ym) -> "F.Column":
    """'yyyy-MM' as a running month number, so calendar gaps are visible."""
    d = X.parse_year_month(ym)
    return F.year(d) * 12 + F.month(d)


def monthly_rating_change(metrics: DataFrame, label: str = "category") -> DataFrame:
    """Change of each label's rating against the immediately preceding month."""
    c = F.col
    base = metrics.filter(c(label).isNotNull()).withColumn("_m", month_index(c("year_month")))
    w = Window.partitionBy(label).orderBy("_m")
    prev_m = F.lag("_m").over(w)
    prev = F.when(prev_m == c("_m") - 1, F.lag("avg_review_rating").over(w))
    out = base.withColumn("prev_avg_review_rating", prev)
    change = X.from_hundredths(X.hundredths(c("avg_review_rating"))
                               - X.hundredths(c("prev_avg_review_rating")))
    return out.select("year_month", label, "avg_review_rating", "prev_avg_review_rating",
                      change.alias("rating_change"))


def rolling_rating(metrics: DataFrame, label: str = "category", months: int = 3) -> DataFrame:
    """Rolling mean rating and review total over this and the previous months."""
    c = F.col
    base = metrics.filter(c(label).isNotNull()).withColumn("_m", month_index(c("year_month")))
    w = Window.partitionBy(label).orderBy("_m").rangeBetween(-(months - 1), 0)
    return base.select(
        "year_month", label,
        X.mean_of_hundredths(F.sum(X.hundredths(c("avg_review_rating"))).over(w),
                             F.count(F.lit(1)).over(w)).alias("rolling_avg_rating"),
        F.sum("total_reviews").over(w).cast("bigint").alias("rolling_reviews"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"))


def review_share(metrics: DataFrame, label: str = "category") -> DataFrame:
    """Each label's share of its month's reviews."""
    month_total = F.sum("total_reviews").over(Window.partitionBy("year_month"))
    return metrics.select("year_month", label, "total_reviews",
                          month_total.cast("bigint").alias("month_reviews"),
                          (F.col("total_reviews") / month_total).alias("review_share"))


def rank_within_month(metrics: DataFrame, label: str = "brand", k: int = 3) -> DataFrame:
    """Labels ranked by reviews within each month; ties share a rank."""
    w = Window.partitionBy("year_month").orderBy(F.desc("total_reviews"))
    return (metrics.withColumn(f"{label}_rank", F.rank().over(w).cast("int"))
            .filter(F.col(f"{label}_rank") <= k)
            .select("year_month", label, f"{label}_rank", "total_reviews"))


def month_changes(fact_by_batch: DataFrame) -> DataFrame:
    """What each batch adds to the sums of a month's products, less what its corrections replace.

    A fact row delivered again counts with the difference to the row that stood before.
    """
    c, before = F.col, Window.partitionBy("reviewer_rating_pk").orderBy("batch_id")
    measures = {"rating_hundredths": X.hundredths(c("average_rating")), "fact_rows": F.lit(1), "reviews": c("review_count")}
    rows = fact_by_batch.select("reviewer_rating_pk", "asin", "batch_id", F.date_format("date_value", "yyyy-MM").alias("year_month"),
                                *[value.cast("bigint").alias(name) for name, value in measures.items()])
    steps = rows.select("year_month", "asin", "batch_id",
                        *[(c(name) - F.lag(name, 1, 0).over(before)).alias(name) for name in measures])
    return steps.groupBy("year_month", "asin", "batch_id").agg(*[F.sum(name).alias(name) for name in measures])


def label_spans(dim: DataFrame, batches: DataFrame, label: str) -> DataFrame:
    """The batches from which and before which each product has a label.

    Before its first version a product has the NULL label. The last span has no end.
    """
    start = F.broadcast(batches.select(F.col("loaded_at").alias("start_date"), F.col("batch_id").alias("since")))
    end = F.broadcast(batches.select(F.col("loaded_at").alias("end_date"), F.col("batch_id").alias("until")))
    spans = dim.join(start, "start_date").join(end, "end_date", "left").select("asin", label, "since", "until")
    unknown = spans.groupBy("asin").agg(F.min("since").alias("until"))
    return spans.unionByName(unknown.select("asin", F.lit(None).cast(dim.schema[label].dataType).alias(label),
                                            F.lit(None).cast("bigint").alias("since"), "until"))


def report_changes(fact_by_batch: DataFrame, dim: DataFrame, batches: DataFrame, label: str) -> DataFrame:
    """Rows of the monthly report that a load changed, with the figures before and after.

    All loads are followed in one pass: every change of a product's sums counts for the label that the product
    has then, and moves on with it when the label changes. Running totals by month and label give the report
    after each load. A row that only one of two reports has shows NULL on the other side; the first load
    has no report before it and is left out.
    """
    c, sums = F.col, ["rating_hundredths", "fact_rows", "reviews"]
    held = (month_changes(fact_by_batch).join(label_spans(dim, batches, label), "asin", "left")
            .filter(c("until").isNull() | (c("until") > c("batch_id"))))
    arrives = F.struct(F.greatest("batch_id", "since").alias("batch_id"), *sums)
    leaves = F.struct(c("until").alias("batch_id"), *[(-c(name)).alias(name) for name in sums])
    moves = held.select("year_month", label, F.inline(F.when(c("until").isNull(), F.array(arrives)).otherwise(F.array(arrives, leaves))))
    steps = moves.groupBy("year_month", label, "batch_id").agg(*[F.sum(name).alias(name) for name in sums])
    so_far = Window.partitionBy("year_month", label).orderBy("batch_id")
    after = {name: F.sum(name).over(so_far) for name in sums}
    both = steps.select("year_month", label, "batch_id", F.struct(*[v.alias(n) for n, v in after.items()]).alias("new"),
                        F.struct(*[(v - c(n)).alias(n) for n, v in after.items()]).alias("old"))

    def figures(side: str) -> list:
        there = c(f"{side}.fact_rows") > 0
        return [F.when(there, X.mean_of_hundredths(c(f"{side}.rating_hundredths"), c(f"{side}.fact_rows"))).alias(f"{side}_avg_review_rating"),
                F.when(there, c(f"{side}.reviews")).alias(f"{side}_total_reviews")]

    same = [c(f"old_{name}").eqNullSafe(c(f"new_{name}")) for name in ("avg_review_rating", "total_reviews")]
    first = batches.agg(F.min("batch_id")).scalar()
    return (both.select("batch_id", "year_month", label, *figures("old"), *figures("new"))
            .filter(~(same[0] & same[1])).filter(c("batch_id") > first)
            .select("batch_id", "year_month", label, "old_avg_review_rating", "new_avg_review_rating",
                    "old_total_reviews", "new_total_reviews"))
