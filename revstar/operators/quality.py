"""Data-quality checks. Each returns a DataFrame of failures (empty when the
check passes) and none of them stops a load.

Checks that compare a raw table with a staged one tag the rows of both and
aggregate them in one pass, rather than joining two one-row aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.staging import drop_repeated_lines

# Columns of a review line that the star schema needs filled.
REQUIRED_REVIEW_COLUMNS = ["reviewerID", "asin", "unixReviewTime", "reviewTime", "overall"]


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: name, SQL type, row count and non-NULL count."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(n)).alias(f"_c{i}") for i, n in enumerate(df.columns)])
    rows = [F.struct(F.lit(n).alias("column_name"), F.lit(t).alias("data_type"),
                     F.col("_n").alias("row_count"), F.col(f"_c{i}").alias("non_null_count"))
            for i, (n, t) in enumerate(df.dtypes)]
    return counts.select(F.inline(F.array(*rows)))


def _figures(exports, staged_reviews: DataFrame, staged_products: DataFrame) -> DataFrame:
    """One row of counts over raw and staged reviews and products.

    Columns are named ``<table>_<figure>``: rows, distinct ids, rows without a
    key and ratings out of range. Each table is read once, and a caller's unused
    figures are pruned from the plan. Tables without rows count 0.
    """
    missing = F.count_if(F.col("reviewerID").isNull() | F.col("asin").isNull())
    none = F.count_if(F.lit(False))
    outside = F.count_if(~F.col("overall").between(1, 5))
    tables = {"raw_reviews": (exports.reviews, "reviewerID", missing, none),
              "staged_reviews": (staged_reviews, "reviewerID", missing, outside),
              "raw_products": (exports.products, "metadataid", none, none),
              "staged_products": (staged_products, "metadataid", none, none)}
    names = ["rows", "ids", "keyless", "outside"]
    parts = [df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("ids"), keyless.alias("keyless"),
                    out.alias("outside")).select(F.lit(table).alias("table"), *names)
             for table, (df, key, keyless, out) in tables.items()]
    return reduce(DataFrame.unionAll, parts).agg(*[
        F.max(F.when(F.col("table") == table, F.col(name))).alias(f"{table}_{name}") for table in tables for name in names])


def _per_export(figures: DataFrame, names: tuple[str, str], figure: str, label: str, columns: tuple[str, str]) -> DataFrame:
    """Always two rows: the figure for reviews and for products, raw and staged."""
    return figures.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias(label), F.col(f"raw_{table}_{figure}").alias(columns[0]),
                 F.col(f"staged_{table}_{figure}").alias(columns[1]))
        for name, table in zip(names, ("reviews", "products"))])))


def distinct_counts(exports, staged_reviews: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Distinct reviewer ids and metadata ids, raw and staged: always two rows."""
    return _per_export(_figures(exports, staged_reviews, staged_products), ("reviewerID", "metadataid"), "ids",
                       "column_name", ("external_distinct", "staged_distinct"))


def distinct_count_check(exports, staged_reviews: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Distinct reviewer ids and metadata ids, raw against staged; mismatches only."""
    counts = distinct_counts(exports, staged_reviews, staged_products)
    return counts.filter(F.col("external_distinct") != F.col("staged_distinct"))


def row_count_difference(exports, staged_reviews: DataFrame, staged_products: DataFrame) -> DataFrame:
    """Raw rows, staged rows and their signed difference: always one row per export."""
    counts = _per_export(_figures(exports, staged_reviews, staged_products), ("review_export", "product_export"),
                         "rows", "table_name", ("external_rows", "staged_rows"))
    return counts.withColumn("record_count_difference", F.col("external_rows") - F.col("staged_rows"))


def null_key_count(raw_reviews: DataFrame, staged_reviews: DataFrame) -> DataFrame:
    """Rows missing a reviewer or product id, before and after staging."""
    def tag(df, side):
        return df.select(F.lit(side).alias("side"),
                         (F.col("reviewerID").isNull() | F.col("asin").isNull()).alias("miss"))
    tagged = tag(raw_reviews, "e").unionByName(tag(staged_reviews, "s"))
    return tagged.agg(
        F.count_if((F.col("side") == "e") & F.col("miss")).alias("null_count_external"),
        F.count_if((F.col("side") == "s") & F.col("miss")).alias("null_count_staged"))


def _orphan_ids(fact: DataFrame, dim: DataFrame, key: str = "asin") -> DataFrame:
    """Ids of products in the fact that have no version; each once, so a busy
    product reaches the join as a single row."""
    return fact.select(key).distinct().join(dim.select(key).distinct(), key, "left_anti")


def check_orphans(fact: DataFrame, dim: DataFrame, key: str = "asin") -> DataFrame:
    """Fact rows whose product has no version at all; not de-duplicated."""
    return (fact.join(_orphan_ids(fact, dim, key), key, "left_semi")
            .select("reviewer_rating_pk", key))


def orphans_by_month(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly orphan fact rows and reviews, and how many only differ by case."""
    per = (fact.groupBy("asin", F.date_format("date_value", "yyyy-MM").alias("year_month"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("review_count").alias("reviews")))
    known = dim.select(F.col("asin").alias("_known")).distinct()
    orphans = per.join(dim.select("asin").distinct(), "asin", "left_anti")
    flagged = orphans.join(known, F.upper(F.col("asin")) == F.col("_known"), "left")
    return (flagged.groupBy("year_month")
            .agg(F.sum("n").cast("bigint").alias("orphan_fact_rows"),
                 F.sum("reviews").cast("bigint").alias("orphan_reviews"),
                 F.sum(F.when(F.col("_known").isNotNull(), F.col("n")).otherwise(0)).cast("bigint")
                 .alias("case_mismatch_rows")))


def check_range(staged_reviews: DataFrame, col: str = "overall", lo: int = 1, hi: int = 5) -> DataFrame:
    """Staged reviews rated outside [lo, hi]; NULL passes."""
    return (staged_reviews.filter(~F.col(col).between(lo, hi))
            .select("row_index", "reviewerID", "asin", col))


def duplicate_products(staged_products: DataFrame) -> DataFrame:
    """(batch_id, asin) pairs held by two or more staged records."""
    return (staged_products.groupBy("batch_id", "asin")
            .agg(F.count(F.lit(1)).alias("record_count"))
            .filter(F.col("record_count") > 1))


def not_null_violations(raw_reviews: DataFrame,
                        columns: list[str] = REQUIRED_REVIEW_COLUMNS) -> DataFrame:
    """One row per distinct line and required column that is NULL there."""
    lines = drop_repeated_lines(raw_reviews, "row_index")
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (lines.filter(F.size(names) > 0)
            .select("row_index", F.explode(names).alias("column_name"), "batch_id"))


def except_distinct(a: DataFrame, b: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` in ``a`` that are absent from ``b``."""
    return a.select(col).filter(F.col(col).isNotNull()).subtract(b.select(col))


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing_count")).select(
        F.lit(name).alias("check_name"), "failing_count")


def quality_report(wh) -> DataFrame:
    """Every check after a load, one line each: failing count and verdict."""
    return quality_report_from(wh.exports, wh.staged_reviews, wh.staged_products,
                               wh.review_quarantine, wh.fact.select("asin", F.lit(1).alias("fact_rows")), wh.product_dim)


def quality_report_from(exports, staged_reviews: DataFrame, staged_products: DataFrame,
                        review_quarantine: DataFrame, fact: DataFrame,
                        product_dim: DataFrame) -> DataFrame:
    """The ten checks over explicit tables, as ``quality_report``.

    ``fact`` has asin and fact_rows: the fact table itself, or sums of it.
    """
    c = F.col
    checks = {"review_row_count": c("raw_reviews_rows") - c("staged_reviews_rows"),
              "metadata_row_count": c("raw_products_rows") - c("staged_products_rows"),
              "reviewer_distinct_count": c("raw_reviews_ids") - c("staged_reviews_ids"),
              "metadataid_distinct_count": c("raw_products_ids") - c("staged_products_ids"),
              "null_keys_external": c("raw_reviews_keyless"), "null_keys_staged": c("staged_reviews_keyless"),
              "rating_out_of_range": c("staged_reviews_outside")}
    counts = _figures(exports, staged_reviews, staged_products).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), value.alias("failing_count")) for name, value in checks.items()])))
    orphans = (fact.groupBy("asin").agg(F.sum("fact_rows").alias("n"))
               .join(product_dim.select("asin").distinct(), "asin", "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_count"))
               .select(F.lit("orphan_fact_products").alias("check_name"), "failing_count"))
    report = (counts.unionByName(orphans)
              .unionByName(_count(duplicate_products(staged_products), "duplicate_product_ids"))
              .unionByName(_count(review_quarantine, "review_quarantine")))
    return report.select("check_name", F.col("failing_count").cast("bigint").alias("failing_count"),
                         (F.col("failing_count") == 0).alias("passed"))
