"""Staging: raw export lines to typed rows, with quarantine of bad lines.

Every function here is a narrow projection or filter that fuses into the
scan stage, except the de-duplication of repeated lines (one shuffle on the
line id, with map-side combining).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as X
from ..schemas import PRODUCT_EXPORT

# Quarantine reasons for review lines, in the order the rules are applied.
REVIEW_RULES = ["null_reviewer", "null_asin", "bad_helpful", "bad_unix_time",
                "bad_review_date"]


def drop_repeated_lines(df: DataFrame, line_id: str) -> DataFrame:
    """One row per line id; lines sharing an id are identical copies."""
    return df.dropDuplicates([line_id])


def review_failure() -> Column:
    """The first validation rule a review line fails, or NULL if it passes."""
    c = F.col
    return (F.when(c("reviewerID").isNull(), F.lit("null_reviewer"))
            .when(c("asin").isNull(), F.lit("null_asin"))
            .when(c("helpful").isNotNull() & ~X.is_int_array(c("helpful")), F.lit("bad_helpful"))
            .when(c("unixReviewTime").isNotNull() & ~X.is_int_literal(c("unixReviewTime")),
                  F.lit("bad_unix_time"))
            .when(c("reviewTime").isNotNull() & ~X.is_review_date(c("reviewTime")),
                  F.lit("bad_review_date")))


def classify_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct review lines with a ``_reason`` column (NULL when valid)."""
    return drop_repeated_lines(reviews, "row_index").withColumn("_reason", review_failure())


def review_validation_errors(reviews: DataFrame) -> DataFrame:
    """Lines the staged review table cannot accept, with the first failed rule."""
    return (classify_reviews(reviews).filter(F.col("_reason").isNotNull())
            .select("row_index", "batch_id", F.col("_reason").alias("reason")))


def typed_reviews(valid: DataFrame) -> DataFrame:
    """Cast validated review lines to the staged review types."""
    c = F.col
    return valid.select(
        "row_index", "reviewerID", "asin", "reviewerName",
        X.parse_int_array(c("helpful")).alias("helpful"),
        "reviewText",
        X.round_to_int(c("overall")).alias("overall"),
        "summary",
        c("unixReviewTime").cast("bigint").alias("unixReviewTime"),
        X.parse_review_date(c("reviewTime")).alias("reviewDate"),
        "batch_id")


def stage_reviews(reviews: DataFrame) -> DataFrame:
    """Typed review rows: one per distinct line that passes validation."""
    return typed_reviews(classify_reviews(reviews).filter(F.col("_reason").isNull()))


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows and quarantined lines.

    Copies of a line are identical, so failing lines are picked out before copies are
    dropped, and only they are shuffled for the quarantine.
    """
    failing = (reviews.select("row_index", "batch_id", review_failure().alias("reason"))
               .filter(F.col("reason").isNotNull()))
    return stage_reviews(reviews), drop_repeated_lines(failing, "row_index")


# ---------------------------------------------------------------- products

STRING_PRODUCT_COLUMNS = [f.name for f in PRODUCT_EXPORT.fields if f.name != "batch_id"]


def product_missing_tokens(products: DataFrame) -> DataFrame:
    """Missing-value tokens in any text column become NULL; rows are kept."""
    return products.select(*[X.null_if_missing(F.col(n)).alias(n) if n in STRING_PRODUCT_COLUMNS
                             else F.col(n) for n in products.columns])


def clean_metadata_columns(df: DataFrame) -> DataFrame:
    """First category, scrubbed title and description, quote-normalised lists."""
    c = F.col
    return df.withColumns({
        "categories": X.first_category(c("categories")),
        "title": X.scrub_text(c("title")),
        "description": X.scrub_text(c("description")),
        "salesrank": X.normalize_jsonish(c("salesrank")),
        "related": X.normalize_jsonish(c("related")),
    })


def clean_product_metadata(products: DataFrame) -> DataFrame:
    """One cleaned row per distinct metadata record."""
    return clean_metadata_columns(
        product_missing_tokens(drop_repeated_lines(products, "metadataid")))


def stage_product_metadata(cleaned: DataFrame) -> DataFrame:
    """Typed product records with 'Not Mapped' defaults; NULL product ids are left out."""
    c = F.col
    return (cleaned.filter(c("asin").isNotNull())
            .withColumns({
                "categories": X.default_if_blank(c("categories")),
                "title": X.default_if_blank(c("title")),
                "description": X.default_if_blank(c("description")),
                "brand": X.default_if_blank(c("brand")),
                "price": X.safe_double(c("price")),
            }))


# Staged product columns that the product dimension is loaded from.
DIMENSION_SOURCE_COLUMNS = ["batch_id", "asin", "metadataid", "title", "price", "imurl", "brand",
                            "categories"]


def metadata_number(c: Column) -> Column:
    """A metadata record id compared as a number."""
    return c.cast("decimal(38,0)")


def latest_record_per_product(staged: DataFrame) -> DataFrame:
    """Per (batch_id, asin), the staged record with the greatest metadataid.

    A grouped max_by keeps map-side combining, so a product with many
    records in a batch never gathers them in one task before reducing.
    """
    cols = [n for n in staged.columns if n not in ("batch_id", "asin")]
    rec = F.struct(*[F.col(n) for n in cols])
    # Callers select only the columns they need first: a struct inside an
    # aggregate keeps every field it names, so it would defeat scan pruning.
    return (staged.groupBy("batch_id", "asin")
            .agg(F.max_by(rec, metadata_number(F.col("metadataid"))).alias("_r"))
            .select("batch_id", "asin", *[F.col(f"_r.{n}").alias(n) for n in cols]))


def product_validation_errors(products: DataFrame) -> DataFrame:
    """Records that cannot enter the product dimension, with the reason.

    Missing-value tokens count as missing, as in staging. Of the records
    sharing a (batch_id, asin), all but the one with the greatest metadataid
    lose; a window over that small group does it in one shuffle. Records without
    an asin don't enter the window, where they would all be one group.
    """
    distinct = product_missing_tokens(drop_repeated_lines(products, "metadataid"))
    group = Window.partitionBy("batch_id", "asin")
    number = metadata_number(F.col("metadataid"))
    columns = ["metadataid", "batch_id", "asin"]
    losing = (distinct.filter(F.col("asin").isNotNull()).select(*columns)
              .withColumn("_winner", F.max(number).over(group)).filter(number != F.col("_winner"))
              .select(*columns, F.lit("duplicate_asin").alias("reason")))
    return losing.unionByName(distinct.filter(F.col("asin").isNull())
                              .select(*columns, F.lit("null_asin").alias("reason")))


def standardize_products(staged: DataFrame, batches: DataFrame) -> DataFrame:
    """The per-batch standardized product view the dimension is loaded from.

    One row per (batch_id, asin): defaults already applied by staging, a
    non-negative price with NULL as 0.0, the batch's load time and an MD5
    of the staged attributes.
    """
    c = F.col
    latest = latest_record_per_product(staged.select(*DIMENSION_SOURCE_COLUMNS))
    schedule = F.broadcast(batches.select("batch_id", c("loaded_at").alias("dw_ingest_timestamp")))
    return (latest.join(schedule, "batch_id", "left")
            .select(
                "batch_id", "asin", "title",
                F.coalesce(F.abs(c("price")), F.lit(0.0)).alias("price"),
                c("imurl").alias("image_url"),
                "brand",
                c("categories").alias("category"),
                "dw_ingest_timestamp",
                X.row_hash(c("title"), X.price_text(c("price")), c("imurl"), c("brand"),
                           c("categories")).alias("m_hash")))


def exact_duplicate_lines(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Export lines delivered two or more times, for both exports."""
    def dups(df, table, line_id):
        return (df.groupBy(line_id).agg(F.count(F.lit(1)).alias("copies"),
                                        F.first("batch_id").alias("batch_id"))
                .filter(F.col("copies") >= 2)
                .select(F.lit(table).alias("table_name"),
                        F.col(line_id).cast("string").alias("line_id"), "batch_id", "copies"))
    return dups(reviews, "review_export", "row_index").unionByName(
        dups(products, "product_export", "metadataid"))
