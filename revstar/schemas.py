"""One StructType per table of the star schema and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REVIEW_EXPORT = _struct(
    ("row_index", L), ("reviewerID", S), ("asin", S), ("reviewerName", S),
    ("helpful", S), ("reviewText", S), ("overall", D), ("summary", S),
    ("unixReviewTime", S), ("reviewTime", S), ("batch_id", L))

PRODUCT_EXPORT = _struct(
    ("metadataid", S), ("asin", S), ("salesrank", S), ("imurl", S),
    ("categories", S), ("title", S), ("description", S), ("price", S),
    ("related", S), ("brand", S), ("batch_id", L))

LOAD_BATCHES = _struct(
    ("batch_id", L), ("loaded_at", T.TimestampType()), ("review_file", S),
    ("product_file", S))

STAGED_REVIEWS = _struct(
    ("row_index", L), ("reviewerID", S), ("asin", S), ("reviewerName", S),
    ("helpful", T.ArrayType(L)), ("reviewText", S), ("overall", L),
    ("summary", S), ("unixReviewTime", L), ("reviewDate", T.DateType()),
    ("batch_id", L))

STAGED_METADATA = _struct(
    ("metadataid", S), ("asin", S), ("salesrank", S), ("imurl", S),
    ("categories", S), ("title", S), ("description", S), ("price", D),
    ("related", S), ("brand", S), ("batch_id", L))

DATE_DIM = _struct(
    ("date_id", S), ("date_value", T.DateType()), ("year", L), ("month", L),
    ("year_month", S))

PRODUCT_DIM = _struct(
    ("asin", S), ("title", S), ("price", D), ("image_url", S), ("brand", S),
    ("category", S), ("start_date", T.TimestampType()),
    ("end_date", T.TimestampType()), ("is_current", B))

REVIEW_FACT = _struct(
    ("reviewer_rating_pk", S), ("reviewerID", S), ("asin", S), ("date_id", S),
    ("date_value", T.DateType()), ("unixReviewTime", L), ("average_rating", D),
    ("review_count", L), ("start_date", T.DateType()),
    ("load_timestamp", T.TimestampType()))

REVIEW_QUARANTINE = _struct(("row_index", L), ("batch_id", L), ("reason", S))

REJECTED_FACT_ROWS = _struct(
    ("row_index", L), ("batch_id", L), ("reviewerID", S), ("asin", S),
    ("reviewDate", T.DateType()), ("unixReviewTime", L), ("reason", S))

# Ratings of a product in a month, summed; the monthly reports are built from it.
PRODUCT_MONTHS = _struct(
    ("year_month", S), ("asin", S), ("rating_hundredths", L), ("fact_rows", L),
    ("reviews", L), ("weighted_hundredths", L))

MONTHLY_CATEGORY, MONTHLY_BRAND = (_struct(
    ("year_month", S), (label, S), ("avg_review_rating", D), ("total_reviews", L))
    for label in ("category", "brand"))

# Tables that a store keeps in parts, so that a load writes only what it changes.
STORED = {
    "staged_reviews": STAGED_REVIEWS, "staged_products": STAGED_METADATA,
    "review_quarantine": REVIEW_QUARANTINE, "rejected_fact_rows": REJECTED_FACT_ROWS,
    "fact": REVIEW_FACT, "product_dim": PRODUCT_DIM, "product_months": PRODUCT_MONTHS,
    "metrics_category": MONTHLY_CATEGORY, "metrics_brand": MONTHLY_BRAND,
}

# Tables whose rows may be replaced by rows that are added later, and their key. The column
# tells when a row replaced an earlier one; a key's first row has NULL.
REPLACEABLE = {"fact": "reviewer_rating_pk"}
REPLACED_AT = T.StructField("replaced_at", T.TimestampType())

# Columns each table may never hold NULL in; the writers enforce them.
NOT_NULL = {
    "stage_reviews": ["reviewerID", "asin"],
    "stage_product_metadata": ["metadataid", "asin"],
    "date_dim": ["date_value", "year", "month", "year_month"],
    "product_dim": ["asin", "brand", "category", "start_date", "end_date", "is_current"],
    "review_fact": ["reviewer_rating_pk", "reviewerID", "asin", "date_id", "date_value",
                    "unixReviewTime", "average_rating", "review_count", "start_date"],
}

# Attributes of a product whose change opens a new dimension version, in the
# order change reports list them.
TRACKED_PRODUCT_COLUMNS = ["title", "price", "image_url", "brand", "category"]

# Key of a review fact row, before hashing.
FACT_GRAIN = ["reviewerID", "asin", "reviewDate", "unixReviewTime"]
