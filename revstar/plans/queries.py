"""Named jobs over a folder of exports: each takes (spark, folder) and returns
a DataFrame. Parameters that a job needs (a batch, an instant) have defaults
and can be passed by keyword."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..operators import analytics as A
from ..operators import metrics as R
from ..operators import graph as G
from ..operators import models as ML
from ..operators import quality as Q
from ..operators import recommend as REC
from ..operators import similarity as SIM
from ..operators import staging as S
from ..operators import star
from ..operators.contract import enforce_not_null
from ..schemas import NOT_NULL, PRODUCT_DIM, REVIEW_FACT, TRACKED_PRODUCT_COLUMNS
from ..session import apply_settings, scratch_path, shared_root, stored
from ..sources import csv as C
from ..sources.store import TableStore, write_table
from ..sources.tables import RawExports, read_exports, read_products
from . import corrections as CR
from . import pipeline as P
from . import upkeep as U
from .warehouse import Warehouse

DIM_COLUMNS = [f.name for f in PRODUCT_DIM.fields]
UNMAPPED = "Not Mapped"
# Temporary views under which the two monthly reports are published.
CATEGORY_VIEW, BRAND_VIEW = "monthly_category_rating", "monthly_brand_rating"


def _wh(spark: SparkSession, folder: str, **kw) -> Warehouse:
    return Warehouse.read(spark, folder, **kw)


def _written(df: DataFrame, name: str, contract: str | None = None) -> DataFrame:
    """Write a job's table and return it as read back; with a contract, a NULL in
    one of its required columns fails the write."""
    return stored(enforce_not_null(df, NOT_NULL[contract], name) if contract else df, name)


def _published(df: DataFrame, view: str) -> DataFrame:
    """Publish a report as a temporary view, which computes it when read."""
    df.createOrReplaceTempView(view)
    return df


# ------------------------------------------------------------------ staging


def stage_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Typed review rows: repeated lines once, votes parsed, ratings rounded. Failing lines are written apart."""
    wh = _wh(spark, folder)
    _written(wh.review_quarantine, "review_quarantine")
    return _written(wh.staged_reviews, "staged_reviews", "stage_reviews")


def review_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines staging rejects, with the first rule each fails."""
    return _written(_wh(spark, folder).review_quarantine, "review_quarantine")


def product_missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Product records with missing-value tokens turned into NULL."""
    return S.product_missing_tokens(read_exports(spark, folder).products)


def clean_product_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Product records with the first category, scrubbed text and normalised lists."""
    return _wh(spark, folder).cleaned_products


def stage_product_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product records with 'Not Mapped' defaults and a numeric price. Records without a product id are written apart."""
    _written(_wh(spark, folder).cleaned_products.filter("asin IS NULL"), "product_quarantine")
    return _written(_wh(spark, folder).staged_products, "staged_products", "stage_product_metadata")


def product_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Product records that cannot enter the dimension, with the reason."""
    return _written(S.product_validation_errors(read_exports(spark, folder).products), "product_quarantine")


def standardize_products(spark: SparkSession, folder: str) -> DataFrame:
    """One standardized record per product and batch, with load time and hash."""
    return _wh(spark, folder).standardized_products


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines delivered more than once, in both exports."""
    ex = read_exports(spark, folder)
    return S.exact_duplicate_lines(ex.reviews, ex.products)


def profile_review_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review export column: type, row count, non-NULL count."""
    return Q.profile_columns(read_exports(spark, folder).reviews)


def lookup_product_records(spark: SparkSession, folder: str, asin: str | None = None) -> DataFrame:
    """Every raw metadata record of one product (by default the most reviewed one)."""
    ex = read_exports(spark, folder)
    if asin is None:
        top = (ex.reviews.filter(F.col("asin").isNotNull()).groupBy("asin").count()
               .orderBy(F.desc("count"), F.asc("asin")).limit(1))
        hit = ex.products.join(F.broadcast(top.select("asin")), "asin", "left_semi")
        return hit.select(*ex.products.columns)
    return ex.products.filter(F.col("asin") == asin)


def union_review_batches(spark: SparkSession, folder: str, first: int = 2,
                         second: int = 3) -> DataFrame:
    """Bag union of two review export batches, repeats kept."""
    r = read_exports(spark, folder).reviews
    return r.filter(F.col("batch_id") == first).unionByName(r.filter(F.col("batch_id") == second))


# ------------------------------------------------------------------ dimensions


def date_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension after inserting every batch's unseen review dates."""
    return _written(_wh(spark, folder).date_dim, "date_dim", "date_dim")


def product_dimension_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension bulk-loaded from the first batch."""
    wh = _wh(spark, folder)
    first = wh.first_batch
    staged = wh.staged_products.filter(F.col("batch_id") == first)
    rows = M.initial_load_rows(staged)
    dim = (rows.join(star.schedule(wh.exports.batches), "batch_id")
            .select("asin", *TRACKED_PRODUCT_COLUMNS, F.col("loaded_at").alias("start_date"),
                    M.X.open_end().alias("end_date"),
                    F.lit(True).alias("is_current")))
    return _written(dim, "product_dim", "product_dim")


def product_dimension_scd2_load(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 product dimension after all batches."""
    return _written(_wh(spark, folder).product_dim, "product_dim", "product_dim")


def product_dimension_scd2_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 product dimension with null-safe change detection."""
    return _written(_wh(spark, folder, null_safe=True).product_dim, "product_dim", "product_dim")


def product_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's version with the greatest start time."""
    return M.latest_version(_wh(spark, folder).product_dim)


def product_dimension_as_of(spark: SparkSession, folder: str,
                            instant: dt.datetime = dt.datetime(2016, 3, 15)) -> DataFrame:
    """The version of each product valid at an instant."""
    return M.as_of(_wh(spark, folder).product_dim, instant)


def new_products_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Products a later batch brings that no earlier batch had."""
    wh = _wh(spark, folder)
    return A.first_appearances(wh.standardized_products, wh.first_batch)


def changed_products_in_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per later batch, current versions the snapshot changes and which attributes."""
    wh = _wh(spark, folder)
    return A.changed_in_batch(wh.product_dim, wh.standardized_products, wh.first_batch)


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: versions, first and current start, distinct prices and categories."""
    return A.version_history(_wh(spark, folder).product_dim)


def price_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every price change between consecutive versions of a product."""
    return A.price_changes(_wh(spark, folder).product_dim)


def brand_variant_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Brands spelled several ways among current products."""
    return A.brand_variants(_wh(spark, folder).current_products)


# ------------------------------------------------------------------ facts


def review_fact_build(spark: SparkSession, folder: str, batch: int = 1) -> DataFrame:
    """Fact rows one batch builds. Staged reviews that it rejects are written apart, with the reason."""
    wh = _wh(spark, folder)
    _written(star.rejected_fact_rows(wh.staged_reviews.filter(F.col("batch_id") == batch)), "rejected_fact_rows")
    return _written(star.review_fact_build(wh.staged_reviews, wh.exports.batches, batch), "fact_rows", "review_fact")


def rejected_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Staged reviews that no fact row holds, with the reason."""
    return _written(star.rejected_fact_rows(_wh(spark, folder).staged_reviews), "rejected_fact_rows")


def _fact_by_loads(spark: SparkSession, folder: str, root: str | None) -> TableStore:
    """A stored fact table, kept by day, into which the batches were merged one by one."""
    wh = _wh(spark, folder)
    store = TableStore(spark, root or scratch_path(spark, "fact-days"))
    rows = stored(wh.fact_by_batch, "fact-by-batch")
    parts = store.parts()
    for batch, _ in P.schedule_rows(wh.exports.batches):
        of_batch = rows.filter(F.col("batch_id") == batch).select(*star.FACT_COLUMNS)
        parts["fact"], changes, _ = U.merge_fact_days(store, of_batch, batch, parts["fact"])
        store.commit(batch, {"fact_changes": changes}, parts)
    return store


def fact_merge_touched_days(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge all batches into a fact table kept by day; what each did to the days it touched."""
    return spark.read.parquet(*_fact_by_loads(spark, folder, root).latest_paths("fact_changes"))


def fact_partition_compaction(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Pack the small files that loads left in the days of the fact table; files before and after."""
    return CR.compact_fact(_fact_by_loads(spark, folder, root))


def reviewer_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer with corrected reviews: mean ratings before and after, and the drift."""
    return A.rating_drift(_wh(spark, folder).fact_by_batch)


def review_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The review fact table after upserting every batch in order, written by day."""
    path = scratch_path(spark, "fact")
    write_table(enforce_not_null(_wh(spark, folder).fact, NOT_NULL["review_fact"], "fact"), path, "date_value", "asin")
    return spark.read.schema(REVIEW_FACT).parquet(path).select(*star.FACT_COLUMNS)


def review_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys delivered in more than one batch, first and standing rating."""
    return A.corrections(_wh(spark, folder).fact_by_batch)


def late_reviews_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews arriving long after their day, per batch and month."""
    wh = _wh(spark, folder)
    return A.late_reviews(wh.staged_reviews, wh.exports.batches)


# ------------------------------------------------------------------ reports


def monthly_rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean rating and reviews per current product category."""
    wh = _wh(spark, folder)
    return _published(R.monthly_rating(wh.fact, wh.product_dim, "category"), CATEGORY_VIEW)


def monthly_rating_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean rating and reviews per current brand."""
    wh = _wh(spark, folder)
    return _published(R.monthly_rating(wh.fact, wh.product_dim, "brand"), BRAND_VIEW)


def monthly_fact_rows_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The category report counting fact rows instead of reviews."""
    wh = _wh(spark, folder)
    return R.monthly_rating(wh.fact, wh.product_dim, "category", count_rows=True)


def monthly_rating_by_category_as_of_batch(spark: SparkSession, folder: str,
                                           batch: int = 3) -> DataFrame:
    """The category report as it stood right after a given batch."""
    wh = _wh(spark, folder, through=batch)
    return R.monthly_rating(wh.fact, wh.product_dim, "category")


def report_changes_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of the category report that each load changed, before and after."""
    wh = _wh(spark, folder)
    return R.report_changes(wh.fact_by_batch, wh.product_dim, wh.exports.batches, "category")


def weighted_monthly_rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category report weighting each fact row by its review count."""
    wh = _wh(spark, folder)
    return R.weighted_monthly_rating(wh.fact, wh.product_dim, "category")


def top_brand_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of the two real brands present in the most months."""
    return R.top_trends(R.exclude_placeholders(monthly_rating_by_brand(spark, folder)), "brand")


def top_category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series of the two categories present in the most months."""
    metrics = monthly_rating_by_category(spark, folder)
    return R.top_trends(metrics.filter(F.col("category").isNotNull()), "category")


def brand_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Months present per brand in the brand report."""
    return R.value_counts(monthly_rating_by_brand(spark, folder), "brand")


def monthly_rating_change_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month rating change per category."""
    return R.monthly_rating_change(monthly_rating_by_category(spark, folder), "category")


def rolling_three_month_rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month rolling rating and reviews per category."""
    return R.rolling_rating(monthly_rating_by_category(spark, folder), "category", 3)


def category_review_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its month's reviews."""
    return R.review_share(monthly_rating_by_category(spark, folder), "category")


def brand_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The three most reviewed real brands of each month (ties share a rank)."""
    return R.rank_within_month(R.exclude_placeholders(monthly_rating_by_brand(spark, folder)),
                               "brand", 3)


# ------------------------------------------------------------------ current reviews


def rating_distribution_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Current ratings per category and star value."""
    wh = _wh(spark, folder)
    return A.rating_distribution(wh.current_reviews, wh.current_products)


def helpful_vote_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Share of helpful votes on current reviews per category."""
    wh = _wh(spark, folder)
    return A.helpful_ratio(wh.current_reviews, wh.current_products)


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: current reviews, products, date range, mean rating."""
    return A.reviewer_activity(_wh(spark, folder).current_reviews)


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: current reviews, mean rating, dates and current attributes."""
    wh = _wh(spark, folder)
    return A.product_summary(wh.current_reviews, wh.current_products)


def complaint_words_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the words that set poor reviews apart from good ones."""
    wh = _wh(spark, folder)
    return A.complaint_words(wh.staged_reviews, wh.current_reviews, wh.current_products)


def co_reviewed_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten others that most of its reviewers reviewed too."""
    return A.co_reviewed(_wh(spark, folder).current_reviews)


def recommended_products(spark: SparkSession, folder: str, train_through: int = 5) -> DataFrame:
    """For each reviewer of the early batches, the ten products that it is likeliest to review next."""
    return REC.recommend(_wh(spark, folder, through=train_through).current_reviews)


def rating_by_product_version(spark: SparkSession, folder: str) -> DataFrame:
    """How reviewers rated each product under each of its versions."""
    wh = _wh(spark, folder)
    return A.version_ratings(wh.current_reviews, wh.product_dim)


# ------------------------------------------------------------------ checks


def distinct_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reviewer and metadata ids, raw against staged; mismatches only."""
    wh = _wh(spark, folder)
    return Q.distinct_count_check(wh.exports, wh.staged_reviews, wh.staged_products)


def row_count_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dropped by staging, for both exports."""
    wh = _wh(spark, folder)
    return Q.row_count_difference(wh.exports, wh.staged_reviews, wh.staged_products)


def null_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows missing a reviewer or product id, before and after staging."""
    wh = _wh(spark, folder)
    return Q.null_key_count(wh.exports.reviews, wh.staged_reviews)


def orphan_fact_products(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose product has no dimension version."""
    wh = _wh(spark, folder)
    return Q.check_orphans(wh.fact, wh.product_dim)


def orphan_reviews_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orphan fact volume and how much of it is a case mismatch."""
    wh = _wh(spark, folder)
    return Q.orphans_by_month(wh.fact, wh.product_dim)


def rating_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged reviews rated outside 1 to 5."""
    return Q.check_range(_wh(spark, folder).staged_reviews)


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids held by several staged records of one batch."""
    return Q.duplicate_products(_wh(spark, folder).staged_products)


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Review lines with a NULL in a column the star schema requires."""
    return Q.not_null_violations(read_exports(spark, folder).reviews)


def reviewers_lost_in_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewer ids whose every line staging rejected."""
    wh = _wh(spark, folder)
    return Q.except_distinct(wh.exports.reviews, wh.staged_reviews, "reviewerID")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All checks, one line each with its failing count."""
    return _written(Q.quality_report(_wh(spark, folder)), "quality_report")


# ------------------------------------------------------------------ load runs


def full_refresh_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild every table from the exports into a store; return the category report."""
    root = root or scratch_path(spark, "full-refresh")
    store = P.full_refresh(spark, read_exports(spark, folder), root)
    return R.order_metrics(store.read("metrics_category"), "category")


def incremental_batch_load(spark: SparkSession, folder: str, batch: int = 4,
                           root: str | None = None) -> DataFrame:
    """Load one batch onto the stored state of the earlier batches; return the fact."""
    root = root or scratch_path(spark, "incremental")
    exports = read_exports(spark, folder)
    store = TableStore(spark, root)
    if store.last_committed() is None and batch > 1:
        earlier = F.col("batch_id") < batch
        P.full_refresh(spark, RawExports(exports.reviews.filter(earlier),
                                         exports.products.filter(earlier),
                                         exports.batches.filter(earlier)), root)
    loaded_at = dict(P.schedule_rows(exports.batches))[batch]
    P.load_batch(store, exports, batch, loaded_at)
    return store.read("fact", columns=star.FACT_COLUMNS)


def rerun_batch_idempotent(spark: SparkSession, folder: str, batch: int = 4,
                           root: str | None = None) -> DataFrame:
    """Load batches up to ``batch``, load that batch again; return the product dimension."""
    root = root or scratch_path(spark, "rerun")
    exports = read_exports(spark, folder)
    P.run_loads(spark, exports, root, through=batch)
    return P.rerun_last_batch(spark, exports, root).read("product_dim")


def monthly_report_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all batches one by one, reports included; the report months that each batch touched."""
    store = P.run_loads(spark, read_exports(spark, folder), root or scratch_path(spark, "reports"))
    return spark.read.parquet(*store.latest_paths("report_changes"))


def product_dimension_partial_write(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Apply each product snapshot to the stored dimension; versions opened and closed, and groups written."""
    wh = _wh(spark, folder)
    store, first = TableStore(spark, root or scratch_path(spark, "products")), wh.first_batch
    staged = stored(wh.staged_products.select(*S.DIMENSION_SOURCE_COLUMNS), "staged-products")
    initial, later = M.initial_load_rows(staged), S.standardize_products(staged, wh.exports.batches)
    state = store.parts()
    for batch, loaded_at in P.schedule_rows(wh.exports.batches):
        source = (initial if batch == first else later).filter(F.col("batch_id") == batch)
        state["product_dim"], changes = U.merge_products(store, source, loaded_at, batch, state["product_dim"])
        report = changes.agg(F.count(F.lit(1)).alias("versions_opened"), F.count("old").alias("versions_closed"),
                             F.countDistinct("product_group").alias("groups_written"))
        report = report.select(F.lit(batch).cast("bigint").alias("batch_id"), "*",
                               F.lit(U.PRODUCT_GROUPS).cast("bigint").alias("groups_total"))
        store.commit(batch, {"group_changes": store.write(report, "group_changes", batch)}, state)
    return spark.read.parquet(*store.latest_paths("group_changes"))


def withdraw_batch(spark: SparkSession, folder: str, batch: int = 4, root: str | None = None) -> DataFrame:
    """Take a faulty batch out of tables that hold it and later ones; the fact table afterwards."""
    exports = read_exports(spark, folder)
    store = P.full_refresh(spark, exports, root or scratch_path(spark, "withdrawal"))
    CR.withdraw_batch(store, exports.batches, batch)
    return store.read("fact", columns=star.FACT_COLUMNS)


def late_batch_load(spark: SparkSession, folder: str, batch: int = 4, root: str | None = None) -> DataFrame:
    """Load a batch into tables that hold all others; the product dimension afterwards."""
    exports, others = read_exports(spark, folder), F.col("batch_id") != batch
    store = P.full_refresh(spark, RawExports(exports.reviews.filter(others), exports.products.filter(others),
                                             exports.batches.filter(others)), root or scratch_path(spark, "late"))
    CR.load_late_batch(store, exports, batch)
    return store.read("product_dim", columns=DIM_COLUMNS)


def reviewer_erasure(spark: SparkSession, folder: str, inactive_since: str = "2013-01-01",
                     root: str | None = None) -> DataFrame:
    """Erase reviewers without a review since a day from all stored tables; the fact table afterwards."""
    exports = read_exports(spark, folder)
    store = P.full_refresh(spark, exports, root or scratch_path(spark, "erasure"))
    recent = F.max(F.coalesce(F.col("reviewDate") >= F.lit(inactive_since).cast("date"), F.lit(False)))
    inactive = store.read("staged_reviews").groupBy("reviewerID").agg(recent.alias("_recent")).filter("NOT _recent")
    CR.erase_reviewers(store, inactive, exports.reviews)
    return store.read("fact", columns=star.FACT_COLUMNS)


def orphan_review_repair(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Find the products of orphan reviews at outside sellers or by mending their ids' case; the category report afterwards."""
    exports = read_exports(spark, folder)
    store = P.full_refresh(spark, exports, root or scratch_path(spark, "repair"))
    _written(CR.repair_orphans(store, read_products(spark, folder, "seller_export"), exports.batches), "unknown_products")
    return R.order_metrics(store.read("metrics_category"), "category")


def partitioned_review_fact_write(spark: SparkSession, folder: str,
                                  path: str | None = None) -> DataFrame:
    """Write the fact partitioned by day and clustered by product; rows per partition."""
    path = path or scratch_path(spark, "fact-by-day")
    apply_settings(spark)
    write_table(_wh(spark, folder).fact, path, partition_by="date_value", cluster_by="asin")
    return (spark.read.parquet(path).groupBy("date_value")
            .agg(F.count(F.lit(1)).alias("row_count")))


def batch_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: lines arrived, staged, quarantined; fact keys and versions added or changed."""
    return A.batch_summary(_wh(spark, folder))


def metrics_csv_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the category report as CSV with a header and read it back."""
    path = path or scratch_path(spark, "metrics-csv")
    report = monthly_rating_by_category(spark, folder)
    C.write_csv(report, path)
    return C.read_csv_typed(spark, path, report.schema)


# ------------------------------------------------------------------ approximate and similarity


def near_duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of staged reviews whose texts are near copies."""
    pairs = SIM.near_duplicate_pairs(_wh(spark, folder).staged_reviews, "row_index", "reviewText")
    return pairs.select(F.col("id_a").alias("row_index_a"), F.col("id_b").alias("row_index_b"),
                        "jaccard")


# ------------------------------------------------------------------ product graph


def related_product_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the also-bought graph."""
    edges, nodes = G.also_bought_edges(read_exports(spark, folder).products)
    return G.connected_components(edges, nodes)


def related_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank over the directed also-bought graph."""
    edges, nodes = G.also_bought_edges(read_exports(spark, folder).products)
    return G.pagerank(edges, nodes)


# ------------------------------------------------------------------ models


def rating_from_text_model(spark: SparkSession, folder: str, train_through: int = 5) -> DataFrame:
    """Train on current reviews of early batches, predict ratings of later ones."""
    shared_root(spark)
    cur = (_wh(spark, folder).current_reviews.filter(F.col("overall").between(1, 5))
           .select("row_index", "batch_id", "reviewText", "summary", "overall").checkpoint())
    model = ML.rating_model(cur.filter(F.col("batch_id") <= train_through))
    return ML.predict_ratings(model, cur.filter(F.col("batch_id") > train_through))


def category_from_title_model(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a top category for current products whose category is 'Not Mapped'."""
    wh = _wh(spark, folder)
    latest = (wh.staged_products.groupBy("asin")
              .agg(F.max_by("description", F.struct("batch_id", S.metadata_number(F.col("metadataid"))))
                   .alias("description")))
    shared_root(spark)
    products = wh.current_products.join(latest, "asin", "left").checkpoint()
    known = products.filter(F.col("category") != "Not Mapped")
    model = ML.category_model(known)
    return ML.predict_categories(model, products.filter(F.col("category") == "Not Mapped"))


def product_category_backfill(spark: SparkSession, folder: str, through: int = 6) -> DataFrame:
    """Give sellers' products without a category a confident suggestion, as new versions from the next day on."""
    exports = read_exports(spark, folder)
    wh = Warehouse(RawExports(exports.reviews, read_products(spark, folder, "seller_export"), exports.batches), through=through)
    dim = stored(wh.product_dim, "seller-dim")
    latest = (wh.staged_products.groupBy("asin")
              .agg(F.max_by("description", F.struct("batch_id", S.metadata_number(F.col("metadataid")))).alias("description")))
    products = stored(dim.filter("is_current").join(latest, "asin", "left"), "seller-products")
    suggested = ML.confident_categories(products.filter(F.col("category") != UNMAPPED), products.filter(F.col("category") == UNMAPPED))
    loaded_at = F.lit(dict(P.schedule_rows(exports.batches))[through]).cast("timestamp")
    return _written(M.relabel_versions(dim, suggested, loaded_at + F.expr("INTERVAL 1 DAY")),
                    "product_dim", "product_dim")
