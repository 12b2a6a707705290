"""The star schema as lazily built DataFrames over the raw exports.

``Warehouse`` wires the operators together once: staging, the date and
product dimensions and the review fact, each as the final state after
applying the export's batches in order. Nothing is computed until a report
or a writer asks for it, so Catalyst sees the whole plan and prunes what a
report does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..operators import staging as S
from ..operators import star
from ..sources.tables import RawExports, read_exports


class Warehouse:
    """Final tables of a full rebuild from ``exports``, optionally only
    through batch ``through`` (the state right after that batch)."""

    def __init__(self, exports: RawExports, through: int | None = None,
                 null_safe: bool = False):
        if through is not None:
            keep = F.col("batch_id") <= through
            exports = RawExports(exports.reviews.filter(keep), exports.products.filter(keep),
                                 exports.batches.filter(keep))
        self.exports = exports
        self.through = through
        self.null_safe = null_safe

    @classmethod
    def read(cls, spark: SparkSession, folder: str, **kw) -> "Warehouse":
        return cls(read_exports(spark, folder), **kw)

    # staging -------------------------------------------------------------
    @cached_property
    def staged_reviews(self) -> DataFrame:
        return S.stage_reviews(self.exports.reviews)

    @cached_property
    def review_quarantine(self) -> DataFrame:
        return S.review_validation_errors(self.exports.reviews)

    @cached_property
    def cleaned_products(self) -> DataFrame:
        return S.clean_product_metadata(self.exports.products)

    @cached_property
    def staged_products(self) -> DataFrame:
        return S.stage_product_metadata(self.cleaned_products)

    @cached_property
    def standardized_products(self) -> DataFrame:
        return S.standardize_products(self.staged_products, self.exports.batches)

    # dimensions and fact ---------------------------------------------------
    @cached_property
    def first_batch(self) -> int:
        """The batch the dimension is bulk-loaded from: the schedule's first."""
        return self.exports.batches.agg(F.min("batch_id")).first()[0]

    @cached_property
    def date_dim(self) -> DataFrame:
        return star.build_date_dim(self.staged_reviews)

    @cached_property
    def dimension_events(self) -> DataFrame:
        return M.dimension_events(self.staged_products, self.exports.batches, self.first_batch)

    @cached_property
    def product_dim(self) -> DataFrame:
        return M.replay_scd2(self.dimension_events, self.null_safe)

    @cached_property
    def fact_by_batch(self) -> DataFrame:
        return star.fact_rows_by_batch(self.staged_reviews, self.exports.batches)

    @cached_property
    def fact_with_batch(self) -> DataFrame:
        return star.replay_fact_upsert(self.fact_by_batch)

    @cached_property
    def fact(self) -> DataFrame:
        return self.fact_with_batch.select(*star.FACT_COLUMNS)

    @cached_property
    def current_reviews(self) -> DataFrame:
        return star.current_reviews(self.staged_reviews)

    @cached_property
    def current_products(self) -> DataFrame:
        return self.product_dim.filter(F.col("is_current"))
