"""Read the three raw export tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import apply_settings


@dataclass(frozen=True)
class RawExports:
    """The raw review export, product export and load schedule."""

    reviews: DataFrame
    products: DataFrame
    batches: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, folder: str) -> RawExports:
    """Bind the export tables by name and check their columns.

    Selecting the declared columns by name keeps the scans pruned to what
    each job reads and fails early if an export lost a column.
    """
    apply_settings(spark)
    return RawExports(
        reviews=_pick(spark, folder, "review_export", schemas.REVIEW_EXPORT),
        products=_pick(spark, folder, "product_export", schemas.PRODUCT_EXPORT),
        batches=_pick(spark, folder, "load_batches", schemas.LOAD_BATCHES),
    )


def read_products(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Another table of product records, such as the outside sellers'."""
    return _pick(spark, folder, name, schemas.PRODUCT_EXPORT)


def _pick(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    df = read_table(spark, folder, name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
