"""revstar: a review star-schema job on Spark.

Raw review and product-catalogue exports go in; typed staging tables, a date
dimension, a type-2 product dimension, an upserted review fact table,
data-quality checks and monthly rating reports come out. Every step is a
DataFrame transformation built from native Spark expressions, so Catalyst
plans it and executors run it; nothing passes whole through the driver.
"""

__version__ = "0.1.0"
