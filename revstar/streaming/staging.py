"""Continuous staging of review export lines.

Lines arrive in batch order. The batch id is used as event time with one second
a batch. A watermark of one batch keeps a batch's line ids until the next batch
but one arrives, so a batch may come in any number of micro-batches: copies of a
line (always in one batch) are dropped and no line counts as late, while the
state stays two batches big.
Valid and failing lines go to two Parquet sinks; the file sink's commit log
and the checkpoint make each exactly-once across restarts. Copies of a line are
identical, so each sink's stream keeps only its own lines before it drops copies,
and the state for failing lines stays as small as their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import staging as S


def export_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet export files as a stream, picked up in arrival order."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def review_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return export_stream(spark, path, schemas.REVIEW_EXPORT, files_per_trigger)


def product_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return export_stream(spark, path, schemas.PRODUCT_EXPORT, files_per_trigger)


def distinct_lines(stream: DataFrame, line_id: str = "row_index") -> DataFrame:
    """Drop repeated lines; a batch's state is released after the batch that follows it."""
    return (stream.withColumn("_event", F.timestamp_seconds(F.col("batch_id")))
            .withWatermark("_event", "1 second")
            .dropDuplicatesWithinWatermark([line_id]))


def staged_review_stream(stream: DataFrame) -> DataFrame:
    """Typed rows of lines that pass validation."""
    return S.typed_reviews(distinct_lines(stream.filter(S.review_failure().isNull())))


def quarantine_stream(stream: DataFrame) -> DataFrame:
    """Failing lines with their first failed rule."""
    failing = (stream.select("row_index", "batch_id", S.review_failure().alias("reason"))
               .filter(F.col("reason").isNotNull()))
    return distinct_lines(failing).drop("_event")


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Start streams with two state partitions a core, or fewer if the session shuffles into fewer,
    and without micro-batches that hold no rows.

    Every micro-batch opens and commits each partition of the state, however little
    arrived, and adaptive execution can't merge them. A stream keeps the number
    that its checkpoint began with. A micro-batch without rows would only release old
    state, which the next one with rows does as well.
    """
    partitions, empty = "spark.sql.shuffle.partitions", "spark.sql.streaming.noDataMicroBatches.enabled"
    before = {name: spark.conf.get(name) for name in (partitions, empty)}
    spark.conf.set(partitions, str(min(int(before[partitions]), 2 * spark.sparkContext.defaultParallelism)))
    spark.conf.set(empty, "false")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def start_sink(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
               name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, exactly once."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_settings(df.sparkSession):
        return writer.start()


def start_staging(stream: DataFrame, staged_sink: str, quarantine_sink: str,
                  checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Staged rows to one sink, quarantined lines to another."""
    return [start_sink(staged_review_stream(stream), staged_sink, f"{checkpoint}/staged", available_now),
            start_sink(quarantine_stream(stream), quarantine_sink, f"{checkpoint}/quarantine",
                       available_now)]


def date_dimension_stream(staged: DataFrame) -> DataFrame:
    """Each review date once, with its calendar parts.

    The de-duplication state holds one entry per calendar day that has
    reviews, so it is bounded by the calendar, not by the review volume.
    """
    from ..functions import date_parts
    days = staged.select(F.col("reviewDate").alias("d")).filter(F.col("d").isNotNull())
    days = days.dropDuplicates(["d"])
    return days.select(*[c.alias(n) for n, c in date_parts(F.col("d")).items()])
