"""Continuous star-schema loads that apply each export batch as a unit.

A batch's records may arrive over several micro-batches, and the type-2
dimension and the fact upsert must see the whole batch at its load time.
So each micro-batch is first landed (written and committed under its epoch id,
of which the latest commit counts and names the batches in it), and a batch is applied with the
ordinary incremental load once it is complete: when a later batch has
arrived in every stream, or when the streams have ended. Applied batches
are the store's commits, so a restart never applies a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from .. import schemas
from ..plans import pipeline as P
from ..sources.store import TableStore
from ..sources.tables import RawExports

#: Entry of a landing commit that lists the export batches in it.
HELD = "batches"


def land(stream: DataFrame, landing: str, checkpoint: str,
         available_now: bool = True) -> StreamingQuery:
    """Write each micro-batch to ``landing`` exactly once.

    A micro-batch goes to a fresh folder and counts once its commit is written.
    When it is replayed after a crash, its latest commit replaces an earlier
    one, and what a crash left half-written is never read.
    """
    store = TableStore(stream.sparkSession, landing)

    def write(batch_df: DataFrame, epoch_id: int) -> None:
        path = store.write(batch_df, "lines", epoch_id)
        # One value for each load in the micro-batch, read back from the written column.
        held = store.spark.read.schema(batch_df.schema).parquet(path).select("batch_id").distinct().collect()
        store.commit(epoch_id, {"lines": path, HELD: ",".join(str(r["batch_id"]) for r in held)})

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_folders(spark: SparkSession, landing: str) -> dict[int, list[str]]:
    """For each export batch, the folders of the micro-batches that hold lines of it."""
    c, folders = F.col, {}
    of = lambda table: F.max_by("path", F.when(c("table") == table, c("committed_at"))).alias(table)
    for row in TableStore(spark, landing).commits().groupBy("batch_id").agg(of("lines"), of(HELD)).orderBy("batch_id").collect():
        for batch in filter(None, row[HELD].split(",")):
            folders.setdefault(int(batch), []).append(row["lines"])
    return folders


def landed(spark: SparkSession, folders: dict[int, list[str]], schema: StructType, batch: int) -> DataFrame:
    """The lines of one export batch that have landed so far."""
    paths = folders.get(batch)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).filter(F.col("batch_id") == batch)


def apply_complete_batches(spark: SparkSession, review_landing: str, product_landing: str,
                           batches: DataFrame, root: str, streams_ended: bool,
                           null_safe: bool = False) -> TableStore:
    """Apply, in order, every landed batch that is complete and not yet applied."""
    reviews, products = landed_folders(spark, review_landing), landed_folders(spark, product_landing)
    newest = [max(folders, default=0) for folders in (reviews, products)]
    store = TableStore(spark, root)
    done = store.last_committed()
    for batch, loaded_at in P.schedule_rows(batches):
        if done is not None and batch <= done:
            continue
        if not (batch < min(newest) or streams_ended and batch <= max(newest)):
            break
        exports = RawExports(landed(spark, reviews, schemas.REVIEW_EXPORT, batch),
                             landed(spark, products, schemas.PRODUCT_EXPORT, batch), batches)
        P.load_batch(store, exports, batch, loaded_at, null_safe)
    return store
