"""Streaming staging and landing give what the batch jobs give, however a batch is split."""

from collections import Counter

import pytest
from conftest import folder
from helpers import rows_of
from pyspark.sql import functions as F

from revstar import schemas
from revstar.operators import staging as S
from revstar.plans.warehouse import Warehouse
from revstar.sources.store import TableStore
from revstar.sources.tables import read_exports
from revstar.streaming import loader as L
from revstar.streaming import staging as SS


@pytest.fixture(scope="module")
def reviews(spark):
    return read_exports(spark, folder("odd")).reviews.filter("batch_id <= 3").cache()


def _deliver(reviews, source, batch, parts):
    """Copies of a line go to different deliveries."""
    rows = reviews.filter(F.col("batch_id") == batch).withColumn("_part", F.monotonically_increasing_id() % parts).cache()
    for p in range(parts):
        rows.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{source}/b{batch}-{p}")


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_any_number_of_micro_batches(spark, reviews, tmp_path, parts):
    for batch in (1, 2, 3):
        _deliver(reviews, f"{tmp_path}/in", batch, parts)
        stream = SS.review_stream(spark, f"{tmp_path}/in/*", files_per_trigger=1)
        for query in SS.start_staging(stream, f"{tmp_path}/staged", f"{tmp_path}/bad", f"{tmp_path}/checkpoint"):
            query.awaitTermination()
    staged, bad = S.split_reviews(reviews)
    columns = [f.name for f in schemas.STAGED_REVIEWS.fields]
    assert Counter(rows_of(spark.read.parquet(f"{tmp_path}/staged"), columns)) == Counter(rows_of(staged, columns))
    assert Counter(rows_of(spark.read.parquet(f"{tmp_path}/bad"), bad.columns)) == Counter(rows_of(bad))


def test_replay_after_a_crash_lands_everything_once(spark, reviews, tmp_path):
    _deliver(reviews, f"{tmp_path}/in", 1, 2)
    landing = f"{tmp_path}/landing"
    store = TableStore(spark, landing)
    store.write(reviews.limit(3), "lines", 0)                                  # half-written: no commit
    store.commit(1, {"lines": store.write(reviews.limit(5), "lines", 1)})      # written, but the stream didn't note it
    L.land(SS.review_stream(spark, f"{tmp_path}/in/*", 1), landing, f"{tmp_path}/checkpoint").awaitTermination()
    folders = L.landed_folders(spark, landing)
    assert set(folders) == {1}
    got = L.landed(spark, folders, schemas.REVIEW_EXPORT, 1)
    assert Counter(rows_of(got)) == Counter(rows_of(reviews.filter("batch_id = 1")))
    assert L.landed_folders(spark, f"{tmp_path}/nothing") == {}
    assert L.landed(spark, folders, schemas.REVIEW_EXPORT, 2).count() == 0


def test_batches_are_applied_once_complete(spark, tmp_path):
    exports, root = read_exports(spark, folder("odd")), f"{tmp_path}/store"
    for name, lines, stream in (("r", exports.reviews, SS.review_stream), ("p", exports.products, SS.product_stream)):
        for batch in (1, 2):
            _deliver(lines, f"{tmp_path}/{name}", batch, 1)
        L.land(stream(spark, f"{tmp_path}/{name}/*", 1), f"{tmp_path}/land-{name}", f"{tmp_path}/cp-{name}").awaitTermination()
    apply = lambda ended: L.apply_complete_batches(spark, f"{tmp_path}/land-r", f"{tmp_path}/land-p", exports.batches, root, ended)
    assert apply(False).last_committed() == 1
    store, whole = apply(True), Warehouse(exports, through=2)
    assert store.last_committed() == 2
    for table, want in (("fact", whole.fact), ("product_dim", whole.product_dim)):
        assert Counter(rows_of(store.read(table), want.columns)) == Counter(rows_of(want))


def test_state_partitions_follow_the_cores(spark, reviews, tmp_path):
    """A session that shuffles into many partitions doesn't make every micro-batch commit as many."""
    _deliver(reviews, f"{tmp_path}/in", 1, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        for query in SS.start_staging(SS.review_stream(spark, f"{tmp_path}/in/*"), f"{tmp_path}/staged", f"{tmp_path}/bad",
                                      f"{tmp_path}/checkpoint"):
            query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for sink in ("staged", "quarantine"):
        partitions = list((tmp_path / "checkpoint" / sink / "state" / "0").glob("[0-9]*"))
        assert len(partitions) == 2 * spark.sparkContext.defaultParallelism


def test_no_micro_batch_without_rows(spark, reviews, tmp_path):
    """The watermark moves with every load, which alone is no reason for a micro-batch."""
    for batch in (1, 2, 3):
        _deliver(reviews, f"{tmp_path}/in", batch, 1)
        query = SS.start_sink(SS.quarantine_stream(SS.review_stream(spark, f"{tmp_path}/in/*")), f"{tmp_path}/bad", f"{tmp_path}/checkpoint")
        query.awaitTermination()
    assert sorted(f.name for f in (tmp_path / "checkpoint/commits").iterdir() if f.name.isdigit()) == ["0", "1", "2"]
    assert Counter(rows_of(spark.read.parquet(f"{tmp_path}/bad"))) == Counter(rows_of(S.review_validation_errors(reviews)))
