"""Load runs: a full rebuild, batch-at-a-time incremental loads and resume.

Both paths write every table to the versioned store and commit per batch.

* ``full_refresh`` rebuilds all tables from the exports in one pass per
  table (the replay operators), which is what a backfill over many batches
  should cost: one shuffle per table, not one join per batch.
* ``load_batch`` applies a single batch to the newest committed state, writing only the
  days, groups of products and report months that it touches (see ``upkeep``).
  ``run_loads`` calls it for every batch after the last commit, which is
  also how an interrupted run resumes.

Each step reads its inputs back from the Parquet it just wrote, so lineage
never grows across batches and a lost executor only repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..operators import quality as Q
from ..operators import staging as S
from ..operators import star
from ..operators.contract import enforce_not_null
from ..schemas import NOT_NULL, STORED
from ..session import stored, together
from ..sources.store import Parts, TableStore
from ..sources.tables import RawExports
from . import upkeep as U

# Tables that hold cumulative state; the others hold one load's output.
STATE_TABLES = ("date_dim", "product_dim", "fact")


def schedule_rows(batches: DataFrame) -> list[tuple[int, object]]:
    """(batch_id, loaded_at) in batch order, loaded_at as text in the session's
    time zone. The schedule has one row per load, so the driver holds it as a
    short list."""
    rows = batches.select("batch_id", F.col("loaded_at").cast("string").alias("loaded_at"))
    return [(r["batch_id"], r["loaded_at"]) for r in rows.orderBy("batch_id").collect()]


def stage_batches(store: TableStore, exports: RawExports, batch: int) -> tuple[dict[str, Parts], str]:
    """Stage export lines and quarantine failing ones, each kept by export batch.

    Returns the new parts of the staged tables and the path of the product quarantine.
    """
    by = ["batch_id"]
    staged, quarantine = S.split_reviews(exports.reviews)
    products = S.stage_product_metadata(S.clean_product_metadata(exports.products))

    def write_reviews() -> dict[str, Parts]:
        parts = store.write_parts(enforce_not_null(staged, NOT_NULL["stage_reviews"], "staged_reviews"), "staged_reviews", batch, by)
        rejected = star.rejected_fact_rows(store.read_parts("staged_reviews", parts))
        return {"staged_reviews": parts, "rejected_fact_rows": store.write_parts(rejected, "rejected_fact_rows", batch, by)}

    parts, failing, records, errors = together(
        write_reviews,
        lambda: store.write_parts(quarantine, "review_quarantine", batch, by),
        lambda: store.write_parts(enforce_not_null(products, NOT_NULL["stage_product_metadata"], "staged_products"),
                                  "staged_products", batch, by),
        lambda: store.write(S.product_validation_errors(exports.products), "product_quarantine", batch))
    return parts | {"review_quarantine": failing, "staged_products": records}, errors


def write_dates(store: TableStore, dates: DataFrame, batch: int) -> str:
    return store.write(enforce_not_null(dates, NOT_NULL["date_dim"], "date_dim").coalesce(1), "date_dim", batch)


def write_quality(store: TableStore, exports: RawExports, staged: dict[str, Parts], state: dict[str, Parts], batch: int) -> str:
    """The checks over the lines just staged, the fact and the dimension."""
    read = lambda table, parts: store.read_parts(table, parts[table])
    report = Q.quality_report_from(exports, *[read(t, staged) for t in ("staged_reviews", "staged_products", "review_quarantine")],
                                   *[read(t, state) for t in ("product_months", "product_dim")])
    return store.write(report, "quality_report", batch)


def full_refresh(spark: SparkSession, exports: RawExports, root: str,
                 null_safe: bool = False) -> TableStore:
    """Rebuild every table from the exports and commit at the last batch."""
    store = TableStore(spark, root)
    schedule = schedule_rows(exports.batches)
    first, last = schedule[0][0], schedule[-1][0]
    staged, quarantine = stage_batches(store, exports, last)
    reviews, products = (store.read_parts(t, staged[t]) for t in ("staged_reviews", "staged_products"))
    versions = M.replay_scd2(M.dimension_events(products, exports.batches, first), null_safe)
    fact = star.replay_fact_upsert(star.fact_rows_by_batch(reviews, exports.batches)).select(*star.FACT_COLUMNS)
    state = {table: {} for table in STORED} | staged | {
        "product_dim": U.write_products(store, versions, last), "fact": U.write_fact_days(store, fact, last)}
    months = {part.removeprefix("date_value=")[:7] for part in state["fact"]}
    nothing = spark.createDataFrame([], "asin string, category boolean, brand boolean")
    state, touched = U.refresh_reports(store, last, state, months, nothing)
    store.commit(last, {"date_dim": write_dates(store, star.build_date_dim(reviews), last), "product_quarantine": quarantine,
                        "report_changes": store.write(touched, "report_changes", last),
                        "quality_report": write_quality(store, exports, staged, state, last)}, state)
    return store


def load_batch(store: TableStore, exports: RawExports, batch: int, loaded_at,
               null_safe: bool = False) -> dict[str, Parts]:
    """Apply one batch to the newest committed state and commit the result, reports included.

    The newest committed batch may be loaded again, which changes nothing: dates are
    insert-only, unchanged products keep their version and an upsert of the same
    rows rewrites the same values. Any other batch than that one or the next
    raises, since a gap or an old batch would leave a wrong state (see ``corrections``
    for a batch that comes late).
    """
    order = [b for b, _ in schedule_rows(exports.batches)]
    done = store.last_committed()
    allowed = order[:1] if done is None else [done, *order[order.index(done) + 1:][:1]]
    if batch not in allowed:
        raise ValueError(f"batch {batch} can't follow batch {done}; load one of {allowed}")
    before, dates = store.parts(), store.read("date_dim")
    in_batch = F.col("batch_id") == batch
    raw = RawExports(exports.reviews.filter(in_batch), exports.products.filter(in_batch), exports.batches)
    staged, quarantine = stage_batches(store, raw, batch)
    reviews, products = (store.read_parts(t, staged[t]) for t in ("staged_reviews", "staged_products"))
    state = {table: parts | staged.get(table, {}) for table, parts in before.items()}

    new_dates = star.build_date_dim(reviews)
    source = M.initial_load_rows(products) if batch == order[0] else S.standardize_products(products, exports.batches)
    (facts, changes, altered), (dimension, versions), date_dim = together(
        lambda: U.merge_fact_days(store, star.review_fact_build(reviews, exports.batches, batch), batch, state["fact"]),
        lambda: U.merge_products(store, source, loaded_at, batch, state["product_dim"], null_safe),
        lambda: write_dates(store, new_dates if dates is None else M.merge_insert_only(dates, new_dates, "date_id"), batch))
    state, touched = U.refresh_reports(store, batch, state | {"fact": facts, "product_dim": dimension}, set(), U.relabelled(versions), altered)
    product_changes, report_changes, quality = together(
        lambda: store.write(versions, "product_changes", batch),
        lambda: store.write(touched, "report_changes", batch),
        lambda: write_quality(store, raw, staged, state, batch))
    store.commit(batch, {"date_dim": date_dim, "product_quarantine": quarantine, "fact_changes": changes,
                         "product_changes": product_changes, "report_changes": report_changes, "quality_report": quality}, state)
    return state


def run_loads(spark: SparkSession, exports: RawExports, root: str, through: int | None = None,
              null_safe: bool = False) -> TableStore:
    """Load every batch after the last committed one, in batch order.

    A fresh store starts at the first batch; a store left by an interrupted
    run resumes at its first uncommitted batch, ignoring partial output.
    """
    store = TableStore(spark, root)
    done = store.last_committed()
    pending = [(batch, loaded_at) for batch, loaded_at in schedule_rows(exports.batches)
               if (through is None or batch <= through) and (done is None or batch > done)]
    if len(pending) > 1:
        # Each load then reads its own lines and not those of all batches.
        due = F.col("batch_id").isin([batch for batch, _ in pending])
        exports = RawExports(*together(lambda: stored(exports.reviews.filter(due), "review-lines", by="batch_id"),
                                       lambda: stored(exports.products.filter(due), "product-lines", by="batch_id")), exports.batches)
    for batch, loaded_at in pending:
        load_batch(store, exports, batch, loaded_at, null_safe)
    return store


def rerun_last_batch(spark: SparkSession, exports: RawExports, root: str,
                     null_safe: bool = False) -> TableStore:
    """Load the newest committed batch again, against its own output."""
    store = TableStore(spark, root)
    last = store.last_committed()
    loaded_at = dict(schedule_rows(exports.batches))[last]
    load_batch(store, exports, last, loaded_at, null_safe)
    return store
