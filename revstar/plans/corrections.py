"""Changes to stored tables after the fact: a batch withdrawn or come late, reviewers
erased, reviews of unknown products repaired, small files packed.

Staged rows are kept by export batch, so a batch is taken out or put in there, and only the
fact keys and products that it names are computed again from the staged rows of all
batches. Every function commits at the end; until then, and if it fails, readers see the
state before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import maintenance as M
from ..operators import quality as Q
from ..operators import staging as S
from ..operators import star
from ..schemas import FACT_GRAIN, REPLACED_AT
from ..session import stored
from ..sources.store import ERASED, Parts, TableStore
from ..sources.tables import RawExports
from . import upkeep as U
from .pipeline import schedule_rows, stage_batches, write_dates

#: Tables with a part for each export batch.
BY_BATCH = ("staged_reviews", "review_quarantine", "staged_products", "rejected_fact_rows")
#: Tables with rows of single reviewers.
PERSONAL = ("staged_reviews", "review_quarantine", "rejected_fact_rows", "fact")


def without(parts: Parts, names: set[str] | list[str]) -> Parts:
    return {name: folders for name, folders in parts.items() if name not in names}


def withdraw_batch(store: TableStore, batches: DataFrame, batch: int, null_safe: bool = False) -> None:
    """Leave every table as if ``batch`` had never arrived. A batch that isn't there changes nothing."""
    state, part = store.parts(), f"batch_id={batch}"
    if not any(part in state[table] for table in BY_BATCH):
        return
    gone = [store.read_parts(table, state[table], [part]) for table in ("staged_reviews", "staged_products")]
    state |= {table: without(state[table], [part]) for table in BY_BATCH}
    _compute_again(store, batches, state, *gone, null_safe)


def load_late_batch(store: TableStore, exports: RawExports, batch: int, null_safe: bool = False) -> None:
    """Load a batch that later ones have overtaken, as if it had come in order.

    A batch that is there already changes nothing.
    """
    state, part, last = store.parts(), f"batch_id={batch}", store.last_committed()
    if any(part in state[table] for table in BY_BATCH):
        return
    if last is None or batch > last:
        raise ValueError(f"batch {batch} isn't late: the last one loaded is {last}")
    here = F.col("batch_id") == batch
    staged, _ = stage_batches(store, RawExports(exports.reviews.filter(here), exports.products.filter(here), exports.batches), last)
    state |= {table: state[table] | staged[table] for table in BY_BATCH}
    came = [store.read_parts(table, staged[table]) for table in ("staged_reviews", "staged_products")]
    _compute_again(store, exports.batches, state, *came, null_safe)


def _compute_again(store: TableStore, batches: DataFrame, state: dict[str, Parts], reviews: DataFrame,
                   products: DataFrame, null_safe: bool) -> None:
    """Replay the fact keys of ``reviews`` and the products of ``products`` from all staged rows."""
    last, first = store.last_committed(), schedule_rows(batches)[0][0]
    all_reviews, all_products = (store.read_parts(t, state[t]) for t in ("staged_reviews", "staged_products"))
    state["fact"], months = _facts_again(store, batches, state, reviews)

    asins = stored(products.select("asin").distinct(), "products")
    groups = [r[0] for r in asins.select(U.product_group(F.col("asin"))).distinct().collect()]
    parts = [*U.group_parts(groups, closed=True), *U.group_parts(groups, closed=False)]
    old = store.read_parts("product_dim", state["product_dim"], parts)
    events = M.dimension_events(all_products.join(asins, "asin", "left_semi"), batches, first)
    versions = stored(M.replay_scd2(events, null_safe), "versions")
    written = U.write_products(store, old.join(asins, "asin", "left_anti").unionByName(versions), last)
    state["product_dim"] = without(state["product_dim"], parts) | written

    label = lambda df, side: df.filter("is_current").select("asin", F.struct("category", "brand").alias(side))
    changes = asins.join(label(old, "old"), "asin", "left").join(label(versions, "new"), "asin", "left")
    state, touched = U.refresh_reports(store, last, state, months, U.relabelled(changes))
    store.commit(last, {"date_dim": write_dates(store, star.build_date_dim(all_reviews), last),
                        "report_changes": store.write(touched, "report_changes", last)}, state)


def _facts_again(store: TableStore, batches: DataFrame, state: dict[str, Parts], reviews: DataFrame) -> tuple[Parts, set[str]]:
    """Replay the fact keys that ``reviews`` name from the staged reviews in ``state``.

    Returns the fact table's new index and the months that hold those keys.
    """
    last, staged = store.last_committed(), store.read_parts("staged_reviews", state["staged_reviews"])
    rows = stored(star.fact_rows_by_batch(reviews, batches), "fact-rows")
    keys = rows.select(F.col("date_value").alias("reviewDate"), *[c for c in FACT_GRAIN if c != "reviewDate"])
    again = star.replay_fact_upsert(star.fact_rows_by_batch(staged.join(keys, FACT_GRAIN, "left_semi"), batches))
    days = U.day_parts(rows)
    kept = store.read_parts("fact", state["fact"], days).join(rows, "reviewer_rating_pk", "left_anti")
    written = U.write_fact_days(store, kept.unionByName(again.select(*star.FACT_COLUMNS)), last)
    return without(state["fact"], days) | written, {day.removeprefix("date_value=")[:7] for day in days}


def repair_orphans(store: TableStore, sellers: DataFrame, batches: DataFrame, null_safe: bool = False) -> DataFrame:
    """Give reviews of unknown products their product, and return the fact rows whose product stays unknown.

    The product dimension gains the versions of those products of ``sellers`` (product
    records as exported) that it lacks; its own versions stay. Reviews whose product id
    is known only in upper case then take that form, in the staged reviews too, so later
    corrections build on it. Facts and reports follow. Doing it again changes nothing.
    """
    last, state, first = store.last_committed(), store.parts(), schedule_rows(batches)[0][0]
    known = lambda: store.read_parts("product_dim", state["product_dim"]).select("asin").distinct()
    offered = S.stage_product_metadata(S.clean_product_metadata(sellers))
    gained = stored(M.replay_scd2(M.dimension_events(offered, batches, first), null_safe).join(known(), "asin", "left_anti"), "gained")
    for part, folders in U.write_products(store, gained, last).items():
        state["product_dim"][part] = state["product_dim"].get(part, []) + folders

    reviews = store.read_parts("staged_reviews", state["staged_reviews"])
    unknown = reviews.select("asin").distinct().join(known(), "asin", "left_anti")
    forms = stored(unknown.withColumn("form", F.upper("asin")).join(known().withColumnRenamed("asin", "form"), "form", "left_semi"), "forms")
    wrong = stored(reviews.join(forms, "asin"), "misspelt")
    mended = wrong.withColumn("asin", F.col("form")).select(*reviews.columns)
    hit, months = [f"batch_id={r[0]}" for r in wrong.select("batch_id").distinct().collect()], set()
    if hit:
        right = store.read_parts("staged_reviews", state["staged_reviews"], hit).join(forms, "asin", "left_anti")
        staged = store.write_parts(right.unionByName(mended), "staged_reviews", last, ["batch_id"])
        rejected = star.rejected_fact_rows(store.read_parts("staged_reviews", staged))
        state["staged_reviews"] = state["staged_reviews"] | staged
        state["rejected_fact_rows"] = without(state["rejected_fact_rows"], hit) | store.write_parts(
            rejected, "rejected_fact_rows", last, ["batch_id"])
        state["fact"], months = _facts_again(store, batches, state, wrong.select(*reviews.columns).unionByName(mended))

    labels = gained.filter("is_current").select("asin", *[F.lit(True).alias(label) for label in U.REPORTS.values()])
    state, touched = U.refresh_reports(store, last, state, months, labels)
    store.commit(last, {"report_changes": store.write(touched, "report_changes", last)}, state)
    return Q.check_orphans(store.read("fact"), store.read("product_dim"))


def erase_reviewers(store: TableStore, reviewers: DataFrame, review_lines: DataFrame) -> list[str]:
    """Remove all rows of the given reviewers (column reviewerID) from every stored table and state.

    ``review_lines`` are the export lines, which tell whose the quarantined lines are. Only the
    parts that hold such rows are written anew, and the reports follow. Earlier states can't
    be read afterwards. Their folders are deleted if ``store`` wrote them itself in this
    run. The paths of others are returned, for the store's owner to delete. Intermediate
    tables under ``spark.checkpoint.dir`` go with the cluster's own clean-up.
    """
    last, state = store.last_committed(), store.parts()
    ids = stored(reviewers.select("reviewerID").filter("reviewerID IS NOT NULL").distinct(), "erased")
    lines = review_lines.join(ids, "reviewerID", "left_semi").select("row_index").distinct()
    earlier = {folder for table in PERSONAL for folder in store.all_folders(table)}
    days: list[str] = []
    for table in PERSONAL:
        whose, key, by = (lines, "row_index", "batch_id") if table == "review_quarantine" else (ids, "reviewerID", "batch_id")
        by = "date_value" if table == "fact" else by
        hit = [f"{by}={r[0]}" for r in store.read_parts(table, state[table]).join(whose, key, "left_semi").select(by).distinct().collect()]
        if hit:
            rest = store.read_parts(table, state[table], hit).join(whose, key, "left_anti")
            written = U.write_fact_days(store, rest, last) if table == "fact" else store.write_parts(rest, table, last, [by])
            state[table] = without(state[table], hit) | written
        days = hit
    nobody = store.spark.createDataFrame([], "asin string, category boolean, brand boolean")
    state, touched = U.refresh_reports(store, last, state, {day.removeprefix("date_value=")[:7] for day in days}, nobody)
    store.commit(last, store.manifest() | {ERASED: "", "report_changes": store.write(touched, "report_changes", last)}, state)
    return store.remove_made(earlier - {folder for table in PERSONAL for folder in store.folders(table, state[table])})


def compact_fact(store: TableStore, full_bytes: int = 128 << 20) -> DataFrame:
    """Pack each day's files into one, or into several where all but one hold ``full_bytes``.

    Days that are like that already keep their files. Rows are sorted by product within
    each file. Returns date_value, row_count, files_before and files_after of every day. There is a row a
    day, so the figures that decide what to pack are small at any volume.
    """
    last, state = store.last_committed(), store.parts()

    def figures(parts: Parts) -> DataFrame:
        files = (store.read_parts("fact", parts, details=True)
                 .groupBy("date_value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
                 .agg(F.count(F.when(F.col(REPLACED_AT.name).isNull(), 1)).alias("keys")))
        return files.groupBy("date_value").agg(
            F.sum("keys").alias("row_count"), F.count("file").alias("files"), F.sum("size").alias("bytes"),
            F.count(F.when(F.col("size") < full_bytes, 1)).alias("small"))

    before = stored(figures(state["fact"]), "fact-files")
    # Files of about twice the least size: dealt by hash, each stays above it.
    pieces = before.filter("small > 1").select("date_value", F.greatest(F.lit(1), F.floor(F.col("bytes") / (2 * full_bytes))).alias("pieces"))
    days = U.day_parts(pieces)
    written: Parts = {}
    if days:
        rows = store.read_parts("fact", state["fact"], days).join(F.broadcast(pieces), "date_value")
        piece = F.pmod(F.xxhash64("reviewer_rating_pk"), F.col("pieces"))
        tasks = max(store.spark.sparkContext.defaultParallelism, pieces.agg(F.sum("pieces")).first()[0])
        packed = rows.repartition(tasks, "date_value", piece).sortWithinPartitions("date_value", "asin")
        written = store.write_parts(packed.select(*star.FACT_COLUMNS), "fact", last, ["date_value"])
        store.commit(last, {}, state | {"fact": state["fact"] | written})
    after = figures(written).select("date_value", F.col("files").alias("_after"))
    return before.join(after, "date_value", "left").select(
        "date_value", "row_count", F.col("files").alias("files_before"), F.coalesce("_after", "files").alias("files_after"))
