"""Table maintenance: insert-only merge, type-2 dimension loads and upserts.

Parquet tables cannot be updated in place, so every operator takes the
table's current state and returns its next state; the caller writes that
state to a new location (see ``sources.store``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import functions as X
from ..schemas import PRODUCT_DIM, TRACKED_PRODUCT_COLUMNS
from .staging import DIMENSION_SOURCE_COLUMNS, latest_record_per_product

DIM_COLUMNS = [f.name for f in PRODUCT_DIM.fields]
VERSION_TYPE = T.StructType([f for f in PRODUCT_DIM.fields if f.name != "asin"])


# ------------------------------------------------------------ insert-only


def merge_insert_only(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Add source rows whose key is absent from the target; never update."""
    fresh = source.join(target.select(key), key, "left_anti").dropDuplicates([key])
    return target.unionByName(fresh)


# ------------------------------------------------------------ change tests


def attributes_changed(old: Column, new: Column, null_safe: bool = False,
                       columns: list[str] = TRACKED_PRODUCT_COLUMNS) -> Column:
    """True if any tracked attribute differs between two version structs.

    By default a comparison with NULL on either side is never a difference.
    With ``null_safe`` two values differ when exactly one is NULL or both
    are set and unequal, and a stored NULL price counts as 0.0.
    """
    return F.array_contains(F.array(*changed_flags(old, new, null_safe, columns)), True)


def changed_flags(old: Column, new: Column, null_safe: bool = False,
                  columns: list[str] = TRACKED_PRODUCT_COLUMNS) -> list[Column]:
    """One non-NULL boolean per tracked attribute: did it change?"""
    flags = []
    for name in columns:
        a, b = old.getField(name), new.getField(name)
        if null_safe:
            if name == "price":
                a = F.coalesce(a, F.lit(0.0))
            flags.append(~a.eqNullSafe(b))
        else:
            flags.append(F.coalesce(a != b, F.lit(False)))
    return flags


def changed_column_names(old: Column, new: Column, null_safe: bool = False) -> Column:
    """Names of the tracked attributes that differ, in tracked order."""
    names = [F.when(flag, F.lit(name)) for name, flag in
             zip(TRACKED_PRODUCT_COLUMNS, changed_flags(old, new, null_safe))]
    return F.array_compact(F.array(*names))


# ------------------------------------------------------------ type-2 dimension


def _version(row: Column, start: Column) -> Column:
    return F.struct(*[row.getField(n).alias(n) for n in TRACKED_PRODUCT_COLUMNS],
                    start.alias("start_date"), X.open_end().alias("end_date"),
                    F.lit(True).alias("is_current"))


def initial_load_rows(staged_metadata: DataFrame) -> DataFrame:
    """Per asin, the staged record with the greatest metadataid, as dimension
    attributes; the staged price keeps its sign and NULL."""
    latest = latest_record_per_product(staged_metadata.select(*DIMENSION_SOURCE_COLUMNS))
    return latest.select("batch_id", "asin", "title", "price", F.col("imurl").alias("image_url"),
                         "brand", F.col("categories").alias("category"))


def scd2_initial_load(staged_metadata: DataFrame, now) -> DataFrame:
    """Open one current version per product of the first batch."""
    rows = initial_load_rows(staged_metadata)
    return rows.select("asin", *TRACKED_PRODUCT_COLUMNS,
                       X.instant(now).alias("start_date"),
                       X.open_end().alias("end_date"), F.lit(True).alias("is_current"))


def scd2_apply(dim: DataFrame, source: DataFrame, now, null_safe: bool = False) -> DataFrame:
    """Apply one snapshot to the type-2 dimension at instant ``now``.

    New products get a current version; a current version whose tracked
    attributes changed is closed at ``now`` and succeeded by one with the
    source values; everything else is kept. One full outer join on the
    product id of the current versions with the snapshot; closed history
    passes through untouched. ``now`` must exceed every stored start time.
    """
    at = X.instant(now)
    cur = dim.filter(F.col("is_current"))
    history = dim.filter(~F.col("is_current"))
    old = F.struct(*[F.col(f"d.{n}").alias(n) for n in DIM_COLUMNS if n != "asin"])
    new = F.struct(*[F.col(f"s.{n}").alias(n) for n in TRACKED_PRODUCT_COLUMNS])
    has_old, has_new = F.col("d.asin").isNotNull(), F.col("s.asin").isNotNull()
    changed = has_old & has_new & attributes_changed(old, new, null_safe)
    closed = old.withField("end_date", at).withField("is_current", F.lit(False))
    kept = F.when(changed, closed).when(has_old, old)
    opened = F.when(~has_old | changed, _version(new, at))
    joined = cur.alias("d").join(source.alias("s"), F.col("d.asin") == F.col("s.asin"), "full_outer")
    nxt = joined.select(F.coalesce(F.col("d.asin"), F.col("s.asin")).alias("asin"),
                        F.array_compact(F.array(kept, opened)).alias("_v"))
    return (nxt.select("asin", F.inline("_v")).select(*DIM_COLUMNS)
            .unionByName(history.select(*DIM_COLUMNS)))


def dimension_events(staged_metadata: DataFrame, batches: DataFrame, first_batch: int) -> DataFrame:
    """Every product snapshot row the dimension load applies, with its instant.

    The first batch contributes initial-load rows (staged price, NULL
    kept); later batches contribute standardized rows (absolute price, NULL
    as 0.0). One row per (batch_id, asin).
    """
    rows = initial_load_rows(staged_metadata)
    sched = F.broadcast(batches.select("batch_id", F.col("loaded_at").alias("ts")))
    price = F.when(F.col("batch_id") == first_batch, F.col("price")).otherwise(
        F.coalesce(F.abs(F.col("price")), F.lit(0.0)))
    return rows.withColumn("price", price).join(sched, "batch_id")


def replay_scd2(events: DataFrame, null_safe: bool = False) -> DataFrame:
    """Final type-2 dimension after applying every batch's snapshot in order.

    Per product, the snapshots (at most one per load, so the group is
    bounded by the number of loads, not by data volume) are sorted by batch
    and folded with a higher-order ``aggregate``: a change closes the current
    version and opens the next. Equivalent to ``scd2_apply`` batch by batch,
    with one shuffle instead of one join per batch.
    """
    fields = ["batch_id", "ts", *TRACKED_PRODUCT_COLUMNS]
    grouped = events.groupBy("asin").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("_ev"))
    empty = F.array().cast(T.ArrayType(VERSION_TYPE))
    init = F.struct(empty.alias("done"), F.lit(None).cast(VERSION_TYPE).alias("cur"))

    def step(acc: Column, x: Column) -> Column:
        cur = acc.getField("cur")
        has = cur.isNotNull()
        changed = has & attributes_changed(cur, x, null_safe)
        closed = cur.withField("end_date", x.getField("ts")).withField("is_current", F.lit(False))
        done = F.when(changed, F.concat(acc.getField("done"), F.array(closed))).otherwise(
            acc.getField("done"))
        nxt = F.when(~has | changed, _version(x, x.getField("ts"))).otherwise(cur)
        return F.struct(done.alias("done"), nxt.alias("cur"))

    def finish(acc: Column) -> Column:
        return F.concat(acc.getField("done"), F.array(acc.getField("cur")))

    folded = grouped.select("asin", F.aggregate("_ev", init, step, finish).alias("_v"))
    return folded.select("asin", F.inline("_v")).select(*DIM_COLUMNS)


def relabel_versions(dim: DataFrame, categories: DataFrame, at: Column) -> DataFrame:
    """Give products another category from ``at`` on, as successors of their current versions.

    ``categories`` has asin and predicted_category, once for each product.
    """
    new = F.col("predicted_category")
    here = F.col("is_current") & new.isNotNull()
    row = F.struct(*[F.col(c) for c in DIM_COLUMNS if c != "asin"])
    closed = row.withField("end_date", at).withField("is_current", F.lit(False))
    versions = F.when(here, F.array(closed, row.withField("category", new).withField("start_date", at))).otherwise(F.array(row))
    joined = dim.join(categories.select("asin", "predicted_category"), "asin", "left")
    return joined.select("asin", F.inline(versions)).select(*DIM_COLUMNS)


def latest_version(dim: DataFrame, key: str = "asin", ts: str = "start_date") -> DataFrame:
    """Each key's version with the greatest start time (ties all kept)."""
    top = dim.groupBy(key).agg(F.max(ts).alias(ts))
    return dim.join(top, [key, ts], "left_semi").select(*dim.columns)


def as_of(dim: DataFrame, instant) -> DataFrame:
    """The version of each product valid at ``instant`` (half-open interval)."""
    t = X.instant(instant)
    return dim.filter((F.col("start_date") <= t) & (F.col("end_date") > t))


# ------------------------------------------------------------ upsert


def merge_upsert(target: DataFrame, source: DataFrame, key: str = "reviewer_rating_pk",
                 update_cols=("average_rating", "review_count", "start_date")) -> DataFrame:
    """Upsert source rows into the target on ``key``.

    A matched row takes the source measures and keeps everything else,
    including its load timestamp; an unmatched source row is inserted as
    is; unmatched target rows stay. A presence flag decides, not coalesce,
    so a NULL arriving in the source would still replace.
    """
    cols = target.columns
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.select(*cols).withColumn("_s", F.lit(True)).alias("s")
    joined = t.join(s, F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    in_s = F.col("s._s").isNotNull()
    in_t = F.col("t._t").isNotNull()
    out = []
    for n in cols:
        if n in update_cols:
            out.append(F.when(in_s, F.col(f"s.{n}")).otherwise(F.col(f"t.{n}")).alias(n))
        else:
            out.append(F.when(in_t, F.col(f"t.{n}")).otherwise(F.col(f"s.{n}")).alias(n))
    return joined.select(*out)
