"""Stored tables kept up to date by changes: each load writes only the parts that it touches.

* The fact table is kept by day. A load adds its new and changed rows to the days that they fall on.
* The product dimension is kept in groups of products. A group's current versions
  are one part and written anew when one of them changes. Its closed versions
  never change again, so each load adds those that it closes as new files.
* The monthly reports are kept by month, next to the sums per product and month
  that they are made from. A load adds the differences that it makes to those sums, and
  recomputes the reports of months in which a fact changed, or a product with reviews got
  another label.

Every function takes the index of parts before the change and returns the one after it.
Nothing shows to readers until the caller commits that index.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import instant, open_end
from ..operators import maintenance as M
from ..operators import metrics as R
from ..operators.contract import enforce_not_null
from ..schemas import NOT_NULL, REPLACEABLE, REPLACED_AT, TRACKED_PRODUCT_COLUMNS
from ..session import stored, together
from ..sources.store import Parts, TableStore, writers

#: Groups that a store splits its products into, by a hash of the product id.
PRODUCT_GROUPS = 64
#: Fact rows of a day that one file takes, about.
FILE_ROWS = 1_000_000
#: Reports kept by month and the product attribute that each is by.
REPORTS = {"metrics_category": "category", "metrics_brand": "brand"}


# ------------------------------------------------------------------ facts


def write_fact_days(store: TableStore, rows: DataFrame, batch: int) -> Parts:
    """Write fact rows by day, sorted by product within each file.

    Most rows of a load fall on few days and the rest on thousands, each with a file of its own.
    So writers get equal numbers of days, and a day beyond ``FILE_ROWS`` goes to several.
    """
    guarded = enforce_not_null(rows, NOT_NULL["review_fact"], "fact")
    days = guarded.groupBy("date_value").agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("_pieces"))
    piece = F.pmod(F.xxhash64("reviewer_rating_pk"), F.col("_pieces"))
    dealt = (guarded.join(F.broadcast(days), "date_value").repartition(writers(store.spark), "date_value", piece)
             .sortWithinPartitions("date_value", "asin"))
    return store.write_parts(dealt.select(*rows.columns), "fact", batch, ["date_value"])


def day_parts(df: DataFrame, column: str = "date_value") -> list[str]:
    """Part names of the days in ``df``."""
    return [f"date_value={r[0]}" for r in df.select(column).distinct().collect()]


def merge_fact_days(store: TableStore, rows: DataFrame, batch: int, parts: Parts) -> tuple[Parts, str, DataFrame]:
    """Merge one batch's fact rows into the days that they fall on.

    Only new and changed rows are written, next to the files that a day has, so a load
    costs what it brings and not what is stored.
    Returns the new index, the path of the change report (batch_id, date_value,
    inserted_rows, updated_rows, row_count for each touched day) and the rows whose rating is
    new or changed, with the measures before in ``_old``.
    """
    key, at = REPLACEABLE["fact"], REPLACED_AT.name
    rows = stored(enforce_not_null(rows, NOT_NULL["review_fact"], "fact"), "fact-rows")
    held = store.read_parts("fact", parts, day_parts(rows), details=True)
    measures, written = F.struct("average_rating", "review_count"), F.struct("average_rating", "review_count", "start_date")
    # The stored rows that this batch sends again, each key's newest.
    order = F.coalesce(at, F.timestamp_seconds(F.lit(0)))
    again = (held.join(rows.select(key), key, "left_semi").groupBy(key)
             .agg(F.max_by(F.struct(*[c for c in rows.columns if c != key]), order).alias("_row")).select(key, "_row.*"))
    old = again.select(*rows.columns).withColumns({"_old": written, "_came": F.lit(None).cast("boolean")})
    came = rows.withColumns({"_old": F.lit(None).cast(old.schema["_old"].dataType), "_came": F.lit(True)})
    merged = M.merge_upsert(old, came, update_cols=("average_rating", "review_count", "start_date", "_came"))
    merged = stored(merged.withColumn(at, F.when(F.col("_old").isNotNull(), F.current_timestamp())), "fact-merged")

    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    before = held.groupBy("date_value").agg(count(F.col(at).isNull(), "_held"))
    report = (merged.groupBy("date_value")
              .agg(count(F.col("_old").isNull(), "inserted_rows"), count(F.col("_old").isNotNull(), "updated_rows"))
              .join(before, "date_value", "left")
              .select(F.lit(batch).cast("bigint").alias("batch_id"), "date_value", "inserted_rows", "updated_rows",
                      (F.coalesce("_held", F.lit(0)) + F.col("inserted_rows")).alias("row_count")))
    new, changes = together(
        lambda: write_fact_days(store, merged.filter(~written.eqNullSafe(F.col("_old"))).select(*rows.columns, at), batch),
        lambda: store.write(report.coalesce(1), "fact_changes", batch))
    altered = merged.filter(~measures.eqNullSafe(F.struct("_old.average_rating", "_old.review_count")) | F.col("_old").isNull())
    return add_folders(parts, new), changes, altered


def add_folders(parts: Parts, written: Parts) -> Parts:
    """The index after new folders came to parts that keep the ones they have."""
    return parts | {part: parts.get(part, []) + folders for part, folders in written.items()}


# ------------------------------------------------------------------ products


def product_group(asin: Column) -> Column:
    return F.pmod(F.xxhash64(asin), F.lit(PRODUCT_GROUPS)).cast("int")


def group_parts(groups: Iterable[int], closed: bool) -> list[str]:
    return [f"closed={int(closed)}/product_group={group}" for group in groups]


def write_products(store: TableStore, versions: DataFrame, batch: int) -> Parts:
    """Write dimension versions by group, closed ones apart from current ones."""
    guarded = enforce_not_null(versions, NOT_NULL["product_dim"], "product_dim")
    placed = guarded.withColumns({"closed": (~F.col("is_current")).cast("int"), "product_group": product_group(F.col("asin"))})
    return store.write_parts(placed.repartition("product_group"), "product_dim", batch, ["closed", "product_group"])


def merge_products(store: TableStore, source: DataFrame, loaded_at, batch: int, parts: Parts,
                   null_safe: bool = False) -> tuple[Parts, DataFrame]:
    """Apply one snapshot to the stored type-2 dimension, as ``scd2_apply`` does.

    Returns the new index and the changes: asin, product_group, the closed version
    ``old`` (NULL for a new product) and its successor ``new``.
    """
    at, columns = instant(loaded_at), [c for c in M.DIM_COLUMNS if c != "asin"]
    current = store.read_parts("product_dim", parts, group_parts(range(PRODUCT_GROUPS), closed=False))
    old = F.when(F.col("d.asin").isNotNull(), F.struct(*[F.col(f"d.{c}").alias(c) for c in columns]))
    came = F.struct(*[F.col(f"s.{c}").alias(c) for c in TRACKED_PRODUCT_COLUMNS])
    new = F.struct(*[F.col(f"s.{c}").alias(c) for c in TRACKED_PRODUCT_COLUMNS], at.alias("start_date"),
                   open_end().alias("end_date"), F.lit(True).alias("is_current"))
    both = source.alias("s").join(current.alias("d"), F.col("s.asin") == F.col("d.asin"), "left")
    changes = stored(
        both.filter(F.col("d.asin").isNull() | M.attributes_changed(old, came, null_safe))
        .select(F.col("s.asin").alias("asin"), product_group(F.col("s.asin")).alias("product_group"),
                old.alias("old"), new.alias("new")), "product-changes")
    touched = [r[0] for r in changes.select("product_group").distinct().collect()]
    if not touched:
        return parts, changes
    closed = F.col("old").withField("end_date", at).withField("is_current", F.lit(False))
    versions = changes.select("asin", F.explode(F.array_compact(F.array("new", F.when(F.col("old").isNotNull(), closed)))).alias("v"))
    kept = store.read_parts("product_dim", parts, group_parts(touched, closed=False)).join(changes, "asin", "left_anti")
    written = write_products(store, versions.select("asin", "v.*").select(*M.DIM_COLUMNS).unionByName(kept), batch)
    return add_closed(parts, written), changes


def add_closed(parts: Parts, written: Parts) -> Parts:
    """Current versions replace their group's part; closed ones are added to it."""
    return parts | {part: parts.get(part, []) + folders if part.startswith("closed=1") else folders
                    for part, folders in written.items()}


def relabelled(changes: DataFrame) -> DataFrame:
    """Products whose category or brand changed, with a flag for each."""
    flags = {label: ~F.col(f"old.{label}").eqNullSafe(F.col(f"new.{label}")) for label in REPORTS.values()}
    return (changes.select("asin", *[flag.alias(label) for label, flag in flags.items()])
            .filter(" OR ".join(REPORTS.values())))


# ------------------------------------------------------------------ reports


def refresh_reports(store: TableStore, batch: int, state: dict[str, Parts], months: set[str],
                    labels: DataFrame, altered: DataFrame | None = None) -> tuple[dict[str, Parts], DataFrame]:
    """Bring both monthly reports in line with the fact and the dimension in ``state``.

    ``months`` are those whose facts are to be summed anew, ``labels`` the products that got
    another label (``relabelled``), ``altered`` the facts that a load added or changed
    (``merge_fact_days``). Returns the new state and one row (report, batch_id,
    year_month, report_rows, total_reviews) for each report and month written.
    """
    after, part = dict(state), lambda month: f"year_month={month}"
    changed = {part(month) for month in months}
    sums = {p: f for p, f in state["product_months"].items() if p not in changed}
    if months:
        days = [p for p in state["fact"] if part(p.removeprefix("date_value=")[:7]) in changed]
        facts = store.read_parts("fact", state["fact"], days)
        sums |= store.write_parts(R.product_months(facts).repartition("year_month"), "product_months", batch, ["year_month"])
    if altered is not None:
        differences = store.write_parts(R.product_month_changes(altered).repartition("year_month"), "product_months", batch, ["year_month"])
        sums, changed = add_folders(sums, differences), changed | set(differences)
    after["product_months"] = sums
    touched = {label: set(changed) for label in REPORTS.values()}
    hit = (store.read_parts("product_months", sums).join(labels, "asin").groupBy("year_month")
           .agg(*[F.max(label).alias(label) for label in touched]))
    for row in hit.collect():
        for label, parts in touched.items():
            if row[label]:
                parts.add(part(row["year_month"]))
    current = store.read_parts("product_dim", state["product_dim"], group_parts(range(PRODUCT_GROUPS), closed=False))
    written = store.spark.createDataFrame([], "report string, batch_id bigint, year_month string, report_rows bigint, total_reviews bigint")

    def write(table: str, label: str) -> Parts:
        if not touched[label]:
            return {}
        rows = R.rating_report(store.read_parts("product_months", sums, touched[label]), current, label)
        return store.write_parts(rows.repartition("year_month"), table, batch, ["year_month"])

    for (table, label), new in zip(REPORTS.items(), together(*[partial(write, *r) for r in REPORTS.items()]), strict=True):
        kept = {p: f for p, f in state[table].items() if p not in touched[label]}
        if new:
            written = written.unionByName(store.read_parts(table, new).groupBy("year_month").agg(
                F.count(F.lit(1)).alias("report_rows"), F.sum("total_reviews").alias("total_reviews"))
                .select(F.lit(label).alias("report"), F.lit(batch).cast("bigint").alias("batch_id"), "year_month",
                        "report_rows", "total_reviews"))
            kept |= new
        after[table] = kept
    return after, written
