"""Hard negatives: for an anchor and each of its positives, close rows of other labels.

Vectors are made integers, so scores (inner products) are exact and don't depend on how
the work is split. Anchors and all rows are dealt into blocks of bounded size, and each
pair of an anchor block and a row block is one task's group. In it, anchors are
clustered by direction. For each cluster the rows are sorted once by an upper bound
of their score with any member, from the angle to the cluster's centre less the
cluster's own radius. Every member walks that shared list from the top and stops
once the bound shows that no later row can enter its results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and anchors in a block, at most about: a task holds one block of each.
BLOCK_ROWS = 16_384
#: Rows that a walk takes in one step.
STEP = 2048
NONE = np.iinfo(np.int64).min


@dataclass
class Walk:
    """What each anchor looks for: the ``keep`` best rows with scores from ``low`` to ``high``.

    ``low`` and ``high`` have a row for each anchor and a column for each search of
    it. ``same`` asks for rows of the anchor's label, else for those of other labels.
    """

    low: np.ndarray
    high: np.ndarray
    keep: int
    same: bool


def matrix(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, as doubles; short vectors are filled up with 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(vectors), width))
    inside = np.arange(width) < sizes[:, None]
    out[inside] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def clusters(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres and the number of each vector's centre, the same on every run."""
    sizes = np.linalg.norm(vectors, axis=1)
    units = vectors / np.where(sizes > 0, sizes, 1)[:, None]
    count = max(1, int(np.sqrt(len(vectors)) / 2))
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(4):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 0, sums / np.where(length > 0, length, 1)[:, None], centres)
    return centres, (units @ centres.T).argmax(1)


def shared_list(rows: np.ndarray, members: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows and, in that order, their greatest score with any member of length 1."""
    def angle(x: np.ndarray, length: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(x @ centre / np.where(length > 0, length, 1), -1, 1))

    sizes = np.linalg.norm(rows, axis=1)
    radius = angle(members, np.linalg.norm(members, axis=1)).max()
    bound = sizes * np.cos(np.maximum(angle(rows, sizes) - radius - 1e-7, 0))
    order = np.argsort(-bound, kind="stable")
    return order, bound[order]


def walk(anchors: np.ndarray, anchor_ids: np.ndarray, anchor_labels: np.ndarray, rows: np.ndarray,
         row_ids: np.ndarray, row_labels: np.ndarray, search: Walk) -> tuple[np.ndarray, ...]:
    """(anchor number, search number, row number, score) of the best rows for every anchor and search.

    Ties go to the smaller row id. An anchor's own id is never a result.
    """
    place = np.empty(len(row_ids), np.int64)
    place[np.lexsort((np.arange(len(row_ids)), row_ids))] = np.arange(len(row_ids))[::-1]
    by_place = np.argsort(place)
    room = 1 << int(len(row_ids)).bit_length()     # score * room + place: one number ranks score, then id
    best = np.full((*search.low.shape, search.keep), NONE)
    centres, owner = clusters(anchors)
    lengths = np.linalg.norm(anchors, axis=1)
    for number, centre in enumerate(centres):
        open_ = np.flatnonzero((owner == number) & (search.low <= search.high).any(1))
        if not len(open_):
            continue
        order, bound = shared_list(rows, anchors[open_], centre)
        for start in range(0, len(order), STEP):
            # A search is over when its worst result beats the bound of all rows to come.
            worst = np.maximum(best[open_].min(2) // room, search.low[open_])
            reach = lengths[open_] * bound[start] * (1 + 1e-9) + 1e-6
            open_ = open_[((worst <= reach[:, None]) & (search.low[open_] <= search.high[open_])).any(1)]
            if not len(open_):
                break
            part = order[start:start + STEP]
            scores = (anchors[open_] @ rows[part].T).astype(np.int64)
            fits = (anchor_labels[open_, None] == row_labels[part]) == search.same
            fits &= anchor_ids[open_, None] != row_ids[part]
            keys = scores * room + place[part]
            for column in range(search.low.shape[1]):
                held = best[open_, column]
                wanted = fits & (scores >= search.low[open_, column, None]) & (scores <= search.high[open_, column, None])
                wanted &= keys > held.min(1)[:, None]
                some = np.flatnonzero(wanted.any(1))
                if len(some):
                    both = np.concatenate([held[some], np.where(wanted[some], keys[some], NONE)], axis=1)
                    best[open_[some], column] = np.partition(both, -search.keep, axis=1)[:, -search.keep:]
    anchor, column, nth = np.nonzero(best > NONE)
    found = best[anchor, column, nth]
    return anchor, column, by_place[found % room], found // room


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, vector) of rows with an id, a label and only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col(vector).cast("array<double>").alias("vector")))


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, keep: int, same: bool,
            scale: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, found_id, found_score): the best finds of each pair of blocks.

    ``anchors`` hold, in ``searches``, structs (positive_id, positive_score, low, high).
    """
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.combine_chunks()
        numbers = lambda table, name: table[name].to_numpy().astype(np.int64)
        if left.num_rows and right.num_rows:
            vectors = [x["vector"].combine_chunks() for x in (left, right)]
            width = max(x.value_lengths().to_numpy(zero_copy_only=False).max() for x in vectors)
            wanted = right["searches"].combine_chunks()
            each = wanted.value_lengths().to_numpy(zero_copy_only=False).astype(int)
            fields = {f: wanted.flatten().field(f).to_numpy(zero_copy_only=False).astype(np.int64)
                      for f in ("positive_id", "positive_score", "low", "high")}
            inside = np.arange(max(each.max(), 1)) < each[:, None]
            grid = {f: np.full(inside.shape, empty) for f, empty in
                    (("positive_id", 0), ("positive_score", 0), ("low", 1), ("high", 0))}
            for f, values in fields.items():
                grid[f][inside] = values
            ids, labels = numbers(right, "vec_id"), numbers(right, "label")
            anchor, column, row, score = walk(
                matrix(vectors[1], width, scale), ids, labels, matrix(vectors[0], width, scale),
                numbers(left, "vec_id"), numbers(left, "label"), Walk(grid["low"], grid["high"], keep, same))
            columns = [ids[anchor], grid["positive_id"][anchor, column], grid["positive_score"][anchor, column],
                       numbers(left, "vec_id")[row], score]
        else:
            columns = [np.zeros(0, np.int64)] * 5
        return pa.table(columns, names=["anchor_id", "positive_id", "positive_score", "found_id", "found_score"])

    def dealt(df: DataFrame, own: str, count: int, other: str, times: int) -> DataFrame:
        renewed = df.select(*[F.col(name).alias(name) for name in df.columns])   # both sides come from one table
        return (renewed.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)))))

    left = dealt(rows, "block", blocks, "group", groups).groupBy("block", "group")
    right = dealt(anchors, "group", groups, "block", blocks).groupBy("block", "group")
    return left.cogroup(right).applyInArrow(
        run, "anchor_id long, positive_id long, positive_score long, found_id long, found_score long")


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = 256,
                        vector: str = "embedding") -> DataFrame:
    """Per anchor and positive, the closest rows of other labels that aren't suspiciously close.

    ``vectors`` has vec_id, label and an array column. Each component x becomes
    floor(scale * x), and a score is the inner product of two rows. An anchor's
    positives are the ``positives`` best other rows of its label; the negatives of a
    positive are the best rows of other labels whose score is ``least_percent`` to
    ``most_percent`` of the positive's. Equal scores go by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score. Rows without id, label or vector, or with a component that is
    NULL or not finite, take no part. A shorter vector counts as if filled up with
    zeros. Of a repeated row each copy counts, but no row is its own positive.
    Scores must stay below 2**43.
    """
    rows = usable(vectors, vector)
    counts = usable(vectors, vector).agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    blocks, groups = (max(1, -(-n // BLOCK_ROWS)) for n in counts)
    anchors = rows.filter(is_anchor)

    def best(found: DataFrame, keep: int, *key: str) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc("found_score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)

    far = 1 << 43
    anything = F.array(F.struct(*[F.lit(v).cast("long").alias(n) for n, v in
                                  (("positive_id", 0), ("positive_score", 0), ("low", -far), ("high", far))]))
    near = best(_search(rows, anchors.withColumn("searches", anything), blocks, groups, positives, True, scale),
                positives, "anchor_id")
    score = F.col("found_score")
    searches = near.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("found_id").alias("positive_id"), score.alias("positive_score"),
        F.ceil(least_percent * score / 100).cast("long").alias("low"),
        F.floor(most_percent * score / 100).cast("long").alias("high"))).alias("searches"))
    with_searches = anchors.join(searches, anchors.vec_id == searches.anchor_id).drop("anchor_id")
    found = _search(rows, with_searches, blocks, groups, negatives, False, scale)
    return best(found, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("found_score").alias("negative_score"))
