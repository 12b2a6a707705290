"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is its multiset of five-word shingles. Every shingle is a Poisson
process whose rate is its count; the first arrival in each of 256 registers
names the register's shingle, so two documents agree in a register with their
probability Jaccard similarity. Sampling of a document stops once no later
arrival can matter. Bands of eight registers propose candidates, and the exact
similarity of the texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import stored
from .tokens import Words, mix, ngrams, words_of

SHINGLE_WORDS = 5
REGISTERS = 256
#: A pair of similarity 0.8 misses all 32 bands with a chance of 0.3 %, one of 0.9 practically never.
BAND_REGISTERS = 8
#: Shingle keys hold the text's number in the upper bits and 44 bits of the hash below.
_TEXT, _HASH = np.uint64(44), np.uint64((1 << 44) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) keys in order, and how often each occurs.

    A text of one to four words is a single shingle of all its words.
    """
    hashes, bounds = ngrams(words.hashes, words.bounds, SHINGLE_WORDS)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS))
    text = np.concatenate([text, short]).astype(np.uint64)
    hashes = np.concatenate([hashes, _fingerprints(words, 1)[short]])
    return np.unique((text << _TEXT) | (hashes & _HASH), return_counts=True)


def _fingerprints(words: Words, seed: int) -> np.ndarray:
    """A 64-bit hash of each text's whole word sequence."""
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], words.counts)
    total = np.zeros(len(words.hashes) + 1, np.uint64)
    np.cumsum(mix(words.hashes + _STEP * (place.astype(np.uint64) + np.uint64(seed << 32))), out=total[1:])
    return mix(total[words.bounds[1:]] - total[words.bounds[:-1]])


def prob_minhash(keys: np.ndarray, weights: np.ndarray, texts: int, registers: int = REGISTERS) -> np.ndarray:
    """Signatures (texts, registers) of weighted sets given as (text, element) keys.

    Arrivals are drawn up to a time limit by which nearly all registers of a
    text are filled. Texts with a register that isn't get a later limit; for the
    others every later arrival would lose, so they are done.
    """
    text = (keys >> _TEXT).astype(np.int64)
    best = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    limit = registers * (np.log(registers) + 1) / np.maximum(np.bincount(text, weights, texts), 1)

    name = mix(keys & _HASH)
    rows = name, name, np.zeros(len(keys)), 1 / weights, text   # element, random state, time, mean gap, text
    while len(text):
        done = []
        while len(rows[0]):
            name, state, time, gap, text = rows
            block = int(np.clip(60_000 // len(name), 2, 64))    # arrivals of each element drawn at once
            states = state[:, None] + _STEP * np.arange(1, block + 1, dtype=np.uint64)
            bits = mix(states)
            gaps = np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53)
            times = time[:, None] - np.cumsum(gaps, axis=1) * gap[:, None]
            slots = (text * registers)[:, None] + (bits % np.uint64(registers)).astype(np.int64)
            np.minimum.at(best, slots.ravel(), times.ravel())
            won = times == best[slots]
            winner[slots[won]] = np.broadcast_to(name[:, None], won.shape)[won]
            rows = name, states[:, -1], times[:, -1], gap, text
            soon = rows[2] <= limit[text]
            done.append([x[~soon] for x in rows])
            rows = [x[soon] for x in rows]
        # Blocks reach past the limit; what a register got from there may not be its first arrival.
        waiting = (best.reshape(texts, registers) > limit[:, None]).any(1)
        limit[waiting] *= 1.5
        rows = [np.concatenate(x) for x in zip(*done, strict=True)]
        rows = [x[waiting[rows[4]]] for x in rows]
        text = rows[4]
    return winner.reshape(texts, registers)


def _bands(signatures: np.ndarray) -> np.ndarray:
    grouped = signatures.reshape(len(signatures), -1, BAND_REGISTERS)
    out = np.zeros(grouped.shape[:2], np.uint64) + np.arange(grouped.shape[1], dtype=np.uint64)
    for i in range(BAND_REGISTERS):
        out = mix(out * _STEP + grouped[:, :, i])
    return out


def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to (doc_id, two content hashes, band hashes); wordless texts are left out."""
    for batch in batches:
        first = 0
        for words in words_of(batch.column(1)):
            texts = len(words.bounds) - 1
            has = np.flatnonzero(words.counts)
            if len(has):
                keys, counts = _shingles(words)
                number = np.zeros(texts, np.uint64)
                number[has] = np.arange(len(has), dtype=np.uint64)
                keys = (number[(keys >> _TEXT).astype(np.int64)] << _TEXT) | (keys & _HASH)
                bands = _bands(prob_minhash(keys, counts.astype(float), len(has)))
                size = bands.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + has)),
                     pa.array(_fingerprints(words, 2)[has].view(np.int64)),
                     pa.array(_fingerprints(words, 3)[has].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, size), pa.int32()),
                                              pa.array(bands.ravel().view(np.int64)))],
                    names=["doc_id", "content_a", "content_b", "bands"])
            first += texts


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of each pair of texts."""
    out = np.zeros(len(left))
    for start in range(0, len(left), 64):
        sides = []
        for side in (left.slice(start, 64), right.slice(start, 64)):
            first, keys, counts = 0, [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for words in words_of(side):
                found, many = _shingles(words)
                keys.append(found + (np.uint64(first) << _TEXT))
                counts.append(many)
                first += len(words.bounds) - 1
            sides.append((np.concatenate(keys), np.concatenate(counts)))
        (a, many_a), (b, many_b) = sides
        _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        rows = min(64, len(left) - start)
        of = lambda keys: (keys >> _TEXT).astype(np.int64)
        both = np.bincount(of(a[at_a]), np.minimum(many_a[at_a], many_b[at_b]), rows)
        either = np.bincount(of(a), many_a, rows) + np.bincount(of(b), many_b, rows) - both
        out[start:start + rows] = both / np.maximum(either, 1)
    return out


def _verified(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those (src, dst) pairs whose texts are at least ``least`` similar.

    Only texts that are in a pair are read into the join. A text with many
    partners is a skewed join key, which adaptive execution splits.
    """
    named = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    texts = stored(docs.select("doc_id", "text").join(named, "doc_id"), "texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array(similarities(batch.column(2), batch.column(3)) >= least)
            yield batch.select([0, 1]).filter(alike)

    both = (pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("left")), "src")
            .join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("right")), "dst"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.select("src", "dst", "left", "right").mapInArrow(compare, f"src {kind}, dst {kind}")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) to one row (doc_id, element, size) per shingle occurrence.

    The second occurrence of a shingle in a text is another element than the
    first, so the sets' Jaccard similarity is the weighted one of the texts.
    """
    for batch in batches:
        first = 0
        for words in words_of(batch.column(1)):
            keys, counts = _shingles(words)
            turn = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            text = np.repeat((keys >> _TEXT).astype(np.int64), counts)
            element = mix(np.repeat(keys & _HASH, counts) + _STEP * turn.astype(np.uint64))
            size = np.bincount(text, minlength=len(words.bounds) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(first + text)), pa.array(element.view(np.int64)), pa.array(size[text])],
                names=["doc_id", "element", "size"])
            first += len(words.bounds) - 1


def _likely_pairs(docs: DataFrame, members: DataFrame, least: float) -> DataFrame:
    """Pairs of ``members`` (doc_id, label, apart) with different labels, one of
    them apart, that may be at least ``least`` similar.

    Two similar sets share an element among the rarest of each: with a set's
    elements in order of their frequency, the first (1 - least) of it and one
    more are enough. Where in both orders the first shared one stands bounds what
    can follow it. Both bounds are exact, so no similar pair is missed.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    elements = stored(docs.select("doc_id", "text").join(members.select("doc_id"), "doc_id")
                      .select("doc_id", "text").mapInArrow(_elements, f"doc_id {kind}, element long, size long"), "elements")
    common = elements.groupBy("element").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    own = Window.partitionBy("doc_id")
    # Elements that no other member has come first in the order; only their number matters.
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "element")) - 1
    rare = (elements.join(common, "element").withColumn("place", place)
            .filter(F.col("place") <= F.col("size") - F.ceil(F.col("size") * least - 1e-9))
            .select("doc_id", "element", "size", (F.col("size") - F.col("place")).alias("left")))
    rare = stored(rare.join(members, "doc_id"), "rare")
    other = rare.filter("apart").select("element", F.col("doc_id").alias("src"), F.col("size").alias("other_size"),
                                        F.col("left").alias("other_left"), F.col("label").alias("other_label"))
    overlap = (F.col("size") + F.col("other_size")) * (least / (1 + least)) - 1e-6
    return (rare.join(other, "element")
            .filter((F.col("label") != F.col("other_label")) & (F.least("left", "other_left") >= overlap))
            .select(F.greatest("src", "doc_id").alias("src"), F.least("src", "doc_id").alias("dst")).distinct())


def near_duplicate_groups(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """One row (doc_id, group_id) per document; group_id is the group's smallest doc_id.

    Documents are in one group when a chain of pairs, each at least ``least``
    similar, joins them. Case and white space don't count. Exact copies are
    reduced to one representative before anything is compared. Then each band
    bucket's members are compared with its hub only: the member that shares its
    buckets with the most documents, which among edited copies is the one
    closest to their common source. Where that leaves a bucket in several
    groups, a prefix filter over the members' rarest shingles finds every pair
    between groups that can be similar enough. So a bucket of n copies costs
    about n comparisons, texts that merely share a common passage cost none, and
    no similar pair of a bucket is left out.

    NULL, empty and blank texts are alike to nothing and form groups of one.
    Other columns are ignored. ``doc_id`` must be unique and not NULL.
    """
    signed = stored(docs.select("doc_id", "text").mapInArrow(
        sign_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content_a long, content_b long, "
                      "bands array<long>"), "signatures")
    copies = signed.groupBy("content_a", "content_b").agg(F.min("doc_id").alias("first_id"))
    copies = stored(copies, "copies")
    firsts = signed.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    member = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    member = stored(member.join(shared, "bucket"), "members")
    reach = member.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    hubs = member.join(reach, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", "reach").alias("hub"))
    member = stored(member.select("doc_id", "bucket").join(hubs, "bucket"), "members")

    tried = member.filter("doc_id != hub").select(F.col("doc_id").alias("src"), F.col("hub").alias("dst")).distinct()
    links = stored(_verified(tried, docs, least), "links")
    labels = stored(component_labels(links), "labels")

    hub_label = labels.select(F.col("node").alias("hub"), F.col("label").alias("hub_label"))
    placed = stored(
        member.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").join(hub_label, "hub", "left")
        .select("bucket", "doc_id", "hub", F.coalesce("label", "doc_id").alias("label"),
                F.coalesce("hub_label", "hub").alias("hub_label")), "placed")
    split = placed.filter("label != hub_label").select("bucket").distinct()
    open_docs = stored(placed.join(split, "bucket").groupBy("doc_id").agg(
        F.first("label").alias("label"), F.max(F.col("label") != F.col("hub_label")).alias("apart")), "open")
    rest = _likely_pairs(docs, open_docs, least)
    links = links.unionByName(_verified(rest, docs, least))
    labels = component_labels(links)

    groups = (copies.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("content_a", "content_b", F.coalesce("label", "first_id").alias("group_id")))
    found = signed.select("doc_id", "content_a", "content_b").join(groups, ["content_a", "content_b"])
    return (docs.select("doc_id").join(found.select("doc_id", "group_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id")))
