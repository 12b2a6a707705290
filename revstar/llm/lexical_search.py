"""Ranked lexical search: the best documents for each query text, exactly.

The corpus is read twice: once to count documents, words and the documents that hold
each query term, then to search. In the search, each task packs the query terms'
postings into shards: one list a term, cut into blocks of 128 documents, each block
kept as small gaps and counts beside its first and last document and the highest
value in it.

A query takes its lists by falling highest value. As soon as all lists left can
no longer lift a document into the results, the lists so far are the essential ones:
only documents found in them stay candidates. For the rest, a block's highest value
tells whether a candidate in its range still has a chance, and only blocks for which
one has are unpacked. A task keeps its best documents across its shards, which raises
the bar for the next one, and the tasks' results are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import WORDS, words_of

#: Postings in a block; documents in a shard, at most (their numbers fit in 16 bits).
BLOCK, SHARD_DOCS = 128, 60_000
#: Term numbers under which the statistics hold the count of documents and of words.
DOCUMENTS, ALL_WORDS = -1, -2


@dataclass
class Queries:
    """Search texts over one sorted vocabulary of term hashes."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]      # for each query, its distinct terms as places in the vocabulary
    repeats: list[np.ndarray]    # and how often it names each


@dataclass
class Weights:
    """A term's weight by its place in the vocabulary, and what a document's length costs."""

    term: np.ndarray
    documents: int
    words: int

    def length_cost(self, sizes: np.ndarray) -> np.ndarray:
        return 100 - 75 + 75 * sizes * self.documents // max(self.words, 1)


def _terms(texts: pa.Array) -> Iterator:
    """Terms are runs of ASCII letters, digits and all non-ASCII characters; only A-Z is lower-cased."""
    return words_of(texts, WORDS, pc.ascii_lower)


def read_queries(ids: list, texts: list[str]) -> Queries:
    """Texts that share an id are one query, which holds the terms of all of them."""
    held: dict = {}
    first = 0
    for words in _terms(pa.array(texts, pa.large_string())):
        for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            held.setdefault(ids[first + i], Counter()).update(words.hashes[a:b].tolist())
        first += len(words.bounds) - 1
    vocabulary = np.array(sorted(set().union(*held.values())), np.uint64)
    terms = [np.searchsorted(vocabulary, np.array(sorted(h), np.uint64)) for h in held.values()]
    repeats = [np.array([h[x] for x in sorted(h)], np.int64) for h in held.values()]
    return Queries(list(held), vocabulary, terms, repeats)


def _postings(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Chunk after chunk: each text's number of terms, and (text, term, count) of the query terms in it."""
    for words in _terms(texts):
        sizes = words.counts.astype(np.int64)
        place = np.searchsorted(vocabulary, words.hashes)
        known = place < len(vocabulary)
        known[known] = vocabulary[place[known]] == words.hashes[known]
        both, count = np.unique(words.text_index()[known] * len(vocabulary) + place[known], return_counts=True)
        yield sizes, both // max(len(vocabulary), 1), both % max(len(vocabulary), 1), count


class Shard:
    """Packed postings of one run of documents."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, text: np.ndarray, term: np.ndarray, count: np.ndarray,
                 weights: Weights):
        self.ids = doc_ids
        self.cost = np.append(8 * weights.length_cost(sizes), 8)     # the last entry serves the filling of short blocks
        order = np.lexsort((text, term))
        text, term, count = text[order], term[order], count[order]
        self.terms, first, length = np.unique(term, return_index=True, return_counts=True)
        blocks = -(-length // BLOCK)
        self.begins = np.concatenate(([0], np.cumsum(blocks)))
        at = np.arange(len(text)) + np.repeat(self.begins[:-1] * BLOCK - first, length)
        docs = np.full(self.begins[-1] * BLOCK, len(doc_ids), np.int64)
        counts = np.zeros(len(docs), np.int64)
        docs[at], counts[at] = text, count
        docs, counts = docs.reshape(-1, BLOCK), counts.reshape(-1, BLOCK)
        self.firsts, self.lasts = docs[:, 0].copy(), np.where(docs < len(doc_ids), docs, -1).max(1, initial=-1)
        self.gaps = _small(np.diff(docs, axis=1, prepend=docs[:, :1]))
        self.counts = _small(counts)
        self.block_peak = self.value(docs, counts).max(1, initial=0)
        self.peak = np.maximum.reduceat(self.block_peak, self.begins[:-1]) if len(self.terms) else np.zeros(0, np.int64)

    def value(self, docs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied by in a document that holds it ``counts`` times."""
        return 1_000_000_000 * counts // (1000 * counts + self.cost[docs])

    def unpack(self, blocks: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents, ascending, and the term's value in each."""
        docs = self.firsts[blocks, None] + np.cumsum(self.gaps[blocks], axis=1, dtype=np.int64)
        return docs.ravel(), self.value(docs, self.counts[blocks].astype(np.int64)).ravel()


def _small(numbers: np.ndarray) -> np.ndarray:
    """The numbers in the narrowest type that holds them."""
    top = numbers.max(initial=0)
    return numbers.astype(np.uint8 if top < 1 << 8 else np.uint16 if top < 1 << 16 else np.uint32)


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def search_shard(shard: Shard, terms: np.ndarray, weight: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(document number, score) of the shard's k best documents that score ``least`` or more, and above 0."""
    place = np.searchsorted(shard.terms, terms)
    here = place < len(shard.terms)
    here[here] = shard.terms[place[here]] == terms[here]
    place, weight = place[here], weight[here]
    bound = weight * shard.peak[place]
    order = np.argsort(-bound, kind="stable")
    rest = bound.sum() - np.cumsum(bound[order])      # what the lists after this one can add
    scores = np.zeros(len(shard.ids) + 1, np.int64)
    candidates = None
    for i, left in zip(order.tolist(), rest.tolist(), strict=True):
        a, b = shard.begins[place[i]], shard.begins[place[i] + 1]
        if candidates is None:
            docs, value = shard.unpack(slice(a, b))
            scores[docs] += weight[i] * value
            if left < max(least, scores.max()):
                least = max(least, _kth(scores[:-1], k))
            if left < least:
                candidates = np.flatnonzero(scores[:-1] + left >= least)
            continue
        sums = scores[candidates]
        block = a + np.searchsorted(shard.lasts[a:b], candidates)
        inside = block < b
        possible = sums + left
        possible[inside] += weight[i] * shard.block_peak[block[inside]]
        alive = possible >= least
        candidates, block, inside = candidates[alive], block[alive], inside[alive]
        wanted = np.unique(block[inside])
        if len(wanted):
            docs, value = shard.unpack(wanted)
            at = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
            hit = docs[at] == candidates
            scores[candidates[hit]] += weight[i] * value[at[hit]]
            least = max(least, _kth(scores[candidates], k))
    found = np.arange(len(shard.ids)) if candidates is None else candidates
    found = found[scores[found] >= max(least, 1)]
    best = np.lexsort((shard.ids[found], -scores[found]))[:k]
    return found[best], scores[found[best]]


def _shards(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, weights: Weights) -> Iterator[Shard]:
    """Shards of at most SHARD_DOCS documents."""
    parts: list[tuple] = []
    held = 0

    def close() -> Shard:
        ids, sizes, text, term, count = map(np.concatenate, zip(*parts, strict=True))
        return Shard(ids, sizes, text, term, count, weights)

    for batch in batches:
        for start in range(0, batch.num_rows, SHARD_DOCS):
            part = batch.slice(start, SHARD_DOCS)
            if held and held + part.num_rows > SHARD_DOCS:
                yield close()
                parts, held = [], 0
            ids, at = part.column(0).to_numpy(zero_copy_only=False), 0
            for sizes, text, term, count in _postings(part.column(1), vocabulary):
                parts.append((ids[at:at + len(sizes)], sizes, text + held, term, count))
                at, held = at + len(sizes), held + len(sizes)
    if parts:
        yield close()


def corpus_weights(docs: DataFrame, queries) -> Weights:
    """Weights of the query terms, from all documents. ``queries`` is a broadcast."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = queries.value.vocabulary
        holders, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for sizes, _, term, _ in _postings(batch.column(0), vocabulary):
                holders += np.bincount(term, minlength=len(vocabulary))
                documents, words = documents + int((sizes > 0).sum()), words + int(sizes.sum())
        some = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [DOCUMENTS, ALL_WORDS])),
                                          pa.array(np.append(holders[some], [documents, words]))], ["term", "n"])

    # One row for each query term at most, so the driver's share is bounded by the queries.
    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(sums.collect())
    documents, words = found.pop(DOCUMENTS, 0), found.pop(ALL_WORDS, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(i, 0) + 1)))
                       for i in range(len(queries.value.vocabulary))], np.int64)
    return Weights(weight, documents, words)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """The ``k`` best documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id (a whole number) and text, ``items`` item_id and text. A
    document scores by how often it holds the item's terms, less for terms that many
    documents hold and for long documents; repeats in the item count. All of it is
    whole-number arithmetic, so results don't depend on how the documents are split.
    Equal scores go by doc_id; documents that score 0 are left out.

    NULL and empty texts match nothing. Texts under one item_id are one item, equal
    rows once. A repeated document is ranked as often as it is there. The items' size is measured
    first; they go to the tasks in blocks of about ``block_chars`` characters, and the
    documents are read anew for each block. Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    items = items.filter(F.length("text") > 0).select("item_id", "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    parts = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        queries = spark.sparkContext.broadcast(read_queries([r[0] for r in rows], [r[1] for r in rows]))
        weights = corpus_weights(docs, queries)

        def search(batches: Iterator[pa.RecordBatch], queries=queries, weights=weights) -> Iterator[pa.RecordBatch]:
            held = queries.value
            best: list[list[tuple[int, int]]] = [[] for _ in held.ids]
            for shard in _shards(batches, held.vocabulary, weights):
                for heap, terms, repeats in zip(best, held.terms, held.repeats, strict=True):
                    least = -heap[-1][0] if len(heap) == k else 0
                    found, scores = search_shard(shard, terms, repeats * weights.term[terms], k, least)
                    if len(found):
                        heap += zip((-scores).tolist(), shard.ids[found].tolist(), strict=True)
                        heap.sort()
                        del heap[k:]
            rows = [(i, doc, -score) for i, heap in enumerate(best) for score, doc in heap]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.int64()) for n in range(3)],
                                             ["item", "doc_id", "score"])

        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item long, doc_id long, score long")
        numbers = spark.createDataFrame(list(enumerate(queries.value.ids)), f"item long, item_id {kind}")
        parts.append(found.join(F.broadcast(numbers), "item"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
