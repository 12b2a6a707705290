"""Benchmark passages in documents, found by q-gram counting and banded alignment.

White space and letter case are set aside. If a document holds a benchmark item
with at most e edits, the two share at least ``m - q + 1 - q * e`` q-grams that
lie within e diagonals of each other (the q-gram lemma, m being the item's
length). Shared q-grams are counted in overlapping diagonal bands; a banded
alignment then decides about the few regions that reach the bound.

Items may share whole sentences. q-grams that many passages hold are left out of the
index as far as a passage's bound allows, and its bound falls by as many, so nothing
is lost and a shared sentence alone makes no candidates.

Long items are searched as overlapping passages, each with an edit budget of its
own, so a document that quotes only a part of an item is found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import BY_SPACE, words_of

Q = 8
#: Bytes; shorter items must be in the text as they are, and those below ``Q`` bytes match nothing.
LEAST_LENGTH = 30
#: Bytes of a passage at most, about 50 words.
PASSAGE_LENGTH = 250
_SLOTS = 22
#: A q-gram at more places than this in the benchmark is common; a passage's bound never falls below LEAST_SHARED for them.
COMMON, LEAST_SHARED = 50, 8
#: Places of shared q-grams that are held at a time, about.
HELD_PLACES = 4_000_000


def _squeezed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased bytes without white space, the bounds of each text, and where words begin or end."""
    for words in words_of(texts):
        kept = BY_SPACE[words.data] > 0
        sizes = np.concatenate(([0], np.cumsum(kept)))
        ends = np.where(words.counts > 0, words.ends[np.minimum(words.bounds[1:], len(words.ends)) - 1]
                        if len(words.ends) else 0, 0)
        borders = np.zeros(sizes[-1] + 1, bool)
        borders[sizes[words.starts]] = borders[sizes[words.ends]] = True
        yield words.data[kept], np.concatenate(([0], np.maximum.accumulate(sizes[ends]))), borders


def _grams(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), 0, (1,)).copy()


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)


def _passages(size: int) -> list[tuple[int, int]]:
    """Bounds of the parts of an item, and of those from the middle of one part to the middle of the next.

    The parts cover the item without overlap: if it is in a text within its
    edit budget, so is one of them.
    """
    parts = -(-size // PASSAGE_LENGTH)
    halves = [size * i // (2 * parts) for i in range(2 * parts + 1)]
    return list(zip(halves[:-2], halves[2:], strict=True))


@dataclass
class PassageIndex:
    """q-grams of the passages of a block of benchmark items."""

    items: list
    owner: list[int]           # number of each passage's item
    texts: list[np.ndarray]
    edits: np.ndarray          # edit budget of each passage
    least: np.ndarray          # shared q-grams that the budget implies
    grams: np.ndarray          # sorted distinct q-grams
    first: np.ndarray          # bounds of each one's places
    place_item: np.ndarray
    place_at: np.ndarray
    _seen: np.ndarray | None = field(default=None, repr=False)

    def seen(self) -> np.ndarray:
        """A quick table that no q-gram of the block fails."""
        if self._seen is None:
            self._seen = np.zeros(1 << _SLOTS, bool)
            self._seen[_slot(self.grams)] = True
        return self._seen


def index_passages(items: list, texts: list[str | None], error_rate: float = 0.05) -> PassageIndex:
    """Index items by their q-grams; a passage may differ by ``error_rate`` of its length."""
    kept_items, owners, kept, grams, owner, at = [], [], [], [np.zeros(0, np.uint64)], [np.zeros(0, int)], [np.zeros(0, int)]
    first = 0
    for data, bounds, _ in _squeezed(pa.array(texts, pa.large_string())):
        for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if b - a < Q:
                continue
            for start, end in _passages(b - a):
                grams.append(_grams(data[a + start:a + end]))
                owner.append(np.full(len(grams[-1]), len(kept)))
                at.append(np.arange(len(grams[-1])))
                owners.append(len(kept_items))
                kept.append(data[a + start:a + end].copy())
            kept_items.append(items[first + i])
        first += len(bounds) - 1
    grams, owner, at = map(np.concatenate, (grams, owner, at))
    sizes = np.array([len(x) for x in kept], int)
    edits = np.where(sizes < LEAST_LENGTH, 0, np.minimum((sizes * error_rate).astype(int), (sizes - 2 * Q) // Q))
    least = sizes - Q + 1 - Q * edits
    _, which, count = np.unique(grams, return_inverse=True, return_counts=True)
    order = np.lexsort((-count[which], owner))        # each passage's most common ones first
    nth = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
    left_out = order[(count[which[order]] > COMMON) & (nth < (least - LEAST_SHARED)[owner[order]])]
    least = least - np.bincount(owner[left_out], minlength=len(kept))
    grams, owner, at = (np.delete(x, left_out) for x in (grams, owner, at))
    order = np.argsort(grams, kind="stable")
    distinct, start = np.unique(grams[order], return_index=True)
    return PassageIndex(kept_items, owners, kept, edits, least, distinct,
                        np.append(start, len(order)), owner[order], at[order])


def _regions(index: PassageIndex, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, diagonal) of bands that share enough q-grams, diagonals counted from the text's start."""
    grams = _grams(data)
    hits = np.flatnonzero(index.seen()[_slot(grams)])
    number = np.minimum(np.searchsorted(index.grams, grams[hits]), max(len(index.grams) - 1, 0))
    exact = index.grams[number] == grams[hits] if len(index.grams) else np.zeros(0, bool)
    hits, number = hits[exact], number[exact]
    text = np.searchsorted(bounds, hits, "right") - 1
    inside = hits + Q <= bounds[text + 1]
    hits, number, text = hits[inside], number[inside], text[inside]
    many = index.first[number + 1] - index.first[number]
    # In turns, so that memory stays bounded; all hits of a text come in one.
    turn = (np.cumsum(many) // HELD_PLACES)[np.searchsorted(text, text, "right") - 1]
    found = [_bands(index, bounds, *[x[turn == t] for x in (hits, number, text, many)]) for t in np.unique(turn)]
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.zeros(0, int),) * 3


def _bands(index: PassageIndex, bounds: np.ndarray, hits: np.ndarray, number: np.ndarray, text: np.ndarray,
           many: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bands of ``_regions`` for some texts' shared q-grams."""
    place = np.repeat(index.first[number] - np.cumsum(many) + many, many) + np.arange(many.sum())
    item = index.place_item[place]
    text = np.repeat(text, many)
    diagonal = np.repeat(hits, many) - bounds[text] - index.place_at[place]
    step = index.edits[item] + 1
    band = diagonal // step
    columns = [np.concatenate([x, x]) for x in (text, item)] + [np.concatenate([band, band - 1])]
    order = np.lexsort(columns[::-1])
    columns = [x[order] for x in columns]
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    start = np.flatnonzero(new)
    text, item, band = (x[start] for x in columns)
    enough = np.diff(np.append(start, len(order))) >= index.least[item]
    return text[enough], item[enough], (band * (index.edits[item] + 1))[enough]


def _distances(index: PassageIndex, data, bounds, text, item, diagonal) -> np.ndarray:
    """Fewest edits that turn each item into a part of its text near the diagonal.

    All regions advance together, one item character a step; only diagonals
    that the edit budget can reach are kept.
    """
    if not len(text):
        return np.zeros(0, int)
    edits = index.edits[item]
    sizes = np.array([len(index.texts[i]) for i in item])
    wanted = np.zeros((len(item), sizes.max()), np.uint8)
    for row, i in enumerate(item):
        wanted[row, :sizes[row]] = index.texts[i]
    shift = np.arange(-edits.max(), 2 * edits.max() + 3)
    start = (bounds[text] + diagonal)[:, None] + shift
    low, high = bounds[text][:, None], bounds[text + 1][:, None]
    cost, best = np.zeros(start.shape, int), np.full(len(item), 1 << 30)
    step = np.arange(len(shift))
    for i in range(sizes.max()):
        at = start + i
        other = (at < low) | (at >= high) | (data[np.clip(at, 0, len(data) - 1)] != wanted[:, i, None])
        now = cost + other
        now[:, :-1] = np.minimum(now[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(now - step, axis=1) + step
        ended = sizes == i + 1
        best[ended] = cost[ended].min(1)
    return best


def _stands_alone(item: np.ndarray, data: np.ndarray, low: int, high: int, borders: np.ndarray, near: int) -> bool:
    """Whether a short item is at ``near`` or one byte on, and not inside of longer ASCII words."""
    def cut(at: int) -> bool:
        return low < at < high and not borders[at] and all(x < 128 and chr(x).isalnum() for x in data[at - 1:at + 1])

    return any(low <= at <= high - len(item) and np.array_equal(data[at:at + len(item)], item)
               and not cut(at) and not cut(at + len(item)) for at in (near, near + 1))


def find_passages(texts: pa.Array, index: PassageIndex) -> list[tuple[int, int, int]]:
    """(text number, item number, edits) of every item of which a text holds a passage, without repeats.

    ``edits`` are those of the passage that fits best.
    """
    found: dict[tuple[int, int], int] = {}
    first = 0
    for data, bounds, borders in _squeezed(texts):
        text, item, diagonal = _regions(index, data, bounds)
        for start in range(0, len(text), 2000):
            part = slice(start, start + 2000)
            edits = _distances(index, data, bounds, text[part], item[part], diagonal[part])
            for t, i, d, e in zip(text[part].tolist(), item[part].tolist(), diagonal[part].tolist(), edits.tolist(), strict=True):
                if e <= index.edits[i] and (len(index.texts[i]) >= LEAST_LENGTH or _stands_alone(
                        index.texts[i], data, bounds[t], bounds[t + 1], borders, bounds[t] + d)):
                    key = first + t, index.owner[i]
                    found[key] = min(e, found.get(key, e))
        first += len(bounds) - 1
    return [(t, i, e) for (t, i), e in sorted(found.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, block_chars: int = 8_000_000,
                      error_rate: float = 0.05) -> DataFrame:
    """One row (doc_id, item_id, edits) per document and benchmark item that it holds, in whole or by a passage.

    The benchmark's size is measured first. It is sent to the tasks in blocks of
    about ``block_chars`` characters, and the documents are read once per block,
    so any benchmark fits in memory. Items below 30 bytes count only
    if found unchanged. NULL texts on either side, and items below 8 bytes, match nothing. An item given twice is reported twice.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").filter(F.octet_length("text") >= Q)
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    to = pa.schema([("doc_id", _arrow(docs, "doc_id")), ("item_id", _arrow(benchmark, "item_id")), ("edits", pa.int32())])
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        held = spark.sparkContext.broadcast(index_passages([r[0] for r in rows], [r[1] for r in rows], error_rate))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = find_passages(batch.column(1), held.value)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([t for t, _, _ in hits], pa.int64())),
                     pa.array([held.value.items[i] for _, i, _ in hits], to.field(1).type),
                     pa.array([e for _, _, e in hits], pa.int32())], schema=to)

        part = docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int")
        found = part if found is None else found.unionAll(part)
    return found


def _arrow(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(df.schema[column].dataType)
