"""Words of Arrow text batches as 64-bit hashes, computed on whole buffers.

A batch of texts is one run of UTF-8 bytes. Word borders come from a table of
byte classes and word hashes from prefix sums of a polynomial, so no Python
object is made per word. Texts are handled in chunks of about a megabyte, and
memory follows the chunk (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_WHITE = [9, 10, 11, 12, 13, 32]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _classes(letters: int, digits: int, symbols: int) -> np.ndarray:
    table = np.full(256, letters, np.uint8)
    for code in range(128):
        if not chr(code).isalpha():
            table[code] = digits if chr(code).isdigit() else symbols
    table[_WHITE] = 0
    return table


#: Words are runs of bytes of one class; class 0 separates words.
BY_SPACE = _classes(1, 1, 1)
WORDS_AND_SYMBOLS = _classes(1, 1, 2)
WORDS = _classes(1, 1, 0)
LETTERS = _classes(1, 0, 0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of one odd number modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.table = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, CHUNK_BYTES + 1), self.base)
            steps[0] = 1
            self.table = np.multiply.accumulate(steps)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


@dataclass
class Words:
    """Words of a run of texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    running: np.ndarray

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between any starts and ends."""
        return mix((self.running[ends] - self.running[starts]) * _DOWN.upto(len(self.running))[starts])

    def prefixes(self, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of each word, or of all of a shorter one."""
        return self.pieces(self.starts, np.minimum(self.starts + size, self.ends))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        """For each word, the number of its text within the run."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def words_of(texts: pa.Array, classes: np.ndarray = BY_SPACE, lower: Callable = pc.utf8_lower) -> Iterator[Words]:
    """Lower-cased words of a text array, chunk after chunk in order.

    NULL and empty texts have no words; every text belongs to exactly one chunk.
    """
    lowered = lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    if isinstance(lowered, pa.ChunkedArray):
        lowered = lowered.combine_chunks()
    _, offsets, data = lowered.buffers()
    n = len(lowered)
    if n == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[lowered.offset:lowered.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield _hash_chunk(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], classes)
        first = last


def _hash_chunk(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    size = len(data)
    kind = classes[data]
    border = np.ones(size + 1, bool)
    border[1:-1] = kind[1:] != kind[:-1]
    border[offsets] = True
    edges = np.flatnonzero(border)
    inside = kind[edges[:-1]] > 0 if size else np.zeros(0, bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    total = np.zeros(size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP.upto(size), out=total[1:])
    words = Words(data, starts, ends, starts, np.searchsorted(starts, offsets), total)
    words.hashes = words.pieces(starts, ends)
    return words


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of n consecutive words within each text, and their bounds.

    A text of fewer than n words has none.
    """
    total = max(len(hashes) - n + 1, 0)
    out = np.zeros(total, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i:i + total]
    counts = np.diff(bounds)
    kept = np.maximum(counts - n + 1, 0)
    room = np.repeat(bounds[1:], counts)[:total] - np.arange(total) >= n
    return mix(out[room]), np.concatenate(([0], np.cumsum(kept)))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of bounds; 0 for an empty one."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
