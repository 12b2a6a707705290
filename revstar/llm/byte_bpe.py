"""Byte-level BPE: texts to token ids by a table of merge ranks, and back to bytes.

A text is split into pre-tokens, each merged on its own: the pair of lowest rank first,
the leftmost among equals. New pre-tokens are merged together as one long row of
bytes in which no pair crosses a border. Their tokens are a linked list. A bucket
per rank holds the places where such a pair starts, and a bitmap in two levels marks
the buckets that hold any, so the next rank is found by two searches for the first
set bit. All its pairs merge in one step. A merge changes the pairs around it; their old
entries stay in their buckets and are skipped when their turn comes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

#: Pre-tokens: English contractions, then runs of letters, digits or other signs with one leading space, then white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Ids of pre-tokens that a worker remembers, about, and the characters that it encodes at a time.
REMEMBERED_IDS, CHUNK_CHARS = 3_000_000, 6_000_000


def read_ranks(path: str) -> bytes:
    """The rank file (a token in base64 and its rank on each line); its size is that of the vocabulary."""
    with open(path, "rb") as file:
        return file.read()


class RankQueue:
    """Places by rank. ``groups`` has a bit for each 512 ranks of which any has places,
    and ``marks[group]`` a bit for each of them."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.groups, self.marks = 0, {}

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()] if len(ranks) else []
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(places[a:b])
                continue
            self.buckets[rank] = [places[a:b]]
            group = rank >> 9
            self.groups |= 1 << group
            self.marks[group] = self.marks.get(group, 0) | 1 << (rank & 511)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its places, ascending."""
        group = (self.groups & -self.groups).bit_length() - 1
        lowest = self.marks[group] & -self.marks[group]
        self.marks[group] ^= lowest
        if not self.marks[group]:
            self.groups ^= 1 << group
        rank = (group << 9) + lowest.bit_length() - 1
        places = self.buckets.pop(rank)
        return rank, np.sort(places[0] if len(places) == 1 else np.concatenate(places))


class PreTokens(dict):
    """Numbers of pre-tokens, given out as they are first asked for."""

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


class ByteBPE:
    """Encoder and decoder for one rank file, in which every single byte must be a token."""

    def __init__(self, rank_file: bytes, pre_tokens: str = PRE_TOKENS):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.split = regex.compile(pre_tokens).findall
        self._forget()
        self.size = max(ranks.values()) + 1
        self.tokens = [b""] * self.size
        joins = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    joins[left * self.size + right] = rank
        self.join_keys = np.array(sorted(joins), np.int64)
        self.join_ranks = np.array([joins[key] for key in self.join_keys.tolist()], np.int32)
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)

    def _forget(self) -> None:
        """``ids[bounds[i]:bounds[i + 1]]`` are the ids of the pre-token with number i."""
        self.known, self.ids, self.bounds = PreTokens(), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two tokens make, -1 if none; a token -1 stands for a border."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.join_keys, keys), len(self.join_keys) - 1)
        return np.where((self.join_keys[at] == keys) & (right >= 0), self.join_ranks[at], -1)

    def merge(self, pieces: list[bytes], one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pre-tokens, and how many each has.

        Arrays are indexed by the byte where a token starts. Merging all pairs of a
        rank at once is right unless one of the merges makes a pair of a lower
        rank, which then had to come before the others. Pre-tokens where that
        happens are done again ``one_by_one``: a step merges only the leftmost
        pair of each.
        """
        data = np.frombuffer(b"".join(pieces), np.uint8)
        size, ends = len(data), np.cumsum([len(piece) for piece in pieces])
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), np.diff(ends, prepend=0))
        token = np.append(self.single[data], np.int32(-1))
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        after[ends - 1], before[np.append(0, ends[:-1])] = size, size
        bytes_joined = self.joined(np.repeat(self.single, 256), np.tile(self.single, 256))
        pair = np.full(size + 1, -1, np.int32)
        pair[:-2] = bytes_joined[data[:-1].astype(np.int32) * 256 + data[1:]]
        pair[ends - 1] = -1
        queue, again = RankQueue(), np.zeros(len(pieces), bool)
        start = np.flatnonzero(pair >= 0)
        queue.push(pair[start], start)
        while queue.groups:
            rank, at = queue.pop()
            at = at[pair[at] == rank]
            if one_by_one:
                first = np.append(True, owner[at[1:]] != owner[at[:-1]])[:len(at)]
                if not first.all():
                    queue.push(pair[at[~first]], at[~first])
                at = at[first]
            elif len(at) > 1 and (overlap := after[at[:-1]] == at[1:]).any():     # as in 'aaaa': every second one merges
                place = np.arange(len(at))
                begins = np.maximum.accumulate(np.where(np.append(False, overlap), 0, place))
                at = at[(place - begins) % 2 == 0]
            gone = after[at]
            end = after[gone]
            between = self.joined(np.full(len(at), rank), token[end])
            token[at], token[gone], pair[gone] = rank, -1, -1
            after[at], before[end] = end, at
            left = before[at]
            left[1:][left[1:] == at[:-1]] = size      # it has merged too
            near = np.concatenate([at, left[left < size]])
            new = pair[near] = self.joined(token[near], token[after[near]])
            for ranks, places in ((between, at), (new, near)):
                early = ranks.view(np.uint32) < rank      # -1 is a large number here
                if early.any():
                    again[owner[places[early]]] = True
            some = new >= 0
            queue.push(new[some], near[some])
        left = np.flatnonzero(token[:-1] >= 0)
        ids, counts = token[left], np.bincount(owner[left], minlength=len(pieces))
        redo = np.flatnonzero(again)
        if one_by_one or not len(redo):
            return ids, counts
        own_ids, own_counts = self.merge([pieces[i] for i in redo.tolist()], one_by_one=True)
        parts, own = np.split(ids, np.cumsum(counts)[:-1]), np.split(own_ids, np.cumsum(own_counts)[:-1])
        for i, part in zip(redo.tolist(), own, strict=True):
            parts[i] = part
        return np.concatenate(parts), np.array([len(part) for part in parts])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one text after another, and how many each has."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        numbers, ends = array("i"), []
        for text in texts:
            numbers.extend(map(self.known.__getitem__, self.split(text)))
            ends.append(len(numbers))
        new = [piece.encode() for piece in islice(self.known, len(self.bounds) - 1, None)]
        if new:
            whole = np.array([self.ranks.get(piece, -1) for piece in new], np.int32)
            ids, counts = self.merge(new)
            single = np.repeat(whole >= 0, counts)      # a pre-token that is a token stays whole
            first = np.cumsum(counts) - counts
            ids[first[whole >= 0]] = whole[whole >= 0]
            single[first] = False
            self.ids = np.append(self.ids, ids[~single])
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(np.where(whole >= 0, 1, counts)))
        numbers = np.frombuffer(numbers, np.int32) if numbers else np.zeros(0, np.int32)
        counts = self.bounds[numbers + 1] - self.bounds[numbers]
        total = np.append(0, np.cumsum(counts))
        at = np.repeat(self.bounds[numbers] - total[:-1], counts) + np.arange(total[-1])
        return self.ids[at], np.diff(total[ends], prepend=0)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _coder(rank_file: bytes, pre_tokens: str) -> ByteBPE:
    """One coder for all tasks that a Python worker runs."""
    return ByteBPE(rank_file, pre_tokens)


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "ids",
                 pre_tokens: str = PRE_TOKENS) -> DataFrame:
    """``doc_id`` and the token ids of every whole text, as an array column ``ids``.

    There are no special tokens: their names in a text are ordinary text. A NULL or
    empty text has no ids. Any other columns of ``docs`` are left out.
    """
    held = docs.sparkSession.sparkContext.broadcast(rank_file)   # one vocabulary, about a megabyte

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(held.value, pre_tokens)
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                texts, chars = [], 0
                while first + len(texts) < batch.num_rows and chars < CHUNK_CHARS:
                    texts.append(batch.column(1)[first + len(texts)].as_py() or "")
                    chars += len(texts[-1])
                found, counts = coder.encode(texts)
                offsets = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.ListArray.from_arrays(offsets, pa.array(found))],
                    ["doc_id", ids])
                first += len(texts)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text).mapInArrow(run, f"doc_id {kind}, {ids} array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``doc_id``, the ids as given, and the bytes that they stand for (NULL ids: no bytes)."""
    held = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(held.value, PRE_TOKENS)
        for batch in batches:
            bounds = np.append(0, np.cumsum(pc.fill_null(batch.column(1).value_lengths(), 0)))
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            texts = [coder.decode(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", ids, decoded])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", ids).mapInArrow(run, f"doc_id {kind}, {ids} array<int>, {decoded} binary")
