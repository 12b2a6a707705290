"""Toxic text by a small convolutional network over hashed word embeddings.

Filters of several widths slide over the words of a text and the strongest
response of each filter (max pooling) feeds a logistic output, so one insult in
a long text is enough. A word's vector is the sum of one for the whole word and
two for its beginning, so unseen endings of a known insult count too. The network learns from all labelled texts.
Thresholds are calibrated by the language that the text itself looks like: each
language's threshold is moved to a score of 0.5.
"""

from __future__ import annotations

import copy
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .tokens import WORDS, Words, mix, words_of

WIDTHS = (1, 2, 3)


@dataclass
class ToxicityModel:
    embeddings: np.ndarray                 # (buckets, size)
    filters: list[np.ndarray]              # one (width, size, filters) for each width
    filter_bias: np.ndarray                # (all filters,)
    output: np.ndarray                     # (all filters,)
    bias: np.ndarray                       # (1,)
    language_words: np.ndarray             # (buckets, languages): log-likelihood of a word
    shift: np.ndarray                      # (languages,): calibrated logit threshold


def _ids(words: Words, buckets: int) -> np.ndarray:
    """Three embedding rows for each word: the word and its first 4 and 6 bytes."""
    parts = [words.hashes, words.prefixes(4) + np.uint64(4), words.prefixes(6) + np.uint64(6)]
    return np.stack([(mix(p) % np.uint64(buckets)).astype(np.int64) for p in parts], 1)


def _vectors(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return table[ids[:, 0]] + table[ids[:, 1]] + table[ids[:, 2]]


def _pooled(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strongest response of every filter in each text, and where it starts.

    A filter that reaches past the end of its text sees zeros there.
    """
    texts, vectors = len(bounds) - 1, _vectors(model.embeddings, ids)
    full = np.flatnonzero(np.diff(bounds) > 0)
    best = np.zeros((texts, len(model.output)), np.float32)
    place = np.zeros((texts, len(model.output)), np.int64)
    if not len(full):
        return best, place
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(ids))
    at = 0
    for width, weights in zip(WIDTHS, model.filters, strict=True):
        response = vectors @ weights[0]
        for k in range(1, width):
            response[:-k] += (vectors[k:] @ weights[k]) * (left[:-k, None] > k)
        columns = slice(at, at + response.shape[1])
        best[full, columns] = np.maximum.reduceat(response, bounds[full], axis=0)
        if texts <= 64:
            for t in full:
                place[t, columns] = bounds[t] + response[bounds[t]:bounds[t + 1]].argmax(0)
        at += response.shape[1]
    return best, place


def _logits(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    pooled, _ = _pooled(model, ids, bounds)
    return np.maximum(pooled + model.filter_bias, 0) @ model.output + model.bias


def _languages(model: ToxicityModel, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros((len(bounds) - 1, model.language_words.shape[1]))
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        total[full] = np.add.reduceat(model.language_words[ids[:, 0]], bounds[full], axis=0)
    return total.argmax(1)


def _word_ids(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all words of some texts, and where each text begins and ends."""
    parts = list(words_of(texts, WORDS))
    ids = np.concatenate([np.zeros((0, 3), np.int32), *(_ids(p, buckets).astype(np.int32) for p in parts)])
    return ids, np.cumsum(np.concatenate([np.zeros(1, np.int64), *(p.counts for p in parts)]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), HELD_TEXTS):
            yield batch.slice(at, HELD_TEXTS)


def _chunks(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list]]:
    """Embedding rows, bounds, labels and languages of the texts, about a megabyte at a time."""
    for batch in _slices(batches):
        labels, langs, at = _labels(batch), batch.column("lang").to_pylist(), 0
        for words in words_of(batch.column("text"), WORDS):
            end = at + len(words.counts)
            yield _ids(words, buckets), words.bounds, labels[at:end], langs[at:end]
            at = end


def _labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("label").cast(pa.int64()).to_numpy(zero_copy_only=False)


# ------------------------------------------------------------ training

#: What a training step finds in one part of the texts: whole numbers, whose sums don't depend on their order.
FOUND = pa.schema([("key", pa.int64()), ("sums", pa.list_(pa.int64()))])
#: Texts that a task holds at once.
HELD_TEXTS = 1 << 12
#: Parameters are summed in steps of this size.
FINEST = 2.0 ** -30
#: Logits are counted in steps of this size to find thresholds, up to the farthest one.
LOGIT_STEP, FARTHEST = 1e-3, 60.0


def _found(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * sums.shape[1]
    values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(sums.ravel().astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), values], schema=FOUND)


def _total(texts: DataFrame | pd.DataFrame, step: Callable, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Run a step on every part of the texts and sum what it finds by key: keys and (keys, width) sums."""
    if isinstance(texts, pd.DataFrame):
        table = pa.Table.from_batches(step(iter([pa.RecordBatch.from_pandas(texts)])), FOUND)
    else:
        sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
        table = texts.mapInArrow(step, "key long, sums array<long>").groupBy("key").agg(sums.alias("sums")).toArrow()
    values = table["sums"].combine_chunks().flatten() if len(table) else pa.array([], pa.int64())
    return table["key"].to_numpy(), values.to_numpy().reshape(-1, width)


def train_toxicity_model(texts: DataFrame | pd.DataFrame, buckets: int = 1 << 17, size: int = 8, filters: int = 6,
                         epochs: int = 6, rate: float = 0.05) -> ToxicityModel:
    """Learn from all rows of (text, label, lang); label 1 marks toxic text.

    A Spark table also has doc_id, by which its texts are dealt out to tasks. In each
    epoch every task trains the network on its own texts, and the next epoch starts from the
    mean of what they learnt. The driver only holds the network and its counts by bucket.

    The first embedding dimension starts at each word's log-odds in the texts
    and one filter of each width starts aligned with it; training (Adagrad on
    balanced batches) moves everything from there. Words that the texts lack
    keep a zero vector and can't raise a score. Without both classes the model
    is constant. ``lang`` serves only to calibrate thresholds; where it is NULL
    the row is calibrated with the rest under one common language.
    """
    if isinstance(texts, pd.DataFrame):
        return _train(texts, texts.assign(count=1), buckets, size, filters, epochs, rate)
    mixed = texts.repartition("doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    held = stored(mixed.select("text", "label", "lang"), "labelled-texts")
    groups = held.groupBy("lang", "label").count().toPandas()
    return _train(held, groups, buckets, size, filters, epochs, rate)


def _train(texts: DataFrame | pd.DataFrame, groups: pd.DataFrame, buckets: int, size: int, filters: int,
           epochs: int, rate: float) -> ToxicityModel:
    """``groups`` has the number of texts by lang and label."""
    names = sorted(set(groups["lang"].fillna("")))
    texts_of = [int(groups.loc[groups["label"] == side, "count"].sum()) for side in (0, 1)]
    random = np.random.default_rng(11)

    known, found = _total(texts, partial(_count_words, names=names, buckets=buckets), 2 + len(names))
    seen = np.zeros((buckets, 2 + len(names)))
    seen[known] = found
    in_language = seen[:, 2:] if names else np.zeros((buckets, 1))
    language_words = np.log((in_language + 0.1) / (in_language.sum(0) + 0.1 * buckets)).astype(np.float32)

    embeddings = np.zeros((buckets, size), np.float32)
    embeddings[np.sort(known)] = random.normal(0, 0.01, (len(known), size))
    model = ToxicityModel(
        embeddings, [random.normal(0, 0.1, (w, size, filters)).astype(np.float32) for w in WIDTHS],
        np.full(len(WIDTHS) * filters, -0.5, np.float32), np.full(len(WIDTHS) * filters, 0.1, np.float32),
        np.full(1, -2.0), language_words, np.zeros(max(len(names), 1)))
    if not all(texts_of):
        return model
    shares = seen[:, :2] / texts_of + 0.01
    embeddings[:, 0] += np.maximum(np.log(shares[:, 1] / shares[:, 0]), 0)
    for weights in model.filters:
        weights[0, 0, 0], model.output[:] = 1.0, np.abs(model.output)

    squares = [np.full(p.shape, 1e-2, p.dtype) for p in _parameters(model)]
    for epoch in range(epochs):
        step = partial(_learn, model=model, squares=squares, epoch=epoch, epochs=epochs, rate=rate)
        rows, moved = _total(texts, step, 1 + 2 * size)
        change = np.zeros((len(_rows(squares, size)), 2 * size))
        change[rows] = moved[:, 1:] * FINEST / moved[:, :1]      # the mean over the tasks that changed a row
        _add(_parameters(model), change[:, :size])
        _add(squares, change[:, size:])

    keys, counts = _total(texts, partial(_count_logits, model=model), 2)
    order = np.argsort(keys)
    (steps, guessed), counts = np.divmod(keys[order], len(names)), counts[order]
    common = _threshold(*_by_logit(steps, counts))
    for k in range(len(names)):
        here = guessed == k
        enough = counts[here].sum(0).min() >= 10
        model.shift[k] = _threshold(*_by_logit(steps[here], counts[here])) if enough else common
    return model


def _count_words(batches: Iterator[pa.RecordBatch], names: list[str], buckets: int) -> Iterator[pa.RecordBatch]:
    """For each bucket, its other and its toxic texts, then its words in each language."""
    seen, number = np.zeros((buckets, 2 + len(names)), np.int64), {name: k for k, name in enumerate(names)}
    for ids, bounds, labels, langs in _chunks(batches, buckets):
        text = np.repeat(np.arange(len(labels)), np.diff(bounds))
        pairs = np.unique(np.repeat(text, 3) * buckets + ids.ravel())
        lang = np.array([number[name or ""] for name in langs], int)[text]
        for side in (0, 1):
            seen[:, side] += np.bincount(pairs[labels[pairs // buckets] == side] % buckets, minlength=buckets)
        for k in np.unique(lang):
            seen[:, 2 + k] += np.bincount(ids[lang == k, 0], minlength=buckets)
    known = np.flatnonzero(seen.any(1))
    yield _found(known, seen[known])


def _count_logits(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Other and toxic texts for each step of the logit and language that the text looks like."""
    languages, counts = model.language_words.shape[1], Counter()
    for ids, bounds, labels, _ in _chunks(batches, len(model.embeddings)):
        logits = np.clip(_logits(model, ids, bounds), -FARTHEST, FARTHEST)
        steps = np.rint(logits / LOGIT_STEP).astype(np.int64)
        counts.update(zip((steps * languages + _languages(model, ids, bounds)).tolist(), labels.tolist(), strict=True))
    keys = np.array(sorted({key for key, _ in counts}), np.int64)
    yield _found(keys, np.array([[counts[key, side] for side in (0, 1)] for key in keys.tolist()], np.int64).reshape(-1, 2))


def _by_logit(steps: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct logits in order, with the other and toxic texts of each."""
    values, first = np.unique(steps, return_index=True)
    return values * LOGIT_STEP, np.add.reduceat(counts, first, axis=0)


def _threshold(logits: np.ndarray, counts: np.ndarray) -> float:
    """The cut with the fewest errors; within a clean gap, its middle."""
    others, toxic = counts.T
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(others[::-1])[::-1], [0]))
    cuts = np.concatenate(([logits[0] - 1], (logits[1:] + logits[:-1]) / 2, [logits[-1] + 1]))
    least = np.flatnonzero(errors == errors.min())
    return float(cuts[least[len(least) // 2]])


def _parameters(model: ToxicityModel) -> list[np.ndarray]:
    return [model.embeddings, *model.filters, model.filter_bias, model.output, model.bias]


def _rows(arrays: list[np.ndarray], size: int) -> np.ndarray:
    """All values in rows as long as an embedding, padded with zeros."""
    flat = np.concatenate([a.ravel() for a in arrays])
    return np.pad(flat, (0, -len(flat) % size)).reshape(-1, size)


def _add(arrays: list[np.ndarray], rows: np.ndarray) -> None:
    """Add rows, laid out as ``_rows`` does, to the arrays in place."""
    flat, at = rows.ravel(), 0
    for a in arrays:
        a += flat[at:at + a.size].reshape(a.shape).astype(a.dtype)
        at += a.size


def _learn(batches: Iterator[pa.RecordBatch], model: ToxicityModel, squares: list[np.ndarray], epoch: int,
           epochs: int, rate: float) -> Iterator[pa.RecordBatch]:
    """Train a copy of the network for one epoch; how its parameters and their squared gradients changed."""
    model, squares, size = copy.deepcopy(model), copy.deepcopy(squares), model.embeddings.shape[1]
    state = lambda: np.hstack([_rows(_parameters(model), size), _rows(squares, size)])
    before = state()
    for number, batch in enumerate(_slices(batches)):
        ids, bounds = _word_ids(batch.column("text"), len(model.embeddings))
        _fit(model, squares, ids, bounds, _turns(_labels(batch), number, epoch, epochs), rate)
    change = np.rint((state() - before) / FINEST).astype(np.int64)
    moved = np.flatnonzero(change.any(1))
    yield _found(moved, np.column_stack([np.ones(len(moved), np.int64), change[moved]]))


def _turns(labels: np.ndarray, seed: int, epoch: int, epochs: int, batch: int = 32) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches with as many toxic as other texts: (texts, labels).

    An epoch takes all texts of the rarer label, and all epochs together take every text.
    """
    random = np.random.default_rng([11, seed])
    sides = [random.permutation(np.flatnonzero(labels == side)) for side in (0, 1)]
    fewer, more = sorted(map(len, sides))
    if not fewer:
        return
    turn = max(fewer, math.ceil(more / epochs))
    random = np.random.default_rng([11, seed, epoch])
    taken = [random.permutation(side[np.arange(epoch * turn, (epoch + 1) * turn) % len(side)]) for side in sides]
    for at in range(0, turn, batch // 2):
        rows = np.concatenate([side[at:at + batch // 2] for side in taken])
        yield rows, labels[rows]


def _fit(model: ToxicityModel, squares: list[np.ndarray], ids: np.ndarray, bounds: np.ndarray,
         turns: Iterator[tuple[np.ndarray, np.ndarray]], rate: float) -> None:
    """Adagrad over batches of texts; ``squares`` sums the squared gradients of each parameter."""
    on_words, *on_filters, on_bias, on_output, on_rest = squares
    for rows, labels in turns:
        spans = [np.arange(bounds[r], bounds[r + 1]) for r in rows]
        own = ids[np.concatenate(spans)]
        if not len(own):
            continue
        ends = np.concatenate(([0], np.cumsum([len(s) for s in spans])))
        pooled, place = _pooled(model, own, ends)
        active = pooled + model.filter_bias
        hidden = np.maximum(active, 0)
        p = 1 / (1 + np.exp(-np.clip(hidden @ model.output + model.bias, -30, 30)))
        error = ((p - labels) / len(rows)).astype(np.float32)
        back = error[:, None] * model.output * (active > 0) * (np.diff(ends) > 0)[:, None]
        grad = hidden.T @ error
        on_output += grad ** 2
        model.output -= rate * grad / np.sqrt(on_output)
        on_rest += error.sum() ** 2
        model.bias -= rate * error.sum() / np.sqrt(on_rest)
        grad = back.sum(0)
        on_bias += grad ** 2
        model.filter_bias -= rate * grad / np.sqrt(on_bias)
        at = 0
        for j, (width, weights) in enumerate(zip(WIDTHS, model.filters, strict=True)):
            n = weights.shape[2]
            for k in range(width):
                where = place[:, at:at + n] + k
                inside = where < ends[1:, None]
                word = own[np.minimum(where, len(own) - 1).ravel()]
                pull = back[:, at:at + n] * inside
                seen = _vectors(model.embeddings, word).reshape(*where.shape, -1)
                on_filter = np.einsum("tf,tfs->sf", pull, seen)
                on_word = np.repeat((pull[:, :, None] * weights[k].T[None]).reshape(len(word), -1), 3, axis=0)
                on_filters[j][k] += on_filter ** 2
                weights[k] -= rate * on_filter / np.sqrt(on_filters[j][k])
                np.add.at(on_words, word.ravel(), on_word ** 2)
                np.subtract.at(model.embeddings, word.ravel(), rate * on_word / np.sqrt(on_words[word.ravel()]))
            at += n


def toxicity_scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Calibrated probability that each text is toxic."""
    scores = [np.zeros(0)]
    for words in words_of(texts, WORDS):
        ids = _ids(words, len(model.embeddings))
        logit = _logits(model, ids, words.bounds) - model.shift[_languages(model, ids, words.bounds)]
        scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return np.concatenate(scores)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, score) per document, scored on its whole text.

    NULL, empty and wordless texts get the network's resting score, which is
    below the threshold. Other columns of ``docs`` are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(toxicity_scores(batch.column(1), held.value), pa.float64())],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                           "score double")
