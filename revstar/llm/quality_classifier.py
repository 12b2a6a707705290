"""Text quality by hashed word n-grams and logistic regression.

Weights are learnt with follow-the-regularised-leader updates (FTRL-proximal):
each weight has its own step size, and weights with little evidence stay
exactly zero, so unseen words don't move a score. Scoring a text is the sparse
dot product of its n-gram frequencies with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from .tokens import WORDS_AND_SYMBOLS, Words, ngrams, sums, words_of

#: Stands for "the same word again", so that repetition is learnt apart from the word.
_AGAIN = np.uint64(0x5A17)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float


def _features(words: Words, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed 1-, 2- and 3-grams with their bounds per text."""
    hashes = words.hashes.copy()
    again = np.zeros(len(hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    first = words.bounds[:-1]
    again[first[first < len(hashes)]] = False
    hashes[again] = _AGAIN
    return [((h % np.uint64(buckets)).astype(np.int64), bounds)
            for h, bounds in (ngrams(hashes, words.bounds, n) for n in (1, 2, 3))]


def train_quality_model(sample: pd.DataFrame, buckets: int = 1 << 18, steps: int = 12_000, alpha: float = 2.0,
                        beta: float = 1.0, l1: float = 0.02, l2: float = 0.001) -> QualityModel:
    """Learn from rows of (text, label); label 1 marks good text.

    Both classes weigh the same in total; small samples are passed over more
    often, until about ``steps`` updates are done. Without rows, or with a
    single class, the model is empty and gives every text the same score.
    """
    z, n = np.zeros(buckets + 1), np.zeros(buckets + 1)
    rows = []
    for words in words_of(pa.array(sample["text"], pa.large_string()), WORDS_AND_SYMBOLS):
        parts = _features(words, buckets)
        for i in range(len(words.bounds) - 1):
            found = np.concatenate([f[b[i]:b[i + 1]] for f, b in parts])
            ids, counts = np.unique(found, return_counts=True)
            rows.append((np.append(ids, buckets), np.append(counts / max(words.counts[i], 1), 1.0)))
    labels = sample["label"].to_numpy(float)
    share = labels.mean() if len(labels) else 0.0
    if 0 < share < 1:
        order = np.random.default_rng(7)
        for _ in range(max(3, -(-steps // len(rows)))):
            for i in order.permutation(len(rows)):
                ids, x = rows[i]
                zi, ni = z[ids], n[ids]
                w = -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((beta + np.sqrt(ni)) / alpha + l2)
                p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
                g = (p - labels[i]) * x * (0.5 / share if labels[i] else 0.5 / (1 - share))
                z[ids] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
                n[ids] += g * g
    weights = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def quality_scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Probability that each text is good."""
    scores = [np.zeros(0)]
    for words in words_of(texts, WORDS_AND_SYMBOLS):
        logit = sum(sums(model.weights[ids], bounds) for ids, bounds in _features(words, len(model.weights)))
        logit = model.bias + logit / np.maximum(words.counts, 1)
        scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return np.concatenate(scores)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row (doc_id, score) per document, scored on its whole text.

    NULL, empty and blank texts have no n-grams and get the model's base score.
    Other columns of ``docs`` are ignored. Repeated rows give repeated results.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(quality_scores(batch.column(1), held.value), pa.float64())],
                names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                           "score double")
