"""Language of mixed-language text by a linear-chain conditional random field.

Every word gets a language from its beginning, ending, letter triples and, for
common words, the word itself; learned transitions tie neighbouring words
together. Forward-backward gives each word's probabilities, and a document's
language is the one that holds most of its words. Texts are worked through in
stretches of 64 words at once, with the probabilities carried from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import LETTERS, Words, mix, words_of

STRETCH = 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    lexicon: np.ndarray        # (buckets,): whether a common word falls here
    weights: np.ndarray        # (buckets, languages)
    transitions: np.ndarray    # (languages, languages), logarithmic


def _features(words: Words, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Five hashed features of each word, then its letter triples and where each word's begin."""
    buckets = np.uint64(len(lexicon))
    place = lambda hashes, kind: (mix(hashes + np.uint64(kind)) % buckets).astype(np.int64)
    whole = place(words.hashes, 1)
    fixed = np.stack([np.where(lexicon[whole], whole, 0), place(words.prefixes(2), 2), place(words.prefixes(4), 3),
                      *(place(words.pieces(np.maximum(words.ends - n, words.starts), words.ends), n + 2)
                        for n in (2, 4))], 1)
    many = np.maximum(words.ends - words.starts - 2, 1)
    first = np.concatenate(([0], np.cumsum(many)))[:-1]
    at = np.arange(many.sum()) - np.repeat(first - words.starts, many)
    triples = place(words.pieces(at, np.minimum(at + 3, np.repeat(words.ends, many))), 7)
    return fixed, triples, first


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers in rows of up to 64 words of one text, each row's length, and its place in its text."""
    pieces = -(-np.diff(bounds) // STRETCH)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = np.repeat(bounds[:-1], pieces) + number * STRETCH
    cells = start[:, None] + np.arange(STRETCH)
    filled = cells < np.repeat(bounds[1:], pieces)[:, None]
    return np.where(filled, cells, 0), filled.sum(1), number


def forward_backward(scores: np.ndarray, filled: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every cell, and expected transition counts.

    ``scores`` is (rows, cells, labels); each row's filled cells come first.
    """
    rows, length, labels = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    step = np.exp(transitions)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        now = (ahead[:, t - 1] @ step) * local[:, t]
        ahead[:, t] = now / now.sum(1, keepdims=True)
    for t in range(length - 2, -1, -1):
        now = (local[:, t + 1] * back[:, t + 1]) @ step.T
        back[:, t] = np.where(filled[:, t + 1, None], now / now.sum(1, keepdims=True), 1)
    both = ahead * back
    both /= both.sum(2, keepdims=True)
    moves = np.zeros((labels, labels))
    for t in range(length - 1):
        pair = ahead[:, t, :, None] * step * (local[:, t + 1] * back[:, t + 1])[:, None, :]
        moves += (pair / pair.sum((1, 2), keepdims=True))[filled[:, t + 1]].sum(0)
    return both, moves


def _carried(local: np.ndarray, step: np.ndarray, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch learns from the words before it and from those after it in its text.

    ``local`` is (cells, stretches, labels); ``number`` counts a text's stretches from 0. Each stretch is first
    summed up as a matrix from the label before it to its last label, so that only whole stretches are walked in order.
    """
    labels = len(step)
    across = np.where((number == 0)[:, None, None], 1, step) * local[0][:, None]
    for t in range(1, len(local)):
        now = (across.reshape(-1, labels) @ step).reshape(across.shape) * local[t][:, None]
        across = np.where((t < length)[:, None, None], now / now.sum((1, 2), keepdims=True), across)
    before, after = np.ones_like(local[0]), np.ones_like(local[0])
    turns = np.split(np.argsort(number, kind="stable"), np.cumsum(np.bincount(number))[:-1])[1:]
    for rows in turns:
        now = np.einsum("ri,rij->rj", before[rows - 1], across[rows - 1])
        before[rows] = now / now.sum(1, keepdims=True)
    for rows in reversed(turns):
        now = np.einsum("rij,rj->ri", across[rows], after[rows])
        after[rows - 1] = now / now.sum(1, keepdims=True)
    return before, after


def _posteriors(model: LanguageModel, words: Words) -> np.ndarray:
    """Language probabilities of each word."""
    fixed, triples, first = _features(words, model.lexicon)
    scores = model.weights[fixed].sum(1) + np.add.reduceat(model.weights[triples], first, axis=0)
    cells, length, number = _stretches(words.bounds)
    out = np.empty_like(scores)
    local = np.exp(scores - scores.max(1, keepdims=True))
    step = np.exp(model.transitions).astype(local.dtype)
    local = local[cells].transpose(1, 0, 2).copy()
    before, back = _carried(local, step, length, number)
    ahead = np.empty_like(local)
    ahead[0] = np.where((number == 0)[:, None], 1, before @ step) * local[0]
    for t in range(1, STRETCH):
        now = (ahead[t - 1] @ step) * local[t]
        ahead[t] = now / now.sum(1, keepdims=True)
    for t in range(STRETCH - 1, -1, -1):
        here = t < length
        both = ahead[t] * back
        out[cells[here, t]] = (both / both.sum(1, keepdims=True))[here]
        now = (local[t] * back) @ step.T
        back = np.where(here[:, None], now / now.sum(1, keepdims=True), back)
    return out


def train_language_model(sample: pd.DataFrame, buckets: int = 1 << 16, sequences: int = 3000, epochs: int = 3,
                         rate: float = 0.3) -> LanguageModel:
    """Learn from rows of (text, lang).

    Training sequences are spliced from runs of 8 to 40 words of different
    texts, each word labelled with its text's language, so that the model sees
    switches. Without any word to learn from, no language is known.
    """
    parts = [(w, i) for i, w in enumerate(words_of(pa.array(sample["text"], pa.large_string()), LETTERS))]
    names, lang = np.unique(sample["lang"].to_numpy(str), return_inverse=True)
    lexicon = np.zeros(buckets, bool)
    model = LanguageModel(names.tolist(), lexicon, np.zeros((buckets, len(names)), np.float32),
                          np.zeros((len(names), len(names))))
    if not sum(len(w.hashes) for w, _ in parts):
        return LanguageModel([], lexicon, model.weights, model.transitions)
    common, times = np.unique(np.concatenate([w.hashes for w, _ in parts]), return_counts=True)
    lexicon[(mix(common[times >= 5] + np.uint64(1)) % np.uint64(buckets)).astype(np.int64)] = True

    fixed, triples, many = [], [], []
    for words, _ in parts:
        if len(words.hashes):
            f, t, first = _features(words, lexicon)
            fixed.append(f), triples.append(t), many.append(np.diff(np.append(first, len(t))))
    fixed, triples, many = map(np.concatenate, (fixed, triples, many))
    first = np.cumsum(many) - many
    bounds = np.concatenate(([0], np.cumsum(np.concatenate([w.counts for w, _ in parts]))))

    random = np.random.default_rng(5)
    full = [np.flatnonzero((np.diff(bounds) > 0) & (lang == k)) for k in range(len(names))]
    full = [rows for rows in full if len(rows)]
    cells, gold = np.empty((sequences, STRETCH), np.int64), np.empty((sequences, STRETCH), np.int64)
    for row in range(sequences):
        at = 0
        while at < STRETCH:
            text = random.choice(full[random.integers(len(full))])
            start = random.integers(bounds[text], bounds[text + 1])
            run = np.arange(start, min(start + random.integers(8, 41), bounds[text + 1]))[:STRETCH - at]
            cells[row, at:at + len(run)], gold[row, at:at + len(run)] = run, lang[text]
            at += len(run)

    past, past_moves = np.full(model.weights.shape, 1e-3, np.float32), np.full(model.transitions.shape, 1e-3)
    labels, filled = np.eye(len(names)), np.ones((100, STRETCH), bool)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(sequences), max(1, sequences // 100)):
            own = cells[rows].ravel()
            spans = np.repeat(first[own] - np.cumsum(many[own]) + many[own], many[own]) + np.arange(many[own].sum())
            grams = triples[spans]
            scores = model.weights[fixed[own]].sum(1) + np.add.reduceat(
                model.weights[grams], np.cumsum(many[own]) - many[own], axis=0)
            found, moves = forward_backward(scores.reshape(len(rows), STRETCH, -1).astype(float),
                                            filled[:len(rows)], model.transitions)
            error = (found - labels[gold[rows]]).reshape(len(own), -1) / len(rows)
            grad = np.empty_like(model.weights)
            for k in range(len(names)):
                grad[:, k] = (np.bincount(fixed[own].ravel(), np.repeat(error[:, k], fixed.shape[1]), buckets)
                              + np.bincount(grams, np.repeat(error[:, k], many[own]), buckets))
            past += grad ** 2
            model.weights -= rate * grad / np.sqrt(past)
            seen = np.zeros_like(moves)
            np.add.at(seen, (gold[rows][:, :-1].ravel(), gold[rows][:, 1:].ravel()), 1)
            grad = (moves - seen) / len(rows)
            past_moves += grad ** 2
            model.transitions -= rate * grad / np.sqrt(past_moves)
    return model


def predict_languages(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, np.ndarray]:
    """Language of each text and the share of its words' probability that it holds."""
    best, share = [np.zeros(0, np.int64)], [np.zeros(0)]
    for words in words_of(texts, LETTERS) if model.languages else ():
        total = np.zeros((len(words.bounds) - 1, len(model.languages)))
        full = np.flatnonzero(words.counts)
        if len(full):
            total[full] = np.add.reduceat(_posteriors(model, words).astype(float), words.bounds[full], axis=0)
        best.append(total.argmax(1))
        share.append(total.max(1) / np.maximum(words.counts, 1))
    if not model.languages:
        return pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts))
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
    names = pa.array(model.languages).take(pa.array(np.concatenate(best)))
    return (pc.if_else(lettered, names, UNKNOWN),
            np.where(lettered.to_numpy(zero_copy_only=False), np.clip(np.concatenate(share), 0, 1), 0.0))


def language_sample(docs: DataFrame, rows: int = 400) -> pd.DataFrame:
    """About ``rows`` texts of each language of ``docs``, as (text, lang).

    Rows are drawn by a hash of the id against each language's share, so reruns
    agree and a rare language keeps all it has. NULL texts and languages are
    passed over.
    """
    known = docs.filter(F.col("lang").isNotNull()).select("doc_id", "lang")
    shares = known.groupBy("lang").agg((rows / F.count(F.lit(1))).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # Drawn from ids alone; one row for each language, then about ``rows`` ids for each, are sent to all tasks.
    drawn = known.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select("doc_id")
    return (docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
            .join(F.broadcast(drawn), "doc_id", "left_semi").orderBy("doc_id").select("text", "lang").toPandas())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row (doc_id, lang_pred, score) per document, from its whole text.

    NULL texts and texts without a letter are ``und`` with score 0. Only
    ``doc_id`` and ``text`` are read; repeated rows give repeated results.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = predict_languages(batch.column(1), held.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(shares)],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                                           "lang_pred string, score double")
