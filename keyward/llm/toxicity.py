"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weights of single terms. A factorization machine
also gives each term a short vector and adds the product of every pair of
vectors, so two terms that are harmless alone (an insult, the name of a group)
can count together. The sum over all pairs costs one pass over the terms:
half of (sum of vectors)² less the sum of squared vectors.

Terms are the words of a text and their first four bytes, which catch inflected
forms. They are hashed into a fixed number of buckets; those most strongly tied
to the label in the training sample get parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyward.llm.text import list_array, mix, sliced, with_text_columns, word_slices

BUCKET_BITS = 18
STEM_BYTES = 4
# Documents in the training sample, at most.
SAMPLE_DOCS = 16_000
# Buckets that get parameters, at most.
MODEL_TERMS = 4_096
VECTOR = 8


@dataclass(frozen=True)
class FactorizationMachine:
    """Parameters of the model; ``slot`` gives each bucket's row, or -1."""

    slot: np.ndarray
    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text; a null counts as empty."""
        scores = np.empty(len(column))
        for row, stop, terms in _terms(column):
            slots = self.slot[terms % (1 << BUCKET_BITS)]
            rows = (terms >> np.uint64(BUCKET_BITS)).astype(np.int64)
            known = slots >= 0
            pairs = np.unique(rows[known] * MODEL_TERMS + slots[known])
            scores[row:stop] = _predict(pairs // MODEL_TERMS, pairs % MODEL_TERMS, stop - row,
                                        self.bias, self.weight, self.vector)[0]
        return scores


def _terms(column: pa.Array):
    """Slices of rows with their terms, each packed as (row in slice, bucket)."""
    for row, stop, words in word_slices(column):
        stems = words.hashes(words.start, np.minimum(words.start + STEM_BYTES, words.end))
        rows = words.row.astype(np.uint64) << np.uint64(BUCKET_BITS)
        shift = np.uint64(64 - BUCKET_BITS)
        yield row, stop, np.concatenate([rows | (words.hash >> shift), rows | (mix(~stems) >> shift)])


def _predict(rows, slots, n_rows, bias, weight, vector):
    """Scores of rows given as sorted (row, slot) pairs, and the vector sums of each row."""
    linear = np.bincount(rows, weight[slots], n_rows)
    sums = np.stack([np.bincount(rows, vector[slots, k], n_rows) for k in range(vector.shape[1])], 1)
    squares = np.bincount(rows, (vector[slots] ** 2).sum(1), n_rows)
    total = bias + linear + 0.5 * ((sums ** 2).sum(1) - squares)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30))), sums


def sample_terms(column: pa.Array) -> list[pa.Array]:
    """The distinct term buckets of each text."""
    parts, counts = [np.zeros(0, np.int64)], []
    for row, stop, terms in _terms(column):
        terms = np.unique(terms)
        counts.append(np.bincount((terms >> np.uint64(BUCKET_BITS)).astype(np.int64), minlength=stop - row))
        parts.append((terms % (1 << BUCKET_BITS)).astype(np.int64))
    return [list_array(np.concatenate(parts), np.concatenate([np.zeros(0, np.int64), *counts]), pa.int32())]


def fit(sample: DataFrame, epochs: int = 30, seed: int = 7) -> FactorizationMachine:
    """Learn from a bounded sample with columns text and label (0 or 1).

    Spark extracts the terms; the sample's term lists, not its texts, reach the
    driver, where mini-batches train the parameters. An empty sample gives a
    model that scores everything 0.5.
    """
    got = with_text_columns(sample, "terms array<int>", sample_terms, keep_text=False).toArrow()
    label = got.column("label").to_numpy().astype(float)
    lists = got.column("terms").combine_chunks()
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    if not len(label):
        return FactorizationMachine(slot, 0.0, np.zeros(1), np.zeros((1, VECTOR)))
    buckets = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(label)), lists.value_lengths().to_numpy())
    chosen = _strongest(buckets, label[rows], label)
    slot[chosen] = np.arange(len(chosen))
    kept = slot[buckets] >= 0
    bias, weight, vector = _train(rows[kept], slot[buckets[kept]], label, max(1, len(chosen)), epochs, seed)
    return FactorizationMachine(slot, bias, weight, vector)


def _strongest(buckets: np.ndarray, label_of: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The buckets whose presence departs most from independence of the label (chi-squared)."""
    size = 1 << BUCKET_BITS
    seen, positive = np.bincount(buckets, minlength=size), np.bincount(buckets, label_of, size)
    expected = seen * label.mean()
    spread = expected * (1 - label.mean()) * (1 - seen / len(label))
    strength = np.where((seen >= 3) & (spread > 0), (positive - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    best = np.argsort(-strength, kind="stable")[:MODEL_TERMS]
    return np.sort(best[strength[best] > 4])


def _train(rows, slots, label, n_slots, epochs, seed):
    """Adagrad over mini-batches of the logistic loss with a small ridge penalty."""
    rng = np.random.default_rng(seed)
    rate = min(max(label.mean(), 1e-3), 1 - 1e-3)
    bias, weight = float(np.log(rate / (1 - rate))), np.zeros(n_slots)
    vector = rng.normal(0, 0.02, (n_slots, VECTOR))
    seen_b, seen_w, seen_v = 1e-6, np.full(n_slots, 1e-6), np.full((n_slots, VECTOR), 1e-6)
    first = np.searchsorted(rows, np.arange(len(label) + 1))
    # Small samples get smaller batches, and so as many steps.
    size = min(512, max(16, len(label) // 30))
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for batch in np.array_split(order, max(1, len(order) // size)):
            counts = first[batch + 1] - first[batch]
            at = np.repeat(first[batch] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            row, slot = np.repeat(np.arange(len(batch)), counts), slots[at]
            score, sums = _predict(row, slot, len(batch), bias, weight, vector)
            error = (score - label[batch]) / len(batch)
            step_w = np.bincount(slot, error[row], n_slots) + 1e-5 * weight
            each = error[row, None] * (sums[row] - vector[slot])
            step_v = np.stack([np.bincount(slot, each[:, k], n_slots) for k in range(VECTOR)], 1) + 1e-4 * vector
            seen_b, seen_w, seen_v = seen_b + error.sum() ** 2, seen_w + step_w ** 2, seen_v + step_v ** 2
            bias -= 0.1 * error.sum() / seen_b ** 0.5
            weight -= 0.1 * step_w / np.sqrt(seen_w)
            vector -= 0.02 * step_v / np.sqrt(seen_v)
    return bias, weight, vector


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1), the probability that a text is toxic; a null text counts as empty."""
    return with_text_columns(docs, "score double", lambda column: [pa.array(model.score(column))],
                             keep_text=keep_text)


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """Keep the rows whose text scores under ``threshold``, with their columns."""
    def run(batches):
        for batch in sliced(batches):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)
