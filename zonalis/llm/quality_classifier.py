"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

Features are word and word-shape n-grams, hashed into ``2 ** bits`` buckets and weighted by the
square root of their relative frequency. Shape features let the model detect all-caps text, symbol
noise and repetition even in out-of-vocabulary words. Updates use per-coordinate FTRL-Proximal from
McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).

A null text or one with no words is scored using only the bias, and an untrained model returns 0.5.
Null labels are ignored. Rows are scored independently, so duplicate rows and null IDs need no
special handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.llm.corpus import doc_id, texts
from zonalis.llm.training import train_with_parameter_mixing
from zonalis.llm.words import TokenizedTexts, split_batches, mix64

MAX_EXAMPLES = 20_000
_SHARD_ROWS = 2_500
_BIAS = 0

# Map lowercase letters (and non-ASCII bytes), uppercase letters and digits to one class each.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[128:] = ord("a")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of up to ``order`` words into ``2 ** bits`` buckets."""

    order: int = 2
    bits: int = 18

    def of(self, cells: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the texts' sparse feature matrix as ``(row, bucket, value)``, sorted by row."""
        words = TokenizedTexts.split(cells)
        text_indices = words.owners
        entries = [np.arange(len(cells)) << self.bits | _BIAS]
        for tokens in (words.hashes, _shapes(words, text_indices)):
            ngrams = tokens
            for offset in range(self.order):
                rows = text_indices[offset:]
                buckets = np.maximum(ngrams >> 64 - self.bits, _BIAS + 1).view(np.int64)
                entries.append(
                    (rows << self.bits | buckets)[rows == text_indices[: len(rows)]]
                )
                ngrams = mix64(3 * ngrams[:-1] + tokens[offset + 1 :])
        keys, counts = np.unique(np.concatenate(entries), return_counts=True)
        rows = keys >> self.bits
        buckets = keys & (1 << self.bits) - 1
        values = np.sqrt(counts / np.maximum(words.counts, 1)[rows])
        values[buckets == _BIAS] = 1.0
        return rows, buckets, values


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    The state has two rows: adjusted gradient sums and sums of squared gradients.
    """

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; most are exactly zero."""
        z, sq_grad_sum = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, buckets: np.ndarray, values: np.ndarray, y: float
    ) -> None:
        """Update ``state`` in place from one example with label ``y``."""
        z, sq_grad_sum = active_state = state[:, buckets]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - y) * values
        new_sq_grad_sum = sq_grad_sum + gradient**2
        sigma = (np.sqrt(new_sq_grad_sum) - np.sqrt(sq_grad_sum)) / self.alpha
        state[:, buckets] = z + gradient - sigma * weights, new_sq_grad_sum


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per feature bucket."""

    features: HashedNgrams
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` with each row's probability of label 1, without a shuffle."""
        features = self.features
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                rows, buckets, values = features.of(chunk["text"])
                margins = np.bincount(rows, weights.value[buckets] * values)
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}
                )

        return texts(docs).mapInArrow(score_batches, "doc_id long, score double")


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    epochs: int = 3,
    features: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the binary column ``label_col`` for up to ``max_examples`` IDs, sampled by hash.

    Multiple labels for the same ID are averaged.
    """
    valid_labels = labels.select(
        doc_id(), F.col(label_col).cast("double").alias("y")
    ).filter("y IN (0, 1)")
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("y").alias("y"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = (
        texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "y")
        .distinct()
    )

    def train_shard(state: np.ndarray, shard: pa.Table) -> None:
        for chunk in split_batches(shard.to_batches()):
            rows, buckets, values = features.of(chunk["text"])
            row_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
            for (start, end), y in zip(pairwise(row_offsets), chunk["y"].to_pylist()):
                optimizer.update(state, buckets[start:end], values[start:end], y)

    state = train_with_parameter_mixing(
        examples, np.zeros((2, 1 << features.bits)), train_shard, epochs, _SHARD_ROWS
    )
    return QualityModel(features, optimizer.weights(state))


def _shapes(words: TokenizedTexts, text_indices: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte classes and whether it repeats the previous word."""
    is_repeat = np.zeros(len(text_indices), dtype=np.uint64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    first = _BYTE_CLASS[words.data[words.starts]]
    last = _BYTE_CLASS[words.data[words.ends - 1]]
    return mix64(first | last << 8 | is_repeat << 16)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
