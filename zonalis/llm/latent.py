"""Latent semantic analysis using a distributed randomized SVD of TF-IDF passage vectors.

Terms are hashed into a fixed number of buckets, so the size of all collected or broadcast data
is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonalis.llm.shared import LazyBroadcast
from zonalis.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    split_batches,
    sizes_to_offsets,
)

PASSAGE_WORDS = 32
TERM_BITS = 18
# Padding bucket for short passages. Its slot in the frequency array holds the passage count.
PAD = 1 << TERM_BITS
_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_ROWS_AT_ONCE = 64
# Passages per dense matrix multiplication; a larger matrix would be almost entirely zeros.
_DENSE_ROWS = 16
_TERMS_PER_PART = 1_024
_SHIFT = 1e-5
_PARTS = "first long, cells binary"


@dataclass(frozen=True)
class Passages:
    """Texts split evenly into passages of at most ``PASSAGE_WORDS`` words.

    Case and punctuation are ignored. For each passage, ``terms`` holds a row of term buckets,
    ``owners`` the index of its source text, and ``starts`` and ``ends`` its word offsets.
    """

    words: TokenizedTexts
    terms: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def cut(cls, cells: pa.Array) -> Passages:
        """Split texts into passages. A text without words produces no passages."""
        words = extract_normalized_words(cells)
        passage_counts = -(-words.counts // PASSAGE_WORDS)
        text_idx = np.repeat(np.arange(len(cells)), passage_counts)
        passage_idx = (
            np.arange(len(text_idx)) - sizes_to_offsets(passage_counts)[text_idx]
        )
        starts = (
            words.bounds[text_idx]
            + passage_idx * words.counts[text_idx] // passage_counts[text_idx]
        )
        offsets = np.append(starts, len(words.hashes))
        terms = np.full((len(text_idx), PASSAGE_WORDS), PAD, dtype=np.int32)
        terms[np.arange(PASSAGE_WORDS) < np.diff(offsets)[:, None]] = hash_to_buckets(
            words.hashes
        )
        return cls(words, terms, text_idx, offsets[:-1], offsets[1:])

    def with_seams(self) -> Passages:
        """Return these passages plus an overlapping one across each split, midpoint to midpoint."""
        midpoints = (self.starts + self.ends) // 2
        split_idx = np.flatnonzero(self.owners[1:] == self.owners[:-1])
        starts = np.append(self.starts, midpoints[split_idx])
        ends = np.append(self.ends, midpoints[split_idx + 1])
        word_idx = starts[:, None] + np.arange(PASSAGE_WORDS)
        buckets = hash_to_buckets(self.words.hashes).take(word_idx, mode="clip")
        terms = np.where(word_idx < ends[:, None], buckets, PAD)
        return Passages(
            self.words,
            terms,
            np.append(self.owners, self.owners[split_idx]),
            starts,
            ends,
        )


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings for a vocabulary; ``rows`` maps out-of-vocabulary terms to a zero vector."""

    rows: np.ndarray
    vectors: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Embed each row of ``terms`` as the sum of its term vectors."""
        vector_idx = self.rows[terms]
        embeddings = np.empty((len(terms), self.vectors.shape[1]), dtype=np.float32)
        for start in range(0, len(terms), _ROWS_AT_ONCE):
            batch_slice = slice(start, start + _ROWS_AT_ONCE)
            self.vectors.take(vector_idx[batch_slice].T, axis=0).sum(
                axis=0, out=embeddings[batch_slice]
            )
        return embeddings


def extract_normalized_words(cells: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, dropping punctuation."""
    cleaned_texts = pc.replace_substring_regex(cells, _PUNCTUATION, " ")
    return TokenizedTexts.split(pc.utf8_lower(cleaned_texts), PUNCTUATION_SPLIT_TABLE)


def hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term bucket."""
    return (hashes >> 64 - TERM_BITS).astype(np.int32)


def compute_idf(df: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of every bucket over all passages in the ``text`` column."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PAD + 1, dtype=np.int64)
        for chunk in split_batches(batches):
            terms = np.sort(Passages.cut(chunk["text"]).terms, axis=1)
            distinct_terms = terms[np.diff(terms, axis=1, append=PAD) != 0]
            counts[:PAD] += np.bincount(distinct_terms, minlength=PAD)
            counts[PAD] += len(terms)
        yield from _split_into_row_blocks(counts[:, None])

    counts = _add_up(
        df.select("text").mapInArrow(count_frequencies, _PARTS), (PAD + 1, 1)
    )[:, 0]
    idf = np.log((counts[PAD] + 2) / (counts + 1)).astype(np.float32)
    idf[PAD] = 0
    return idf


def fit_latent_space(
    df: DataFrame,
    vocabulary: np.ndarray,
    idf: np.ndarray,
    rank: int,
    oversampling: int = 16,
    power_iterations: int = 1,
    bulk: DataFrame | None = None,
) -> LatentSpace:
    """Compute the top right singular vectors of the TF-IDF passages in ``df (text, weight)``.

    The matrix ``A`` has one column per bucket in ``vocabulary`` and one row per passage, scaled to
    a squared norm of ``weight``. Following Halko, Martinsson and Tropp, "Finding Structure with
    Randomness" (2011), a random subspace is refined by repeated multiplication with ``A'A``. Each
    task computes a partial product from its rows, and only a thin matrix is collected and factored.

    ``bulk`` holds additional rows of ``A`` whose total weight is less than that of ``df``. They are
    read once, in the final product. The result uses the Nystrom approximation of the full ``A'A``
    (section 5.4 of the paper), which adapts the subspace to those rows without another pass.
    """
    bucket_to_row = np.full(PAD + 1, len(vocabulary), dtype=np.int32)
    bucket_to_row[vocabulary] = np.arange(len(vocabulary))

    def build_space(basis: np.ndarray) -> LatentSpace:
        weighted_basis = idf[vocabulary, None] * basis
        return LatentSpace(
            bucket_to_row, np.pad(weighted_basis, ((0, 1), (0, 0))).astype(np.float32)
        )

    product = np.random.default_rng(0).standard_normal(
        (len(vocabulary), rank + oversampling)
    )
    for _ in range(power_iterations + 2):
        basis = np.linalg.qr(product).Q
        product = (
            idf[vocabulary, None] * _gram_product(df, build_space(basis), idf)[:-1]
        )
    if bulk is not None:
        product += (
            idf[vocabulary, None] * _gram_product(bulk, build_space(basis), idf)[:-1]
        )
    # A diagonal shift preserves the eigenvectors and keeps a rank-deficient matrix factorable.
    product += _SHIFT * (np.linalg.norm(product) or 1) * basis
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    factor = product @ eigenvectors / np.sqrt(eigenvalues)
    return build_space(np.linalg.svd(factor, full_matrices=False).U[:, :rank])


def _gram_product(df: DataFrame, space: LatentSpace, idf: np.ndarray) -> np.ndarray:
    """For each term, sum the scaled embeddings of the passages that contain it."""
    model_bc = LazyBroadcast(df.sparkSession, lambda: (space, idf))

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        space, idf = model_bc.value
        product = np.zeros(space.vectors.shape)
        for chunk in split_batches(batches):
            passages = Passages.cut(chunk["text"])
            scale = chunk["weight"].to_numpy()[passages.owners] / (
                idf[passages.terms] ** 2
            ).sum(1)
            product += _partial_gram_product(
                space, passages.terms, scale.astype(np.float32)
            )
        yield from _split_into_row_blocks(product)

    total = _add_up(df.mapInArrow(multiply_partition, _PARTS), space.vectors.shape)
    model_bc.unpersist()
    return total


def _partial_gram_product(
    space: LatentSpace, terms: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Compute the contribution of a batch of passages to :func:`_gram_product`."""
    vector_idx = space.rows[terms]
    sums = np.zeros_like(space.vectors)
    for start in range(0, len(vector_idx), _DENSE_ROWS):
        batch_slice = slice(start, start + _DENSE_ROWS)
        unique_idx, columns = np.unique(vector_idx[batch_slice], return_inverse=True)
        flat_idx = columns + len(unique_idx) * np.arange(len(columns))[:, None]
        counts = np.bincount(flat_idx.ravel(), minlength=len(columns) * len(unique_idx))
        counts = counts.reshape(len(columns), -1).astype(np.float32)
        sums[unique_idx] += counts.T @ (
            counts @ space.vectors[unique_idx] * scale[batch_slice, None]
        )
    return sums


def _split_into_row_blocks(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero row blocks of a task's partial matrix for distributed summation."""
    for start in range(0, len(matrix), _TERMS_PER_PART):
        if (block := matrix[start : start + _TERMS_PER_PART]).any():
            yield pa.record_batch(
                {"first": [start], "cells": [block.astype(np.float64).tobytes()]}
            )


def _add_up(blocks_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, block_bytes in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + np.frombuffer(block_bytes)
        for start, block in sums.items():
            yield pa.record_batch({"first": [start], "cells": [block.tobytes()]})

    total = np.zeros(shape)
    for start, block_bytes in (
        blocks_df.repartition("first").mapInArrow(sum_blocks, _PARTS).collect()
    ):
        total[start : start + _TERMS_PER_PART] = np.frombuffer(block_bytes).reshape(
            -1, shape[1]
        )
    return total
