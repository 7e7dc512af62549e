"""Language model word counts: a full count table and an in-memory vocabulary of frequent words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.llm.parcels import sum_by_key
from zonalis.llm.words import TokenizedTexts, split_batches
from zonalis.scale.scratch import materialize

# Word ids: a placeholder for rare words (identified by hash), start of text, then frequency order.
RARE, START, FIRST_WORD = 0, 1, 2
DISCOUNT = 0.75
_END_HASH = 0


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes, with an end token after each text, and the text offsets."""
    words = TokenizedTexts.split(texts)
    hashes = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_HASH)
    return hashes, words.bounds + np.arange(len(words.bounds))


def count_tokens(df: DataFrame) -> DataFrame:
    """Return ``(word, n)`` counts for every distinct token in the ``text`` column."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_hashes = (
                hash_tokens(chunk["text"])[0] for chunk in split_batches([batch])
            )
            words, counts = sum_by_key(
                np.unique(hashes, return_counts=True) for hashes in chunk_hashes
            )
            yield pa.record_batch({"word": words, "n": counts})

    partial_counts = df.select("text").mapInArrow(count_per_batch, "word long, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the most frequent words, counts per word id, and corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_types: int

    @classmethod
    def of(cls, counts: DataFrame, max_words: int) -> Vocabulary:
        """Build a vocabulary using the lowest count threshold that keeps at most ``max_words``."""
        histogram = materialize(counts.groupBy("n").agg(F.count("*").alias("types")))
        n_tokens, n_types = histogram.selectExpr("sum(n * types)", "sum(types)").first()
        top = histogram.orderBy(F.desc("n")).limit(max_words).toArrow()
        thresholds = top["n"].to_numpy()[
            np.cumsum(top["types"].to_numpy()) <= max_words
        ]
        frequent = counts.where(
            F.col("n") >= int(thresholds.min(initial=2**63 - 1))
        ).toArrow()
        frequent = frequent.sort_by([("n", "descending"), ("word", "ascending")])
        words = frequent["word"].to_numpy()
        word_counts = frequent["n"].to_numpy()
        special_counts = [
            (n_tokens or 0) - word_counts.sum(),
            word_counts[words == _END_HASH].sum(),
        ]
        return cls(
            words, np.append(special_counts, word_counts), n_tokens or 0, n_types or 0
        )

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Map token hashes to word ids, using ``RARE`` for out-of-vocabulary tokens."""
        indices = self._index.get_indexer(hashes)
        return np.where(indices < 0, RARE, indices + FIRST_WORD).astype(np.int32)

    @property
    def floor(self) -> float:
        """The pseudocount that discounting redistributes to each word, including the unseen word."""
        return (DISCOUNT * self.n_types + 1) / (self.n_types + 1)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for the given word counts."""
        return (np.maximum(counts - DISCOUNT, 0) + self.floor) / (self.n_tokens + 1)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)
