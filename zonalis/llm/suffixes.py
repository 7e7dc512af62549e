"""Suffix array search for long substrings that repeat across pages.

The minimum match is a run (n-gram) of ``RUN_WORDS`` words. Any longer repeat is a chain of such
runs, so suffixes only need sorting to that depth. Shorter blocks are padded to that length, so they
only match in full. Runs never cross block boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from zonalis.llm.words import TokenizedTexts, sizes_to_offsets, run_starts, mix64

RUN_WORDS = 8
_DOUBLINGS = [1 << step for step in range(RUN_WORDS.bit_length() - 1)]


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``RUN_WORDS`` tokens using prefix doubling.

    Returns the suffix array and each suffix's rank. Suffixes sharing that prefix have equal ranks.
    """
    ranks = np.unique(tokens, return_inverse=True)[1] + 1
    for prefix_len in _DOUBLINGS:
        keys = ranks * (len(tokens) + 1)
        keys[:-prefix_len] += ranks[prefix_len:]
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=0) != 0)
    return suffix_array, ranks


@dataclass(frozen=True)
class TokenStream:
    """Text blocks concatenated into one array of word hashes, with each word's page index."""

    tokens: np.ndarray
    pages: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, blocks: list[str], pages: np.ndarray) -> TokenStream:
        """Tokenize and concatenate ``blocks``; ``pages`` holds each block's page index."""
        words = TokenizedTexts.split(pa.array(blocks, pa.string()), translation=None)
        sizes = np.maximum(words.counts, RUN_WORDS)
        offsets = sizes_to_offsets(sizes)
        shifts = np.repeat((offsets - words.bounds)[:-1], words.counts)
        tokens = np.zeros(offsets[-1], dtype=np.uint64)
        tokens[np.arange(len(shifts)) + shifts] = words.hashes
        return cls(tokens, np.repeat(pages, sizes), offsets)

    def repeated_runs(self, min_pages: float) -> np.ndarray:
        """Return the hashes of runs that occur on at least ``min_pages`` distinct pages."""
        suffix_array, ranks = build_suffix_array(self.tokens)
        suffix_array = suffix_array[self._starts_run[suffix_array]]
        interval_starts = run_starts(ranks[suffix_array])
        sizes = np.diff(interval_starts, append=len(suffix_array))
        candidates = suffix_array[np.repeat(sizes >= min_pages, sizes)]
        run_hashes, n_pages = self._count_pages(candidates)
        return run_hashes[n_pages >= min_pages]

    def pages_with(self, run_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``run_hashes`` found in this stream and their distinct page counts."""
        return self._count_pages(self._occurrences(run_hashes))

    def covered_by(self, run_hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens inside any occurrence of the given runs."""
        covered = np.zeros(len(self.tokens), dtype=bool)
        covered[self._occurrences(run_hashes)[:, None] + np.arange(RUN_WORDS)] = True
        return covered

    def _occurrences(self, run_hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.isin(self._run_hashes, run_hashes) & self._starts_run)

    def _count_pages(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run_hashes, run_indices = np.unique(
            self._run_hashes[starts], return_inverse=True
        )
        run_page_pairs = np.unique(run_indices << 32 | self.pages[starts])
        return run_hashes, np.bincount(run_page_pairs >> 32, minlength=len(run_hashes))

    @cached_property
    def _starts_run(self) -> np.ndarray:
        block_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.arange(len(self.tokens)) + RUN_WORDS <= block_ends

    @cached_property
    def _run_hashes(self) -> np.ndarray:
        """The hash of the run starting at each token, comparable across streams."""
        hashes = self.tokens
        for prefix_len in _DOUBLINGS:
            hashes = mix64(3 * hashes + np.roll(hashes, -prefix_len))
        return hashes.view(np.int64)
