"""A compact n-gram trie with quantised probabilities, queried directly from its buffer.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). Each level has two Elias-Fano sequences: pointers from parent nodes to their children, and
the children's word ids, made monotone by adding the last value of the preceding sibling group. A
child lookup is a successor search relative to that value.

An n-gram is a path of word codes from the root, stored as a row or packed into one integer. The
last word is the predicted word, and the others are its context. Each trie stores a list of its wide
codes and derives their local ids from their indices in that list.
"""

from __future__ import annotations

import numpy as np

from zonalis.llm import elias_fano
from zonalis.llm.elias_fano import EliasFano
from zonalis.llm.gram_keys import (
    WORD_BITS,
    is_wide,
    find_run_starts,
    assign_local_ids,
    unpack_ngrams,
)
from zonalis.llm.words import sizes_to_offsets, run_starts

_FIRST_LOCAL_ID = 1 << WORD_BITS

# One byte covers 16 orders of magnitude, with the finest resolution near a probability of one.
_DECADES = 16
_PROBABILITIES = 10 ** (-_DECADES * (np.arange(256) / 255) ** 2)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Quantise each probability to one byte."""
    steps = 255 * np.sqrt(np.clip(-np.log10(probabilities) / _DECADES, 0, 1))
    return np.rint(steps).astype(np.uint8)


def build_trie(
    order: int, ngrams: np.ndarray, probs: np.ndarray, backoffs: np.ndarray
) -> bytes:
    """Serialize sorted distinct ``ngrams`` with their probabilities and per-context back-offs."""
    nodes, wide_codes = assign_local_ids(
        _ensure_unpacked(ngrams, order), _FIRST_LOCAL_ID
    )
    sections = [quantise(probs).tobytes(), quantise(backoffs).tobytes()]
    for _ in range(order):
        group_starts = find_run_starts(nodes[:, :-1])
        pointers = np.append(group_starts, len(nodes))
        word_ids = nodes[:, -1] + 1
        base_offsets = sizes_to_offsets(word_ids[pointers[1:] - 1])[:-1]
        monotone_ids = np.append(
            0, word_ids + np.repeat(base_offsets, np.diff(pointers))
        )
        sections[:0] = elias_fano.encode(pointers), elias_fano.encode(monotone_ids)
        nodes = nodes.take(group_starts, 0)[:, :-1]
    sections.insert(0, wide_codes.astype("<u8").tobytes())
    sizes = np.array([len(section) for section in sections], "<i8")
    return b"".join([sizes.tobytes(), *sections])


class NgramTrie:
    """A view of a trie of the given ``order`` in a buffer, such as a memory-mapped file."""

    def __init__(self, order: int, buffer: memoryview | bytes) -> None:
        sizes, body = np.split(np.frombuffer(buffer, np.uint8), [8 * (2 * order + 3)])
        sections = np.split(body, np.cumsum(sizes.view("<i8"))[:-1])
        wide_codes, *levels, self._shares, self._backoffs = sections
        self._codes = wide_codes.view("<u8")
        self._pointers = [EliasFano(section) for section in levels[0::2]]
        self._words = [EliasFano(section) for section in levels[1::2]]

    def interpolate(
        self, ngrams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return ``stored probability + back-off * lower-order probability`` for each n-gram.

        An n-gram with an unseen context keeps its lower-order probability.
        """
        depth = len(self._words) - 1
        paths = self._ids(_ensure_unpacked(ngrams, depth + 1))
        contexts = self._find(paths[:, :-1], depth - 1)
        leaves = self._children(contexts, paths[:, -1], depth)
        result = lower_order_probs.copy()
        result[contexts >= 0] *= _PROBABILITIES[self._backoffs[contexts[contexts >= 0]]]
        result[leaves >= 0] += _PROBABILITIES[self._shares[leaves[leaves >= 0]]]
        return result

    def _ids(self, ngrams: np.ndarray) -> np.ndarray:
        """Map word codes to this trie's ids; unknown wide codes get an id that matches no node."""
        ids = ngrams.copy()
        wide_indices = np.flatnonzero(is_wide(ngrams))
        wide_codes, inverse = np.unique(
            ids.take(wide_indices).view(np.uint64), return_inverse=True
        )
        ranks = np.searchsorted(self._codes, wide_codes)
        if len(self._codes):
            ranks[self._codes.take(ranks, mode="clip") != wide_codes] = len(self._codes)
        ids.put(wide_indices, _FIRST_LOCAL_ID + ranks[inverse])
        return ids

    def _find(self, paths: np.ndarray, depth: int) -> np.ndarray:
        """Return each path's final node, or -1. Consecutive duplicate paths are looked up once."""
        if depth < 0:
            return np.zeros(len(paths), dtype=np.int64)
        group_starts = find_run_starts(paths)
        parents = self._find(paths[group_starts, :-1], depth - 1)
        nodes = self._children(parents, paths[group_starts, -1], depth)
        return np.repeat(nodes, np.diff(group_starts, append=len(paths)))

    def _children(
        self, parents: np.ndarray, word_ids: np.ndarray, depth: int
    ) -> np.ndarray:
        valid_indices = np.flatnonzero(parents >= 0)
        group_starts = run_starts(parents[valid_indices])
        group_parents = parents[valid_indices[group_starts]]
        group_sizes = np.diff(group_starts, append=len(valid_indices))
        pointers = self._pointers[depth]
        level_words = self._words[depth]
        base_offsets = np.repeat(level_words[pointers[group_parents]], group_sizes)
        ends = np.repeat(pointers[group_parents + 1], group_sizes)
        positions, is_match = level_words.successor(
            base_offsets + word_ids[valid_indices] + 1
        )
        children = np.full(len(parents), -1)
        children[valid_indices] = np.where(
            is_match & (positions <= ends), positions - 1, -1
        )
        return children


def _ensure_unpacked(ngrams: np.ndarray, order: int) -> np.ndarray:
    return unpack_ngrams(ngrams, order) if ngrams.ndim == 1 else ngrams
