"""N-gram keys stored as rows of up to three word codes, supporting any vocabulary size.

A frequent word is encoded as its ID, using at most ``WORD_BITS`` bits. Any other word uses a wide
code: its 64-bit hash. Codes are compared as unsigned integers, so wide codes sort last.
"""

from __future__ import annotations

import numpy as np

from zonalis.llm.words import run_starts

WORD_BITS = 21
WORD_MASK = (1 << WORD_BITS) - 1


def is_wide(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the codes that are hashes rather than IDs."""
    return codes.view(np.uint64) >= WORD_MASK


def wide_codes(hashes: np.ndarray) -> np.ndarray:
    """Convert word hashes to wide codes, inverting the bits of any hash in the ID range."""
    return np.where(is_wide(hashes), hashes, ~hashes)


def pack_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Pack each row into one integer, using ``WORD_MASK`` as a placeholder for wide codes."""
    keys = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.view(np.uint64).T:
        keys <<= WORD_BITS
        keys |= np.minimum(column, WORD_MASK)
    return keys.view(np.int64)


def unpack_ngrams(keys: np.ndarray, order: int) -> np.ndarray:
    """Unpack keys from :func:`pack_ngrams` into rows, leaving placeholders unresolved."""
    return np.column_stack(
        [keys >> WORD_BITS * n & WORD_MASK for n in reversed(range(order))]
    )


def assign_local_ids(
    ngrams: np.ndarray, first_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace wide codes with IDs from ``first_id``; return the rows and the codes in ID order."""
    ids = ngrams.copy()
    wide_indices = np.flatnonzero(is_wide(ngrams))
    codes, ranks = np.unique(
        ids.take(wide_indices).view(np.uint64), return_inverse=True
    )
    ids.put(wide_indices, first_id + ranks)
    return ids, codes


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort integer keys or n-gram rows."""
    if keys.ndim == 1:
        return np.argsort(keys, kind="stable")
    first_id = int((keys * ~is_wide(keys)).max(initial=0)) + 1
    ids, codes = assign_local_ids(keys, first_id)
    return (
        np.argsort(pack_ngrams(ids))
        if first_id + len(codes) <= WORD_MASK
        else np.lexsort(ids.T[::-1])
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal integer keys or n-gram rows."""
    if keys.ndim == 1:
        return run_starts(keys)
    is_run_start = np.zeros(len(keys), dtype=bool)
    is_run_start[:1] = True
    for column in keys.T:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)
