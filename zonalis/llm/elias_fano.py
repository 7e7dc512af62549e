"""Elias-Fano encoding of sorted integers, with vectorized lookups on the encoded buffer.

Each value is split into low and high bits. The low bits are packed at a fixed width. The high bits
are unary-coded, with a one per value and a zero per increment, using two to three bits per value.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

from zonalis.llm.words import sizes_to_offsets

_HEADER_BYTES = 32
# Lookup table of set-bit positions for each byte value, lowest first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing array of integers from 0 to ``2 ** 56``."""
    max_value = int(values[-1])
    low_width = max((max_value // len(values)).bit_length() - 1, 0)
    unary = np.zeros(len(values) + (max_value >> low_width) + 1, dtype=bool)
    unary[(values >> low_width) + np.arange(len(values))] = True
    high = np.packbits(unary, bitorder="little")
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    low = np.packbits(
        np.unpackbits(value_bytes, 1, low_width, "little"), bitorder="little"
    )
    header = np.array([len(values), max_value, low_width, len(high)], "<i8")
    return b"".join([header.tobytes(), high, low, bytes(8)])


class EliasFano:
    """A view over an encoded buffer, indexed by a cumulative count per byte of high bits."""

    def __init__(self, buffer: np.ndarray) -> None:
        self._size, self._top, self._width, n_high = (
            buffer[:_HEADER_BYTES].view("<i8").tolist()
        )
        self._high, low = np.split(buffer[_HEADER_BYTES:], [n_high])
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=(1,))
        self._mask = (1 << self._width) - 1

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._width | self._low_bits(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets, self._top) >> self._width
        low = targets & self._mask
        left = np.where(
            bucket > 0, self._zeros.select(np.maximum(bucket - 1, 0)) - bucket + 1, 0
        )
        bucket_end = self._zeros.select(bucket) - bucket
        left[targets > self._top] = self._size
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            lower, upper = left[active], right[active]
            mid = (lower + upper) >> 1
            is_below = self._low_bits(mid) < low[active]
            left[active] = lower = np.where(is_below, mid + 1, lower)
            right[active] = upper = np.where(is_below, upper, mid)
            active = active[lower < upper]
        return left, (left < bucket_end) & (self._low_bits(left) == low)

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3] >> (bit_offsets & 7) & self._mask

    @cached_property
    def _ones(self) -> _BitDirectory:
        return _BitDirectory(self._high)

    @cached_property
    def _zeros(self) -> _BitDirectory:
        return _BitDirectory(~self._high)


class _BitDirectory:
    def __init__(self, bits: np.ndarray) -> None:
        self._bits = bits
        self._before = sizes_to_offsets(np.bitwise_count(bits).astype(np.int64))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit at each zero-based rank."""
        byte_idx = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_idx
            + _SET_BIT_POSITIONS[self._bits[byte_idx], ranks - self._before[byte_idx]]
        )
