"""Byte-aligned variable-length encoding of 32-bit integers, with separate control bytes.

Each control byte holds the lengths of four integers, from one to four bytes each. Their
little-endian bytes go to a separate data stream. The layout follows Lemire, Kurz and Rupp,
"Stream VByte" (2018), with a lookup table of 256 byte masks replacing the SIMD shuffle.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_LENGTHS = ((np.arange(256)[:, None] >> _SHIFTS) & 3) + 1
# For each control byte: which of the sixteen bytes of its four integers are stored.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values``, zero-padded to a multiple of four, as control and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, dtype="<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers from the control and data streams."""
    expanded = np.zeros(16 * len(control), dtype=np.uint8)
    expanded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return expanded.view("<u4")[:count]
