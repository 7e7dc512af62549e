"""Tokenize Arrow batches with ``tokenizers``, caching the token ids of each distinct word."""

from __future__ import annotations

import json
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from zonalis.llm.words import to_binary_array, flatten_to_bytes, sizes_to_offsets

# Per-worker memory budget for cached words and their token ids.
CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256

_BLANK, _VISIBLE = 1, 2
# C2 and E1 to E3 are UTF-8 lead bytes of non-ASCII whitespace, so they belong to neither class.
_BYTE_KINDS = bytes(
    (
        _BLANK
        if byte in b" \t\n"
        else _VISIBLE * (byte > 32 and byte not in b"\xc2\xe1\xe2\xe3")
    )
    for byte in range(256)
)


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode``, treating special tokens as plain text.

    A byte-level tokenizer never merges across the start of a whitespace character that precedes a
    visible one. Texts are split at those points, and only uncached segments are tokenized. Other
    tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_on_spaces(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, dtype=np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if self._by_word:
            segments, text_offsets = _split_on_spaces(texts)
            dict_encoded = segments.dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            ids = self._encode_each(texts.to_pylist())
            text_offsets = np.arange(len(texts) + 1)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct segments, encoding and caching any misses."""
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._pieces, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        data, offsets = flatten_to_bytes(segments.take(misses))
        batchable = _find_split_points(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        words = segments.take(misses[batchable])
        unbatched = segments.take(misses[~batchable])
        insertion_order = np.concatenate([misses[batchable], misses[~batchable]])
        cache_indices[insertion_order] = len(self._pieces) + np.arange(len(misses))
        unbatched_ids = self._encode_each(unbatched.cast(pa.string()).to_pylist())
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_joined(words), unbatched_ids]
        )
        self._pieces = pa.concat_arrays([self._pieces, words, unbatched])
        return self._ids.take(cache_indices)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, np.int32) for text in texts]
        offsets = sizes_to_offsets(
            np.array([len(text_ids) for text_ids in ids], dtype=np.int64)
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, np.int32), *ids])
        )

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words in batches, then split the ids per word by byte offset."""
        data, offsets = flatten_to_bytes(words)
        batch_ranges = pairwise(chain(offsets[:-1:_WORDS_PER_CALL], offsets[-1:]))
        ids = self._encode_each(
            [data[start:end].tobytes().decode() for start, end in batch_ranges]
        ).values
        token_offsets = sizes_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(np.searchsorted(token_offsets, offsets), ids)


def _splits_on_spaces(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Flag whitespace bytes followed by a visible character, with an extra entry for the end."""
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS) + b"\0\0", np.uint8)
    return (kinds[:-1] == _BLANK) & (kinds[1:] == _VISIBLE)


def _split_on_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and each text's offsets into them."""
    data, offsets = flatten_to_bytes(texts)
    is_split_point = _find_split_points(data)
    is_split_point[offsets - 1] = False
    is_split_point[offsets] = True
    segment_offsets = np.flatnonzero(is_split_point)
    return to_binary_array(data, segment_offsets), np.searchsorted(
        segment_offsets, offsets
    )
