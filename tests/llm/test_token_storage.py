"""Tokens stored and shuffled during language model scoring are encoded compactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from zonalis.llm import language_model, parcels
from zonalis.llm.gram_keys import WORD_MASK
from zonalis.llm.vocabulary import Vocabulary, hash_tokens


def test_frequent_token_is_stored_in_one_byte():
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["a b a b c", ""]})
    token_hashes = np.unique(hash_tokens(batch["text"])[0])
    encoded = language_model._encode_texts(
        batch, Vocabulary(token_hashes, np.ones(6, np.int64), 4, 4)
    )
    assert [len(id_bytes) for id_bytes in encoded["ids"].to_pylist()] == [6, 1]


def test_varint_ids_round_trip_from_full_and_sliced_arrays():
    ids = np.arange(WORD_MASK + 1, dtype=np.int32)
    encoded = language_model._encode_varint_ids(
        ids, np.array([0, 1, 200, 20_000, len(ids)])
    )
    assert np.array_equal(language_model._decode_varint_ids(encoded)[0], ids)
    decoded, offsets = language_model._decode_varint_ids(encoded[2:])
    assert np.array_equal(decoded, ids[200:]) and offsets.tolist() == [
        0,
        19_800,
        len(decoded),
    ]


def test_shuffle_payload_encodes_last_word_id_compactly():
    count = 20_000
    word_ids = np.random.default_rng(0).integers(0, 16, count)
    ngrams = np.column_stack([np.full(count, 5), np.arange(count), word_ids])
    encoded = parcels.post(np.zeros(count, np.int64), ngrams, np.ones(count, np.int64))
    ((_, (decoded, _)),) = parcels.contents(encoded)
    assert (
        np.array_equal(decoded, ngrams)
        and len(encoded["parcel"][0].as_py()) < 0.6 * count
    )
