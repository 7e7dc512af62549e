"""Shuffle integer key-value pairs in compressed blocks ("parcels") instead of one row per pair.

A parcel holds the ``(key, value)`` pairs for one address (the shuffle partition key), sorted by
key. Delta-encoded keys and their values are split into byte planes and compressed, which reduces a
trigram and its count to about three bytes.

Keys and values may also be rows of integers. For such keys, wide codes are stored separately and
the last word is not delta-encoded: small ids are common, but deltas between ids compress poorly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonalis.llm.gram_keys import (
    WORD_MASK,
    is_wide,
    argsort_keys,
    find_run_starts,
    pack_ngrams,
    unpack_ngrams,
)
from zonalis.llm.words import run_starts
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import ScratchTable

PARCEL_SCHEMA = "address long, parcel binary"
_PAIRS_PER_CHUNK = 1 << 19
_MIN_FAN_IN = 4
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}

KeyValuePairs = tuple[np.ndarray, np.ndarray]
Handler = Callable[[int, Iterator[KeyValuePairs]], Iterable[pa.RecordBatch]]


def post(addresses: np.ndarray, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """Serialize pairs into one parcel per address. The input must be sorted by key."""
    downcast_addresses = addresses.astype(np.min_scalar_type(addresses.max(initial=0)))
    sort_order = np.argsort(downcast_addresses, kind="stable")
    group_starts = run_starts(downcast_addresses[sort_order])
    groups = (
        sort_order[start:end]
        for start, end in pairwise([*group_starts, len(sort_order)])
    )
    serialized = pa.array(
        [_serialize_parcel(keys.take(idx, 0), values.take(idx, 0)) for idx in groups],
        pa.binary(),
    )
    return pa.record_batch(
        {"address": addresses[sort_order[group_starts]], "parcel": serialized}
    )


def deliver(
    parcels: DataFrame, handler: Handler, schema: str, whole: bool = True
) -> DataFrame:
    """Shuffle parcels by address and stream each group through ``handler``.

    If ``whole`` is false, adaptive query execution may split a skewed address across tasks.
    """
    partitioned = (
        parcels.repartition("address")
        if whole
        else parcels.hint("rebalance", "address")
    )
    return _open(partitioned, handler, schema)


@contextmanager
def evened_out(counts: DataFrame, max_task_bytes: int) -> Iterator[DataFrame]:
    """Materialize parcels of counts, reducing skewed addresses with a salted tree aggregation.

    In the result, an address exceeds ``max_task_bytes`` only if it has just a few parcels.
    """

    def combine(
        address: int, parcels: Iterator[KeyValuePairs]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"address": [address], "parcel": [_serialize_parcel(*sum_by_key(parcels))]}
        )

    splits_by_size = F.ceil(F.sum(F.octet_length("parcel")) / max_task_bytes)
    n_splits = F.least(splits_by_size, F.ceil(F.count("*") / _MIN_FAN_IN)).alias("ways")
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(ScratchTable(df.sparkSession)).store(
                df, _UNCOMPRESSED_WRITE_OPTIONS
            )

        remaining, unskewed_parts = materialize(counts), []
        while not (
            hot_keys := materialize(
                remaining.groupBy("address").agg(n_splits).filter("ways > 1")
            )
        ).isEmpty():
            unskewed_parts.append(
                join_skewed(remaining, hot_keys, ["address"], "left_anti")
            )
            with_row_ids = remaining.withColumn(
                "number", F.monotonically_increasing_id()
            )
            skewed = join_skewed(with_row_ids, hot_keys, ["address"], "inner")
            salted = skewed.repartition("address", F.pmod(F.xxhash64("number"), "ways"))
            remaining = materialize(
                _open(salted.select("address", "parcel"), combine, PARCEL_SCHEMA)
            )
        yield reduce(DataFrame.unionByName, unskewed_parts, remaining)


def contents(batch: pa.RecordBatch) -> Iterator[tuple[int, KeyValuePairs]]:
    """Yield the address and deserialized pairs of each parcel in a batch."""
    for address, parcel in zip(batch["address"].to_pylist(), batch["parcel"]):
        yield address, _deserialize_parcel(parcel.as_py())


def _open(partitioned: DataFrame, handler: Handler, schema: str) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch[0].to_pylist(), batch[1]))
        for address, group in groupby(rows, itemgetter(0)):
            yield from handler(
                address, (_deserialize_parcel(parcel.as_py()) for _, parcel in group)
            )

    return partitioned.sortWithinPartitions("address").mapInArrow(
        process_partition, schema
    )


def coalesce_parcels(parcels: Iterable[KeyValuePairs]) -> Iterator[KeyValuePairs]:
    """Merge parcels into larger chunks of bounded size, each sorted by key."""
    buffer, n_pairs = [], 0
    for parcel in parcels:
        buffer.append(parcel)
        n_pairs += len(parcel[0])
        if n_pairs >= _PAIRS_PER_CHUNK:
            yield _merge_parcels(buffer)
            buffer, n_pairs = [], 0
    if buffer:
        yield _merge_parcels(buffer)


def sum_by_key(parcels: Iterable[KeyValuePairs]) -> KeyValuePairs:
    """Sum values by key. Memory usage scales with the number of distinct keys."""
    buffer, remaining_capacity = [], _PAIRS_PER_CHUNK
    for parcel in parcels:
        buffer.append(parcel)
        remaining_capacity -= len(parcel[0])
        if remaining_capacity <= 0:
            buffer = [sum_by_sorted_key(*_merge_parcels(buffer))]
            remaining_capacity = max(_PAIRS_PER_CHUNK, 2 * len(buffer[0][0]))
    return (
        sum_by_sorted_key(*_merge_parcels(buffer))
        if buffer
        else (np.empty(0, np.int64),) * 2
    )


def sum_by_sorted_key(keys: np.ndarray, values: np.ndarray) -> KeyValuePairs:
    """Sum the values in each run of equal keys."""
    group_starts = find_run_starts(keys)
    return keys.take(group_starts, 0), np.add.reduceat(values, group_starts)


def _merge_parcels(parcels: list[KeyValuePairs]) -> KeyValuePairs:
    keys, values = map(np.concatenate, zip(*parcels))
    sort_order = argsort_keys(keys)
    return keys.take(sort_order, 0), values.take(sort_order, 0)


def _serialize_parcel(keys: np.ndarray, values: np.ndarray) -> bytes:
    packed_keys, wide_codes = (
        (keys, keys[:0]) if keys.ndim == 1 else (pack_ngrams(keys), keys[is_wide(keys)])
    )
    header = [sum(keys.shape[1:]), sum(values.shape[1:]), len(wide_codes)]
    last_words = packed_keys & WORD_MASK if keys.ndim > 1 else 0
    deltas = np.diff(packed_keys - last_words, prepend=0) + last_words
    pairs = np.column_stack([deltas, values]).astype("<i8", "C", copy=False)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(pairs.nbytes)
    # Flush a block after each byte plane so that each plane is entropy-coded separately.
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in pairs.view(np.uint8).T
    ]
    return b"".join(
        [
            np.append(header, wide_codes).astype("<i8").tobytes(),
            *blocks,
            compressor.flush(),
        ]
    )


def _deserialize_parcel(parcel: bytes) -> KeyValuePairs:
    key_width, value_width, n_wide = np.frombuffer(parcel, "<i8", 3).tolist()
    planes = np.frombuffer(zstandard.decompress(parcel[8 * (3 + n_wide) :]), np.uint8)
    pairs = planes.reshape(8 + 8 * max(value_width, 1), -1).T.copy().view("<i8")
    last_words = pairs[:, 0] & WORD_MASK if key_width else 0
    keys = np.cumsum(pairs[:, 0] - last_words) + last_words
    if key_width:
        keys = unpack_ngrams(keys, key_width)
        keys[is_wide(keys)] = np.frombuffer(parcel, "<i8", 3 + n_wide)[3:]
    return keys, (pairs[:, 1:] if value_width else pairs[:, 1]).copy()
