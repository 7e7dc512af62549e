"""Write a corpus as compact binary files of token ids, and read them back.

Token ids are replaced by their corpus frequency rank, so the 256 most frequent take one byte. The
ranks are encoded with :mod:`zonalis.llm.varbyte`. An output folder contains:

``ids_by_rank.u32``
    The token id of each rank, as little-endian 32-bit integers.
``tokens-*.bin``
    Blocks of whole documents in ascending ``doc_id`` order. Each block has a header of three 64-bit
    counts (documents, control bytes, data bytes), one entry per document, then the control bytes
    and the data bytes.
``manifest/``
    One Parquet row per file, with its starting token offset. The manifest is written last, and
    unlisted files, such as those left by a failed task, are never read.

A null or empty text is encoded as just the end token. Rows are not deduplicated. Null document ids
sort last, and ties on ``doc_id`` are broken by a checksum of the tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalis.llm import varbyte
from zonalis.llm.blobs import BlobFolder
from zonalis.llm.corpus import ZSTD_WRITE_OPTIONS, texts
from zonalis.llm.shared import LazyBroadcast
from zonalis.llm.tokenizing import Encoder
from zonalis.llm.words import (
    to_binary_array,
    split_batches,
    flatten_to_bytes,
    sizes_to_offsets,
)
from zonalis.scale.scratch import ScratchTable, materialize

END_ID = 2
BLOCK_BYTES = 1 << 19
_TEXT_BYTES_PER_CHUNK = 4 << 20

_HEADER_DTYPE = np.dtype(
    [("n_docs", "<u8"), ("control_bytes", "<u8"), ("data_bytes", "<u8")]
)
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("id_is_null", "?")])
_ENCODED_SCHEMA = "doc_id long, checksum long, ids binary"
_FILES_SCHEMA = "file string, n_docs long, n_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID
) -> None:
    """Tokenize each text, append ``end_id`` and write to a new ``folder`` on shared storage."""
    target = BlobFolder.at(docs.sparkSession, folder)
    encoder = LazyBroadcast(
        docs.sparkSession, partial(Encoder, Path(tokenizer_file).read_text("utf-8"))
    )
    vocab_size = max(encoder.value.size, end_id + 1)
    width = np.min_scalar_type(vocab_size - 1)

    tokenize = partial(_tokenize, encoder=encoder, end_id=end_id, width=width)
    with ScratchTable(docs.sparkSession) as scratch:
        encoded = scratch.store(
            texts(docs).mapInArrow(tokenize, _ENCODED_SCHEMA), ZSTD_WRITE_OPTIONS
        )
        ids_by_rank = _ids_by_frequency(encoded, vocab_size, width)
        ranks = np.argsort(ids_by_rank).astype(np.uint32)
        write = partial(_write_file, folder=target, ranks=ranks, width=width)
        files = materialize(
            _sort_by_id(encoded).mapInArrow(write, f"slice int, {_FILES_SCHEMA}")
        )

    with target.create("ids_by_rank.u32") as stream:
        stream.write(ids_by_rank.astype("<u4"))
    # The unpartitioned window is small: one row per file, and so per shuffle partition.
    start = F.sum("n_tokens").over(Window.orderBy("slice")) - F.col("n_tokens")
    files.withColumn("start", start).drop("slice").write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Decode token files into ``(doc_id, start, n_tokens, ids_crc32, token_ids)`` rows.

    ``start`` is the document's global token offset, and ``ids_crc32`` is the checksum of its
    token ids as little-endian 32-bit integers.
    """
    manifest = spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "start")
    schema = _DOCUMENTS_SCHEMA + (", token_ids array<int>" if with_ids else "")
    read = partial(_read_files, folder=BlobFolder.at(spark, folder), with_ids=with_ids)
    return partitioned.mapInArrow(read, schema)


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder: LazyBroadcast,
    end_id: int,
    width: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, _TEXT_BYTES_PER_CHUNK):
        ids, offsets = encoder.value.encode(chunk["text"])
        terminated_ids = np.insert(ids.astype(width), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        columns = [
            chunk["doc_id"],
            _compute_checksums(terminated_ids, offsets),
            to_binary_array(terminated_ids, offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "checksum", "ids"])


def _compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )


def _ids_by_frequency(
    encoded: DataFrame, vocab_size: int, width: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency. The driver collects only one count per id."""

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, dtype=np.int64)
        for chunk in split_batches(batches, column="ids"):
            counts += np.bincount(
                flatten_to_bytes(chunk["ids"])[0].view(width), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = encoded.select("ids").mapInArrow(count_ids, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, dtype=np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return np.argsort(-counts, kind="stable")


def _sort_by_id(encoded: DataFrame) -> DataFrame:
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker can split them across tasks.
    with_tiebreaker = encoded.withColumn("copy", F.monotonically_increasing_id())
    sort_keys = [F.asc_nulls_last("doc_id"), "checksum", "copy"]
    return with_tiebreaker.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: BlobFolder,
    ranks: np.ndarray,
    width: np.dtype,
) -> Iterator[pa.RecordBatch]:
    blocks = split_batches(batches, BLOCK_BYTES, "ids")
    if (first_block := next(blocks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    filename = f"tokens-{partition_id:06d}-{uuid4().hex}.bin"
    n_docs = 0
    n_tokens = 0
    with folder.create(filename) as stream:
        for block in chain([first_block], blocks):
            raw, offsets = flatten_to_bytes(block["ids"])
            control, data = varbyte.encode(ranks.take(raw.view(width)))
            entries = np.empty(len(block), _ENTRY_DTYPE)
            entries["doc_id"] = block["doc_id"].fill_null(0)
            entries["id_is_null"] = block["doc_id"].is_null()
            entries["n_tokens"] = np.diff(offsets) // width.itemsize
            header = np.array((len(entries), len(control), len(data)), _HEADER_DTYPE)
            stream.write(b"".join([header.tobytes(), entries.tobytes(), control, data]))
            n_docs, n_tokens = (
                n_docs + len(block),
                n_tokens + len(raw) // width.itemsize,
            )
    columns = [pa.array([partition_id], pa.int32()), [filename], [n_docs], [n_tokens]]
    yield pa.record_batch(columns, ["slice", "file", "n_docs", "n_tokens"])


def _read_blocks(
    folder: BlobFolder, filename: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document entries and decoded token ranks for each block in a file."""
    with folder.open(filename) as source:
        while header := source.read(_HEADER_DTYPE.itemsize):
            n_docs, *sizes = np.frombuffer(header, _HEADER_DTYPE).item()
            entries = np.frombuffer(
                source.read(n_docs * _ENTRY_DTYPE.itemsize), _ENTRY_DTYPE
            )
            control, data = (
                np.frombuffer(source.read_buffer(size), np.uint8) for size in sizes
            )
            yield entries, varbyte.decode(control, data, int(entries["n_tokens"].sum()))


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: BlobFolder, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    with folder.open("ids_by_rank.u32") as source:
        ids_by_rank = np.frombuffer(source.read(), "<i4")
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = manifest_row["start"]
        for entries, ranks in _read_blocks(folder, manifest_row["file"]):
            ids = ids_by_rank.take(ranks)
            offsets = sizes_to_offsets(entries["n_tokens"].astype(np.int64))
            columns = {
                "doc_id": pa.array(
                    entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
                ),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": _compute_checksums(ids, offsets),
            }
            if with_ids:
                columns["token_ids"] = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(columns)
            start += len(ids)
