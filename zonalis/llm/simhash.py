"""Near-duplicate detection with SimHash fingerprints and exact, tiled Hamming distance search.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. Distinct fingerprints
with the same popcount are packed into tiles. Tile pairs are compared with XOR and bit count, and
pruned if their popcounts differ by more than the radius, since they cannot contain a match.

To keep the work linear, tiles are built within LSH buckets of about ``bucket_rows`` fingerprints
that agree on a few bits. With ``radius + 1`` disjoint bit bands, every matching pair shares a
bucket, so the result does not depend on bucket or tile size. A skewed bucket is split into more
tiles, which are distributed across tasks.

Null texts and texts with no words have fingerprint zero and are matched like any other. Duplicate
rows belong to the same group. A group's id is null only if all of its document ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonalis.llm.corpus import document_key, select_documents, sanitize_text
from zonalis.scale.components import connected_components
from zonalis.scale.joins import join_skewed
from zonalis.scale.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 1_024
LSH_BUCKET_ROWS = 16_384
_SHINGLES_PER_CHUNK = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in each connected component.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    grouped = join_skewed(
        fingerprints, find_group_leaders(fingerprints, radius), ["fingerprint"], "inner"
    )
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the lowest id, with all its columns."""
    leaders = find_group_leaders(_compute_fingerprints(docs, shingle_words), radius)
    return select_documents(
        docs, leaders.selectExpr("leader AS doc", "1 AS copies").distinct()
    )


def find_group_leaders(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    bucket_rows: int = LSH_BUCKET_ROWS,
) -> DataFrame:
    """Map ``(doc, fingerprint)`` to ``(fingerprint, leader)``, the lowest ``doc`` in its group."""
    sort_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    tile_pairs = _build_tile_pairs(
        distinct.select("fingerprint"), radius, tile_rows, bucket_rows
    )
    edges = tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    leaders = with_roots.groupBy("root").agg(F.min("first")["doc"].alias("leader"))
    return materialize(
        join_skewed(with_roots, leaders, ["root"], "inner").select(
            "fingerprint", "leader"
        )
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            hashes = [fingerprint(text.as_py(), shingle_words) for text in texts]
            yield pa.record_batch(
                {"doc": batch["doc"], "fingerprint": pa.array(hashes, pa.int64())}
            )

    schema = "doc struct<doc_id: long, text_key: long>, fingerprint long"
    return materialize(
        docs.select(document_key(), sanitize_text()).mapInArrow(
            fingerprint_batches, schema
        )
    )


def _lsh_bucket_keys(n_fingerprints: int, radius: int, bucket_rows: int) -> Column:
    """Return a fingerprint's LSH bucket keys, one for each of ``radius + 1`` disjoint bit bands."""
    band_width = 64 // (radius + 1)
    bits = min((n_fingerprints // bucket_rows).bit_length(), band_width)
    if 1 << bits <= radius + 1:
        return F.array(F.lit(0))
    bands = (
        F.shiftrightunsigned("fingerprint", band_width * n) for n in range(radius + 1)
    )
    return F.array(
        *(
            band.bitwiseAND((1 << bits) - 1) + (n << bits)
            for n, band in enumerate(bands)
        )
    )


def _build_tile_pairs(
    distinct: DataFrame, radius: int, tile_rows: int, bucket_rows: int
) -> DataFrame:
    """Return ``(ours, theirs)`` tile pairs in the same bucket with popcounts within ``radius``."""
    bucketed = distinct.select(
        "fingerprint",
        F.explode(_lsh_bucket_keys(distinct.count(), radius, bucket_rows)).alias(
            "lane"
        ),
        F.bit_count("fingerprint").alias("ones"),
    )
    group_keys = ["lane", "ones"]
    tile_counts = materialize(
        bucketed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / tile_rows).alias("tiles")
        )
    )
    tiles = materialize(
        join_skewed(bucketed, tile_counts, group_keys, "inner")
        .groupBy(*group_keys, F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("theirs"))
    )
    probes = tiles.selectExpr(
        "lane",
        "struct(ones, tile) AS origin",
        "theirs AS ours",
        f"explode(sequence(ones, ones + {radius})) AS reached",
    ).withColumnRenamed("reached", "ones")
    candidates = (
        join_skewed(probes, tile_counts, group_keys, "inner")
        .withColumn("tile", F.expr("explode(sequence(0, tiles - 1))"))
        .filter("origin <= struct(ones, tile)")
    )
    return candidates.join(tiles.hint("merge"), [*group_keys, "tile"]).select(
        "ours", "theirs"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["ours"], batch["theirs"]):
            left, right = (tile.values.to_numpy() for tile in pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            src, dst = _build_spanning_forest(left[rows], right[columns])
            if len(src):
                yield pa.record_batch({"a": src, "b": dst})


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]
