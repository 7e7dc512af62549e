"""SimHash fingerprints and groups match a bit-by-bit, all-pairs reference implementation."""

from __future__ import annotations

from random import Random

import pytest
import xxhash

from tests.llm.texts import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.rows import collect_sorted
from zonalis.llm import simhash

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    tokens = words(ascii_lower(text or ""))
    shingles = [tokens[i : i + 3] for i in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_groups(fingerprints: list[int], radius: int) -> list[set[int]]:
    groups = [{i} for i in range(len(fingerprints))]
    for a, first in enumerate(fingerprints):
        for b, second in enumerate(fingerprints[:a]):
            if ((first ^ second) & ALL_BITS).bit_count() <= radius and groups[
                a
            ] is not groups[b]:
                for member in (merged := groups[a] | groups[b]):
                    groups[member] = merged
    return groups


def make_near_duplicate_rows() -> list[tuple]:
    near_duplicates = [
        (100 + n, f"{generate_text(n % 4, 3000)} ending{n}") for n in range(16)
    ]
    return [*make_edge_case_rows(), *near_duplicates, (None, generate_text(0, 3000))]


def test_groups_match_all_pairs_reference(big_spark):
    rows = make_near_duplicate_rows()
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    member_ids = [
        {rows[member][0] for member in group} - {None}
        for group in reference_groups(fingerprints, 2)
    ]
    expected = [
        (row[0], bits, min(ids, default=None))
        for row, bits, ids in zip(rows, fingerprints, member_ids)
    ]
    actual = simhash.find_near_duplicate_groups(documents(big_spark, rows)).collect()
    assert sort_rows(
        (doc_id, bits & ALL_BITS, root) for doc_id, bits, root in actual
    ) == sort_rows(expected)
    assert len({root for doc_id, _, root in actual if 100 <= (doc_id or 0) < 200}) < 8


@pytest.mark.parametrize(
    ("radius", "tile_rows", "lane_rows"), [(2, 1024, 16384), (3, 3, 20)]
)
def test_finds_matches_across_tile_and_lane_boundaries(
    big_spark, radius, tile_rows, lane_rows
):
    rng, fingerprints = Random(radius), []
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(14):
            flipped_bits = rng.sample(range(64), rng.randint(0, radius + 1))
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    signed_fingerprints = [(bits ^ 2**63) - 2**63 for bits in fingerprints]
    fingerprints_df = big_spark.createDataFrame(
        [((doc_id, 0), bits) for doc_id, bits in enumerate(signed_fingerprints)],
        "doc struct<doc_id: long, text_key: long>, fingerprint long",
    )
    leaders = simhash.find_group_leaders(fingerprints_df, radius, tile_rows, lane_rows)
    expected = dict(
        zip(signed_fingerprints, map(min, reference_groups(fingerprints, radius)))
    )
    assert dict(collect_sorted(leaders, "fingerprint", "leader.doc_id")) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    ids = [doc_id for doc_id, in collect_sorted(deduplicated_df, "doc_id")]
    assert ids == [None, None, -(2**63), 1, 4, 5, 6, 7, 8, 8]


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).collect() == []
