"""Source mixing matches reference implementations of fair queuing and target redistribution."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tests.llm.texts import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.rows import collect_sorted
from zonalis.llm.mixing import mix_sources

SOURCES = ["hot"] * 12 + ["B", "B", "a", "a", "a", "é", "é", None, None]
ROWS = [(n, generate_text(n, 5 + n % 17), SOURCES[n % 21]) for n in range(420)] + [
    (420, "x y", "A")
]


def reference_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}, {}
    while True:
        uncapped = [name for name in names if name not in capped]
        unit = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        over_cap = {
            name: 3 * sizes[name]
            for name in uncapped
            if unit * weights[name] > 3 * sizes[name]
        }
        if not over_cap:
            return capped | {name: unit * weights[name] for name in uncapped}
        capped |= over_cap


def test_schedule_matches_reference_fair_queue(big_spark):
    session = big_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    mix = mix_sources(documents(session, ROWS), (5, 2, 1))
    targets = dict(collect_sorted(mix.summary(), "source", "target"))
    assert targets == approx(reference_targets(ROWS)) and targets["A"] == 6

    shuffled = mix.documents.orderBy(F.xxhash64("doc", F.lit(0))).collect()
    cumulative_sizes, draws = Counter(), []
    for row in shuffled * 3:
        cumulative_sizes[row.doc.source] += row.size
        draws.append((cumulative_sizes[row.doc.source] / row.target, row.rank, row))
    expected, start = [], 0
    for *_, row in sorted(draws):
        expected.append((row.doc.doc_id, row.doc.source, start, row.size))
        start += row.size
    budget = sum(row.size for row in shuffled)
    assert collect_sorted(mix.order()) == sort_rows(
        d for d in expected if d[2] + d[3] <= budget
    )

    sampled_sizes = dict(collect_sorted(mix.summary().groupBy("source").sum("taken")))
    assert sampled_sizes == approx(targets, abs=2 * 21)


def test_mix_with_named_weights_and_budget_is_independent_of_partitioning(spark):
    docs = documents(spark, ROWS)
    original, repartitioned = (
        collect_sorted(mix_sources(df, {"hot": 1, None: 3}, budget=1000).summary())
        for df in (docs, docs.repartition(7))
    )
    assert original == repartitioned
    assert {row[5]: row[3] for row in original if row[4]} == {"hot": 250, None: 750}


def test_edge_case_rows_have_expected_sizes_and_copy_counts(odd_docs):
    mix = mix_sources(odd_docs, (5, 2, 1))
    summary = mix.summary().collect()
    sizes = [(row[0], len(words(row[1]))) for row in make_edge_case_rows()]
    assert sort_rows((row.doc_id, row.size) for row in summary) == sort_rows(sizes)
    assert {row.source: row.target for row in summary} == approx(
        reference_targets(make_edge_case_rows())
    )
    assert all(row.copies <= 3 * bool(row.size) for row in summary)

    mixed_df = mix.apply(odd_docs)
    assert mixed_df.dtypes == odd_docs.dtypes
    sampled_ids = [(row.doc_id,) for row in summary for _ in range(row.copies)]
    assert sampled_ids and collect_sorted(mixed_df, "doc_id") == sort_rows(sampled_ids)


def test_input_without_words_produces_empty_mix(spark, no_docs):
    assert mix_sources(no_docs, (1,)).summary().collect() == []
    summary = mix_sources(documents(spark, [(1, None)]), (1,)).summary()
    assert collect_sorted(summary) == [(1, 0, 0, 0.0, 0, "web", 0)]


def test_skewed_key_is_spread_across_partitions(big_spark):
    docs = big_spark.range(60_003).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id",
        "'a b c' AS text",
        "'web' AS source",
        "1 AS part",
    )
    mixed_df = mix_sources(docs, (1,)).apply(docs)
    assert mixed_df.dtypes == docs.dtypes
    rows = collect_sorted(mixed_df.select("doc_id", F.spark_partition_id()))
    assert [row[:1] for row in rows] == collect_sorted(docs, "doc_id")
    partition_counts = Counter(
        partition_id for doc_id, partition_id in rows if doc_id == 0
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


@pytest.mark.parametrize(
    "weights", [(), (0, 0), (1, -1), {"web": float("nan")}, [float("inf")]]
)
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(no_docs, weights)
