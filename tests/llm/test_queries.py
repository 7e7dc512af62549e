"""Tests for the predefined queries and the corpus pipeline on the standard tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.texts import words
from zonalis.llm import queries
from zonalis.llm.pii_patterns import find_pattern_spans
from zonalis.llm.simhash import fingerprint
from zonalis.scale.scratch import materialize

QUERIES = (
    queries.line_dedup,
    queries.quality_verdicts,
    queries.main_text,
    queries.simhash_groups,
    queries.quality_scores,
    queries.language_model_scores,
    queries.source_mix,
    queries.personal_data,
    queries.token_output,
)


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    """Yield a future per query. Queries run concurrently because each leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
        for query in QUERIES
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def beside(outcomes, data_dir):
    """Return a function that builds a query's (result row, input row) pairs, ordered by ID."""

    def join_with_input(query, table: str = "documents") -> list[tuple[dict, dict]]:
        input_table = pq.read_table(f"{data_dir}/{table}.parquet")
        join_key = input_table.column_names[0]
        results = {row[join_key]: row for row in outcomes[query].result().to_pylist()}
        return [
            (results[row[join_key]], row)
            for row in input_table.sort_by(join_key).to_pylist()
        ]

    return join_with_input


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.quality_verdicts, queries.TEXT_COUNTS_SQL),
    ],
    ids=["lines", "counts"],
)
def test_query_matches_reference_sql(outcomes, data_dir, query, statement):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = pa.table(connection.sql(statement).arrow())
    assert_same_rows(outcomes[query].result().select(expected.column_names), expected)


def test_main_text_extracts_article_content(beside):
    for row, page in beside(queries.main_text, "pages"):
        blocks = re.split("</?(?:p|h1)>", re.split("</?article>", page["html"])[1])
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        expected = "\n\n".join(filter(None, texts))
        assert (row["text"], row["n_chars"]) == (expected, len(expected))


def test_fingerprints_are_sixteen_hex_digits(beside):
    for row, doc in beside(queries.simhash_groups):
        assert row["fingerprint"] == f"{fingerprint(doc['text'].encode()) % 2**64:016x}"


def test_held_out_quality_labels_are_predicted(beside):
    pairs = beside(queries.quality_scores, "labels")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row, _ in pairs
    )
    confusion = Counter(
        (label["quality"], row["predicted"]) for row, label in pairs if row["held_out"]
    )
    assert (
        confusion[0, 0] > 9 * confusion[0, 1] and confusion[1, 1] > 19 * confusion[1, 0]
    )


def test_context_improves_held_out_likelihood(beside):
    rows = [row for row, _ in beside(queries.language_model_scores)]
    assert rows[0]["train_tokens"] == sum(
        row["n_tokens"] for row in rows if not row["held_out"]
    )
    assert all(row["held_out"] or row["n_known"] == row["n_tokens"] for row in rows)
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_each_source_is_within_tolerance_of_target(outcomes):
    sources = outcomes[queries.source_mix].result().to_pandas().groupby("source")
    abs_error = (sources.taken.sum() - sources.target.max()).abs()
    assert (abs_error < sources["size"].max() + 0.05 * sources.target.max()).all()


def test_pattern_spans_are_counted_hashed_and_preserved(beside):
    for row, doc in beside(queries.personal_data):
        pattern_spans = find_pattern_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row["n_card"] == sum(span.kind == "card" for span in pattern_spans)
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert not row["spans"] or re.search("[0-9@]", doc["text"])


def test_token_checksums_and_offsets_match_tokenizer(beside):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    start = 0
    for row, doc in beside(queries.token_output):
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        assert tuple(row.values()) == (doc["doc_id"], start, len(ids), zlib.crc32(ids))
        start += len(ids)


def run_stages(docs, data_dir):
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(docs.sparkSession, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_every_pipeline_stage_takes_effect(spark, data_dir):
    docs = queries.table(spark, data_dir, "documents")
    raw, filtered, deduplicated, decontaminated, mixed, tokens = run_stages(
        docs, data_dir
    )
    assert (
        set(raw) > set(filtered) > set(deduplicated) > set(decontaminated) > set(mixed)
    )

    labels = {
        row.doc_id: row for row in queries.table(spark, data_dir, "labels").collect()
    }
    good_ids = {
        doc_id for doc_id, label in labels.items() if label.quality and not label.toxic
    }
    assert {
        row for row in raw if row.doc_id in good_ids and len(words(row.text)) >= 50
    } <= set(filtered)
    assert all(labels[row.doc_id].quality for row in filtered if row.doc_id in labels)
    assert len({row.text for row in deduplicated}) == len(deduplicated)

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_texts = [
        normalize(row.text)
        for row in queries.table(spark, data_dir, "benchmark").collect()
    ]
    contaminated = {
        row
        for row in deduplicated
        if any(map(normalize(row.text).__contains__, benchmark_texts))
    }
    assert set(deduplicated) - set(decontaminated) == contaminated
    assert max(Counter(mixed).values()) == 3

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids[:-1])) for row in tokens]
    assert sorted(decoded) == sorted((row.doc_id, row.text) for row in mixed)


def test_pipeline_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, data_dir):
    assert all(run_stages(odd_docs, data_dir))
    assert not any(run_stages(no_docs, data_dir))
