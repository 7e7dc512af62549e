"""Test that line deduplication matches a reference implementation regardless of batching."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.rows import collect_sorted
from zonalis.llm import lines
from zonalis.llm.lines import LineIndex, hash_lines


def key(line: str) -> str:
    return ascii_lower(line.strip(" \t\n\x0b\f\r"))


def reference_line_dedup(rows: list[tuple], min_docs: int) -> list[tuple]:
    distinct_docs = {(row[0], row[1] or "") for row in rows}
    doc_counts = Counter(
        line_key
        for _, text in distinct_docs
        for line_key in set(map(key, text.split("\n")))
    )
    result = []
    for doc_id, text, *_ in rows:
        input_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in input_lines
            if not key(line) or doc_counts[key(line)] < min_docs
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(input_lines),
                len(input_lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize(("batches", "fanout"), [(1, 3), (5, 2)])
def test_removes_common_lines_from_all_documents(big_spark, batches, fanout):
    shared_lines = ["Menu", " MENU\r", "menu ", "École", "école", "", " ", "twice"]
    rows = [
        (n, f"{shared_lines[n % 8]}\n{generate_text(n, 5)}\n{shared_lines[n % 7]}\nall")
        for n in range(100, 112)
    ]
    rows += [
        (200, "solo\n" * 9),
        *[(201, "resent")] * 5,
        (202, "all\nALL"),
        *make_edge_case_rows(),
    ]
    cleaned = lines.drop_common_lines(documents(big_spark, rows), 4, batches, fanout)
    assert collect_sorted(cleaned) == reference_line_dedup(rows, 4)
    assert "Arrow" not in cleaned._jdf.queryExecution().executedPlan().toString()


def test_runs_are_sorted_compacted_by_level_and_skip_known_common_lines(spark, folder):
    index, levels = LineIndex(spark, folder, min_docs=2, fanout=2), []
    for doc_id in range(5):
        batch = hash_lines(
            documents(spark, [(doc_id, f"footer\nown {doc_id}\nmore {doc_id}")])
        )
        index = LineIndex(spark, folder, 2, 2, index.add(batch).runs)
        levels.append([run.level for run in index.runs])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert [spark.read.parquet(run.path).count() for run in index.runs] == [9, 2]
    for part_file in Path(folder).rglob("*.parquet"):
        hashes = pq.read_table(part_file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert collect_sorted(index.common(batch), "line") == [(0,)]


def test_empty_input_returns_no_rows(no_docs):
    assert lines.drop_common_lines(no_docs, batches=2).collect() == []
