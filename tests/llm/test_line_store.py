"""Test that the line store counts each batch exactly once across jobs, retries and failures."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.texts import documents
from tests.rows import collect_sorted
from zonalis.llm.blobs import BlobFolder
from zonalis.llm.line_store import LineStore


def test_interrupted_and_replayed_batches_are_counted_once(spark, folder, monkeypatch):
    monday_docs = documents(spark, [(1, "footer\nrain"), (2, None)])
    tuesday_docs = documents(spark, [(3, "sun\n FOOTER")])
    LineStore(spark, folder, min_docs=2).add("monday", monday_docs)

    def fail_after_partial_write(state_folder, name):
        Path(state_folder.root, ".draft-1").write_text("{")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(BlobFolder, "create", fail_after_partial_write)
        LineStore(spark, folder, min_docs=2).add("tuesday", tuesday_docs)

    LineStore(spark, folder, min_docs=2).add("monday", monday_docs).add(
        "tuesday", tuesday_docs
    )
    store = LineStore(spark, folder, min_docs=2)
    assert store.batches == ["monday", "tuesday"]
    cleaned = store.clean(monday_docs.union(tuesday_docs))
    assert collect_sorted(cleaned) == [
        (1, "rain", 2, 1),
        (2, "", 1, 0),
        (3, "sun", 2, 1),
    ]
    with pytest.raises(ValueError, match="min_docs 2"):
        LineStore(spark, folder, min_docs=3)


def test_empty_store_removes_no_lines(spark, folder):
    cleaned = LineStore(spark, folder).clean(documents(spark, [(1, "a\nb")]))
    assert collect_sorted(cleaned) == [(1, "a\nb", 2, 0)]
