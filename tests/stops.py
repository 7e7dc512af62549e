"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from zonalis.sources.tables import StoredTable


@contextmanager
def _inject_upsert_failure(table: str, batch: str, commits_first: bool):
    original_upsert = StoredTable.upsert

    def failing_upsert(self, rows, name=None, clear=None):
        should_fail = self.path.endswith(f"/{table}") and name == batch
        if commits_first or not should_fail:
            original_upsert(self, rows, name, clear)
        if should_fail:
            raise RuntimeError("stopped by the test")
        return self

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StoredTable, "upsert", failing_upsert)
        yield


def stopping_before(table: str, batch: str):
    """Inject and expect a failure just before the enclosed job upserts ``batch`` into ``table``."""
    return _inject_upsert_failure(table, batch, commits_first=False)


def stopping_after(table: str, batch: str):
    """Inject and expect a failure after the upsert commits, before Spark records the batch."""
    return _inject_upsert_failure(table, batch, commits_first=True)
