"""A persistent line index in a shared folder, updated with named batches by successive jobs.

A batch is committed once its small state file exists, which is written last and lists the runs. A
job that fails before the commit leaves the index unchanged, and a committed batch is skipped on
rerun, so no line is counted twice. Concurrent writers are not supported.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from zonalis.llm.blobs import BlobFolder
from zonalis.llm.lines import (
    FANOUT,
    MIN_DOCS,
    LineIndex,
    SortedRun,
    hash_lines,
    remove_lines,
)


class LineStore:
    """Line index over all committed batches. The first batch fixes ``min_docs`` for the folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int = MIN_DOCS,
        fanout: int = FANOUT,
    ) -> None:
        self._states = BlobFolder.at(spark, f"{folder}/states")
        state = {"min_docs": min_docs, "batches": [], "runs": []}
        if latest_state_file := max(self._states.names(), default=None):
            with self._states.open(latest_state_file) as stream:
                state = json.loads(stream.read())
        if state["min_docs"] != min_docs:
            raise ValueError(
                f"{folder} has min_docs {state['min_docs']}, not {min_docs}"
            )
        self.batches: list[str] = state["batches"]
        runs = tuple(map(SortedRun._make, state["runs"]))
        self._index = LineIndex(spark, folder, min_docs, fanout, runs)

    def add(self, batch_name: str, docs: DataFrame) -> LineStore:
        """Index the lines of new documents, unless ``batch_name`` is already committed."""
        if batch_name not in self.batches:
            index = self._index.add(hash_lines(docs))
            batches = [*self.batches, batch_name]
            state = {"min_docs": index.min_docs, "batches": batches, "runs": index.runs}
            with self._states.create(f"{len(batches):09d}.json") as stream:
                stream.write(json.dumps(state).encode())
            self._index, self.batches = index, batches
        return self

    def clean(self, docs: DataFrame) -> DataFrame:
        """Remove known common lines, returning ``(doc_id, text, n_lines, n_dropped)`` per row."""
        return remove_lines(docs, self._index.common(hash_lines(docs)))
