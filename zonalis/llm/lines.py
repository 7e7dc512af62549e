"""Remove lines shared by many documents, using an LSM-style index of sorted runs.

A run is a Parquet table of ``(line_hash, n_docs)`` sorted by hash. Each new batch counts its lines,
drops hashes already common in some run with a sort-merge anti join, and writes the rest as a
level-0 run. Once a level has ``fanout`` runs, they are merged into one run at the next level, so a
hash is rewritten only a logarithmic number of times. Runs are immutable, and only built-in Spark
functions are used.

A line's key is the line with surrounding whitespace trimmed and A-Z lowercased. Blank lines are
never removed. Null or empty text is treated as one blank line. Rows with the same id and text count
as one document, but each still gets an output row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonalis.llm.corpus import ASCII_WHITESPACE, document_key, sanitize_text
from zonalis.scale.scratch import ScratchTable, new_scratch_path, materialize

MIN_DOCS = 10
FANOUT = 3
BATCHES = 4
_RUN_SCHEMA = "line_hash binary, n_docs long"


class SortedRun(NamedTuple):
    """A sorted table of line hashes; ``level`` is the number of merge rounds that produced it."""

    level: int
    path: str


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of all indexed lines. Persist ``runs`` to resume in a later job.

    Counts are exact up to ``min_docs``. Adding a batch returns a new index and leaves this one
    valid, so a failed batch can safely be retried.
    """

    spark: SparkSession
    folder: str
    min_docs: int = MIN_DOCS
    fanout: int = FANOUT
    runs: tuple[SortedRun, ...] = ()

    def add(self, lines: DataFrame) -> LineIndex:
        """Index a batch of :func:`hash_lines` rows. A document must not span multiple batches."""
        doc_counts = lines.groupBy("line_hash").agg(
            F.count_distinct("doc").alias("n_docs")
        )
        # Materialize the counts, or Spark pushes the join below the aggregation and evaluates it
        # for every occurrence of a line.
        with ScratchTable(self.spark) as scratch:
            new_counts = scratch.store(doc_counts).join(
                self._common_in(self.runs), "line_hash", "left_anti"
            )
            runs = [*self.runs, self._write(new_counts, 0)]
        while (
            len(runs) >= self.fanout > 1 and runs[-self.fanout].level == runs[-1].level
        ):
            runs[-self.fanout :] = [self._merge(runs[-self.fanout :])]
        return replace(self, runs=tuple(runs))

    def compact(self) -> LineIndex:
        """Merge all runs into one."""
        return (
            replace(self, runs=(self._merge(self.runs),))
            if len(self.runs) > 1
            else self
        )

    def common(self, lines: DataFrame) -> DataFrame:
        """Filter :func:`hash_lines` rows to lines in at least ``min_docs`` indexed documents."""
        return lines.join(
            self._common_in(self.compact().runs), "line_hash", "left_semi"
        )

    def _read(self, runs: Sequence[SortedRun]) -> DataFrame:
        return self.spark.read.schema(_RUN_SCHEMA).parquet(*(run.path for run in runs))

    def _common_in(self, runs: Sequence[SortedRun]) -> DataFrame:
        return self._read(runs).filter(F.col("n_docs") >= self.min_docs).hint("merge")

    def _merge(self, runs: Sequence[SortedRun]) -> SortedRun:
        totals = (
            self._read(runs).groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))
        )
        return self._write(totals, runs[0].level + 1)

    def _write(self, counts: DataFrame, level: int) -> SortedRun:
        run = SortedRun(level, f"{self.folder}/level-{level}-{uuid4().hex}")
        counts.sortWithinPartitions("line_hash").write.parquet(run.path)
        return run


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``(doc, line, line_hash)`` with the index and 128-bit hash of each non-blank line."""
    lines = F.split(sanitize_text(), "\n")
    exploded = docs.select(document_key(), F.posexplode(lines).alias("line", "raw"))
    trimmed = F.btrim("raw", F.lit(ASCII_WHITESPACE))
    normalized = F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    return exploded.filter(trimmed != "").select(
        "doc", "line", F.unhex(F.md5(normalized)).alias("line_hash")
    )


def remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Drop each given ``(doc, line)``, returning ``(doc_id, text, n_lines, n_dropped)`` per row."""
    dropped_by_doc = lines_to_drop.groupBy("doc").agg(
        F.collect_set("line").alias("dropped")
    )
    joined = docs.select(document_key(), sanitize_text()).join(
        materialize(dropped_by_doc), "doc", "left"
    )
    split_docs = joined.select(
        "doc.doc_id",
        F.split("text", "\n").alias("lines"),
        F.expr("ifnull(dropped, array()) AS dropped"),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return split_docs.select(
        "doc_id",
        F.concat_ws(
            "\n", F.transform(retained_indices, lambda i: F.col("lines")[i])
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
    )


def drop_common_lines(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    batches: int = BATCHES,
    fanout: int = FANOUT,
) -> DataFrame:
    """Index a whole corpus in ``batches`` batches, then remove common lines from every document.

    Returns the same schema as :func:`remove_lines`. Batching does not affect the result.
    """
    spark = docs.sparkSession
    lines = materialize(hash_lines(docs))
    index = LineIndex(spark, new_scratch_path(spark, "line-runs"), min_docs, fanout)
    for batch_id in range(batches):
        index = index.add(
            lines.filter(F.pmod(F.xxhash64("doc"), F.lit(batches)) == batch_id)
        )
    return remove_lines(docs, index.common(lines))
