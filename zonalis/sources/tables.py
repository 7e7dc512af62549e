"""Parquet result tables with atomic overwrites and upserts.

Each write goes to a new directory and is then committed by a small marker file::

    annual/
        000000-full-initial-5f3a.../       full snapshot
        000001-changes-batch1-9c41.../     keys upserted or deleted by batch1
        000016-folded--77d0.../            compacted changes since the last full snapshot
        _committed/                        one marker per commit, with its schema and keys

An interrupted write leaves no marker, so the table is unchanged. The markers also record which
batches have been applied, which makes retrying the last batch after a restart idempotent. A table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonalis.scale.joins import estimate_size_bytes, join_sparse, join_skewed
from zonalis.sources.files import resolve_path

# An upsert triggers compaction once readers would have to merge this many commit directories.
MAX_LIVE_FOLDERS = 16

_FULL = "full"
_FOLDED = "folded"
_CHANGES = "changes"
_COMMIT_NAME = re.compile(
    rf"(\d+)-({_FULL}|{_FOLDED}|{_CHANGES})-(\w*)-([0-9a-f]{{32}})"
)


class _Commit(NamedTuple):
    number: str
    kind: str
    batch: str
    token: str

    @property
    def name(self) -> str:
        return "-".join(self)


def build_partition_expr(
    spark: SparkSession, key: Sequence[str], date: str | None = None
) -> str:
    """Build a ``section`` expression from a hash bucket of ``key`` and, if given, ``date``'s year.

    Uses one bucket per cluster core, or one per eight cores when also partitioning by year.
    """
    num_buckets = math.ceil(spark.sparkContext.defaultParallelism / (8 if date else 1))
    bucket_expr = f"pmod(hash({', '.join(key)}), {num_buckets})"
    return f"year({date}) * {num_buckets} + {bucket_expr}" if date else bucket_expr


class StoredTable:
    """A result table at ``path``. The first write sets ``keys`` and ``section`` for all readers.

    Args:
        keys: Non-null key columns that :meth:`upsert` matches on. Keys need not be unique.
        partition_by: Partition columns. Filters on them benefit from partition pruning.
        sort_by: Columns to sort by within each file.
        section: An integer SQL expression that is equal for all rows of a key. Each value becomes
            a partition, so that :meth:`read` can prune partitions when looking up a few keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        section: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._section = section
        self._filesystem, self._root = resolve_path(spark, path)
        self._markers = f"{self._root}/_committed"

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._commits())

    def has_batch(self, batch: str) -> bool:
        """Return whether the named batch has been committed."""
        return _has_batch(self._commits(), batch)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current table, taking each key's rows from the latest commit that includes it.

        If ``near`` is given, only the ``section`` partitions that its rows map to are read.
        """
        active = _active_commits(self._commits())
        if not active:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        predicate = F.lit(True)
        if near is not None and self._section:
            sections = near.selectExpr(self._section).distinct().collect()
            predicate = F.col("section").isin([section_id for section_id, in sections])
        base_df = self._read_folder(active[0], predicate)
        if len(active) == 1:
            return base_df
        changes_df = self._read_changes(active[1:], predicate)
        changed_keys_df = changes_df.select(*self.keys).distinct()
        unchanged_df = join_sparse(base_df, changed_keys_df, self.keys, "left_anti")
        upserted_df = (
            self._latest(changes_df) if len(active) > 2 else changes_df
        ).filter("NOT _removed")
        return unchanged_df.select(*base_df.columns).union(
            upserted_df.select(*base_df.columns)
        )

    def replace(self, df: DataFrame, batch: str | None = None) -> StoredTable:
        """Overwrite the table with ``df``, unless ``batch`` is already committed."""
        commits = self._commits()
        if not _has_batch(commits, batch):
            self._commit(commits, df, _FULL, batch)
        return self

    def upsert(
        self, df: DataFrame, batch: str | None = None, clear: DataFrame | None = None
    ) -> StoredTable:
        """Upsert ``df``, replacing all rows with its keys, unless ``batch`` is already committed.

        Existing rows for the keys in ``clear`` are deleted even if ``df`` has no replacements.
        """
        commits = self._commits()
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        if not commits:
            return self.replace(df, batch)
        if _has_batch(commits, batch):
            return self
        changes_df = df.withColumn("_removed", F.lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.keys, F.lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._commit(commits, changes_df, _CHANGES, batch)
        if len(_active_commits(commits)) >= MAX_LIVE_FOLDERS:
            self._fold(commits)
        return self

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded or aborted writes, for a retention job to expire."""
        commits = self._commits()
        active = _active_commits(commits)
        next_number = len(commits)
        stale = (
            c
            for c in self._list(self._root)
            if c not in active and int(c.number) < next_number
        )
        return [f"{self.path}/{commit.name}" for commit in stale]

    def _fold(self, commits: list[_Commit]) -> None:
        """Compact the changes, rewriting the base snapshot only once they reach half its size."""
        base_commit, *change_commits = _active_commits(commits)
        changes_df = self._read_changes(change_commits, F.lit(True))
        if 2 * estimate_size_bytes(changes_df) >= estimate_size_bytes(
            self._read_folder(base_commit, F.lit(True))
        ):
            self._commit(commits, self.read(), _FULL)
        else:
            self._commit(commits, self._latest(changes_df).drop("_commit"), _FOLDED)

    def _list(self, folder: str) -> list[_Commit]:
        listing = self._filesystem.get_file_info(
            FileSelector(folder, allow_not_found=True)
        )
        matches = filter(
            None, (_COMMIT_NAME.fullmatch(entry.base_name) for entry in listing)
        )
        return sorted(
            (_Commit(*match.groups()) for match in matches), key=lambda c: int(c.number)
        )

    def _commits(self) -> list[_Commit]:
        """List all commits, validating the keys and loading the layout from the latest, if any."""
        commits = self._list(self._markers)
        if commits:
            metadata = self._marker(commits[-1])
            if self.keys and metadata["keys"] and self.keys != metadata["keys"]:
                raise ValueError(
                    f"{self.path} has the keys {metadata['keys']}, not {self.keys}"
                )
            self.keys, self._section = (
                metadata["keys"] or self.keys,
                metadata["section"],
            )
        return commits

    def _marker(self, commit: _Commit) -> dict:
        with self._filesystem.open_input_stream(
            f"{self._markers}/{commit.name}"
        ) as marker:
            return json.loads(marker.read())

    def _read_folder(self, commit: _Commit, predicate: Column) -> DataFrame:
        schema = StructType.fromJson(self._marker(commit)["schema"])
        df = (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{commit.name}")
            .filter(predicate)
        )
        return df.select(*schema.names[: -1 if self._section else None])

    def _read_changes(self, commits: Sequence[_Commit], predicate: Column) -> DataFrame:
        commit_dfs = (
            self._read_folder(commit, predicate).withColumn(
                "_commit", F.lit(int(commit.number))
            )
            for commit in commits
        )
        return reduce(DataFrame.unionByName, commit_dfs)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max("_commit").alias("_commit")
        )
        return join_skewed(changes_df, latest_df, latest_df.columns, "left_semi")

    def _commit(
        self, commits: list[_Commit], df: DataFrame, kind: str, batch: str | None = None
    ) -> None:
        """Write the next commit and append it to ``commits``."""
        if batch and not re.fullmatch(r"\w+", batch, re.ASCII):
            raise ValueError(
                f"a batch name has only letters, digits and underscores: {batch!r}"
            )
        commit = _Commit(f"{len(commits):06d}", kind, batch or "", uuid.uuid4().hex)
        partition_columns = self._partition_by
        if self._section:
            df = df.withColumn("section", F.expr(self._section))
            partition_columns = [*partition_columns, "section"]
        if partition_columns:
            # Rebalance to write one file per small partition and split skewed ones across tasks.
            df = df.hint("rebalance", *partition_columns)
        if self._sort_by:
            df = df.sortWithinPartitions(*partition_columns, *self._sort_by)
        df.write.partitionBy(*partition_columns).parquet(f"{self.path}/{commit.name}")

        metadata = {
            "schema": df.schema.jsonValue(),
            "keys": self.keys,
            "section": self._section,
        }
        self._filesystem.create_dir(self._markers)
        temp_path = f"{self._markers}/.{commit.name}"
        with self._filesystem.open_output_stream(temp_path) as marker:
            marker.write(json.dumps(metadata).encode())
        self._filesystem.move(temp_path, f"{self._markers}/{commit.name}")
        commits.append(commit)


def _has_batch(commits: Sequence[_Commit], batch: str | None) -> bool:
    return bool(batch) and any(commit.batch == batch for commit in commits)


def _active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the latest full snapshot, the latest compaction after it, and all later changes."""
    active: list[_Commit] = []
    for commit in commits:
        active = [*active[: {_FULL: 0, _FOLDED: 1}.get(commit.kind)], commit]
    return active
