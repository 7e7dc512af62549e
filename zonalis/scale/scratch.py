"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives any executor. Results are read from it lazily, so those are left
to the cluster's retention policy for that folder, unless a :func:`temporary_space` or a
:class:`WorkingCopy` knows when they are no longer needed.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_JOB_FOLDER_SETTING = "zonalis.jobFolder"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, which must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="zonalis-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    parent = (
        spark.conf.get(_JOB_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/zonalis"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_space(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder for the session's jobs within this context, and delete it on exit.

    Write or collect all results inside the context, since they depend on its intermediate files.
    """
    previous_folder = spark.conf.get(_JOB_FOLDER_SETTING, "")
    folder = new_scratch_path(spark, "job")
    spark.conf.set(_JOB_FOLDER_SETTING, folder)
    try:
        yield
    finally:
        spark.conf.set(_JOB_FOLDER_SETTING, previous_folder)
        _delete_path(spark, folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for column pruning and accurate size statistics."""
    return _store(df, new_scratch_path(df.sparkSession, "step"), options or {})


class ScratchTable:
    """A materialized table that is deleted as soon as it is replaced or released.

    Use it for loop state or an intermediate result that only one job reads. It only deletes folders
    that it created. As a context manager, it releases the current table on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path: str | None = None

    def store(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df``, which may be derived from the table it replaces."""
        path = new_scratch_path(self._spark, "working")
        stored_df = _store(df, path, options or {})
        self.release()
        self._path = path
        return stored_df

    def release(self) -> None:
        """Delete the current table. Call this only when nothing will read it again."""
        if self._path:
            _delete_path(self._spark, self._path)
            self._path = None

    def __enter__(self) -> ScratchTable:
        return self

    def __exit__(self, *_: object) -> None:
        self.release()


def _store(df: DataFrame, path: str, options: Mapping[str, str]) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
