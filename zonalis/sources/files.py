"""Read and write text files with caller-specified names on the executors.

Spark's writers generate their own file names, and renaming the files afterwards would take one
sequential call per file, so tasks write directly to the shared file system.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from math import ceil
from operator import itemgetter
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonalis.scale.partitions import INPUT_BYTES_PER_TASK, estimate_input_bytes

# No path separators, and no leading dot or underscore, which would hide the file from Spark.
_PLAIN_NAME = re.compile(r"[A-Za-z0-9-][A-Za-z0-9._-]*")
_LINE = r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"


def resolve_path(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` to a file system and a path within it, the same way Spark would."""
    if not urlparse(path).scheme:
        default_fs = spark.sql("SET fs.defaultFS").first()["value"]
        if default_fs.startswith("file:"):
            return LocalFileSystem(), os.path.abspath(path)
        if not path.startswith("/"):
            raise ValueError(
                f"give an absolute path or a URI on a cluster, not {path!r}"
            )
        path = default_fs.rstrip("/") + path
    if path.startswith("file:"):
        return LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def write_text_files(df: DataFrame, folder: str, order: Sequence[str] = ()) -> None:
    """Write ``(file, text)`` rows as UTF-8 files in ``folder``, overwriting files of the same name.

    Without ``order``, each row is a whole file and no shuffle is needed. With it, each file's chunks
    are sorted by those columns and streamed out, so no task holds a whole file in memory.

    Each file is written to a hidden staging folder and then renamed into place, so a killed, retried
    or speculative task never leaves a partially written output file.
    """
    filesystem, root = resolve_path(df.sparkSession, folder)
    staging_folder = f"{root}/.drafts-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for name, chunks in groupby(rows, key=itemgetter(0)):
            if not _PLAIN_NAME.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain file name")
            staging_path = f"{staging_folder}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                staging_path, buffer_size=1 << 16
            ) as stream:
                for _, text in chunks:
                    stream.write(text)
            filesystem.move(staging_path, f"{root}/{name}")
        yield from ()

    if order:
        df = df.repartition("file").sortWithinPartitions("file", *order)
    encoded_df = df.select("file", F.col("text").cast("binary"))
    filesystem.create_dir(staging_folder)
    try:
        write_df = encoded_df.mapInArrow(write_partition, "file string")
        write_df.write.format("noop").mode("append").save()
    finally:
        filesystem.delete_dir(staging_folder)


def read_text_lines(
    spark: SparkSession, paths: Sequence[str], pattern: str = "*"
) -> DataFrame:
    """Read ``(file, place, line)`` rows from files or folders, filtering file names by a glob.

    Missing paths are skipped. Sorting by ``place`` restores the line order within a file.
    """
    existing_paths = [path for path in paths if _exists(*resolve_path(spark, path))]
    return spark.read.text(existing_paths, pathGlobFilter=pattern).selectExpr(
        "_metadata.file_name AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value AS line",
    )


def read_small_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Like :func:`read_text_lines`, but for a folder of many files small enough to read whole.

    The text reader reinitializes for every file and launches a task per few dozen files, which costs
    far more than reading the data. Here the task count scales with the total input size.
    """
    existing_paths = [folder] if _exists(*resolve_path(spark, folder)) else []
    files_df = spark.read.load(existing_paths, "binaryFile", pathGlobFilter=pattern)
    num_tasks = ceil(estimate_input_bytes(files_df) / INPUT_BYTES_PER_TASK)
    lines = F.posexplode(F.regexp_extract_all("text", F.lit(_LINE)))
    return (
        files_df.selectExpr("_metadata.file_name AS file", "string(content) AS text")
        .coalesce(max(num_tasks, spark.sparkContext.defaultParallelism))
        .select("file", lines.alias("place", "line"))
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``(file, line_no, line)``, numbered from 1. Meant for short files like yearly tables."""
    line_no = F.row_number().over(Window.partitionBy("file").orderBy("place"))
    return lines_df.select("file", line_no.alias("line_no"), "line")


def _exists(filesystem: FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != FileType.NotFound
