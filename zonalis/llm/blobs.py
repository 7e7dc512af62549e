"""Binary files on shared storage, written and memory-mapped by Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

from zonalis.sources.files import resolve_path


@dataclass(frozen=True)
class BlobFolder:
    """A directory handle that is resolved once and can be serialized to tasks."""

    filesystem: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> BlobFolder:
        """Create a handle for ``path``, resolving it the same way Spark does."""
        return cls(*resolve_path(spark, path))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename it, so failed or retried tasks leave no partial output."""
        temp_path = f"{self.root}/.draft-{uuid.uuid4().hex}"
        self.filesystem.create_dir(self.root)
        with self.filesystem.open_output_stream(temp_path) as stream:
            yield stream
        self.filesystem.move(temp_path, f"{self.root}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return (
            self.filesystem.get_file_info(f"{self.root}/{name}").type == FileType.File
        )

    def names(self) -> list[str]:
        """Return the committed file names, or an empty list if the directory does not exist."""
        entries = self.filesystem.get_file_info(
            FileSelector(self.root, allow_not_found=True)
        )
        return [
            entry.base_name for entry in entries if not entry.base_name.startswith(".")
        ]

    def open(self, name: str) -> pa.NativeFile:
        """Open a file, memory-mapping it on mounted storage so ``read_buffer`` is zero-copy."""
        if isinstance(self.filesystem, LocalFileSystem):
            return pa.memory_map(f"{self.root}/{name}")
        return self.filesystem.open_input_file(f"{self.root}/{name}")
