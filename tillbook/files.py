"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory at a path or URI, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def names(self) -> list[str]:
        """List entry names non-recursively; return an empty list if the directory is missing."""
        statuses = self._files.globStatus(self._entry("*")) or []
        return [status.getPath().getName() for status in statuses]

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        with closing(self._files.create(self._entry(temp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; raise ``FileExistsError`` if the target exists or the rename fails."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _entry(self, name: str):
        return self._hadoop_path(self.path, name)
