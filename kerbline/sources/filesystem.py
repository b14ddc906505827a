"""Lightweight metadata operations on any file system Spark is configured for (local, HDFS, object stores)."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``. Handles paths and small metadata files, never row data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Like :meth:`qualified`, with special characters escaped."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def folder_depth(self, pattern: str) -> int:
        """Return the depth of the deepest directory guaranteed to contain every match of a path or glob pattern."""
        base_path = self._path(re.sub(r"[^/]*[*?\[{].*", "", self.qualified(pattern)))
        return base_path.depth() - self._fs.isFile(base_path)

    def count(self, pattern: str) -> int:
        """Count the files and directories that match a glob pattern."""
        return len(self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        return sorted(match.getPath().toString() for match in self._matches(pattern))

    def total_bytes(self, pattern: str) -> int:
        """Return the total size of all paths that match a glob pattern, including directory contents."""
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength()
            for match in self._matches(pattern)
        )

    def make_parent(self, path: str) -> None:
        """Create the parent directory of ``path`` if it does not exist."""
        self._fs.mkdirs(self._path(self.qualified(path)).getParent())

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(path))
        self._fs.deleteOnExit(self._path(path))
        return path

    @contextmanager
    def working_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Like :meth:`make_temporary_folder`, but the directory is deleted when the context exits."""
        path = self.make_temporary_folder(parent, prefix)
        try:
            yield path
        finally:
            self._fs.cancelDeleteOnExit(self._path(path))
            self._fs.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
