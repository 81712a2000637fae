"""Basic file operations for jobs, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """One file or folder in a listing."""

    name: str
    size: int
    is_folder: bool


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file. Some file systems reject lookups of paths under a file."""
        return self._system.isFile(self._path(path))

    def has_entries(self, path: str) -> bool:
        """Return whether `entries` would list anything."""
        return any(self._listing(path))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder sorted by name, skipping `_` and `.` entries as Spark does. A missing folder has no entries."""
        return sorted(self._listing(path))

    def _listing(self, path: str) -> Iterator[FileEntry]:
        for status in (
            self._system.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield FileEntry(name, status.getLen(), status.isDirectory())

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents."""
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def move(self, source: str, target: str) -> None:
        """Like `rename`, but create the target's parent folder and succeed if another process already did the move."""
        self.make_folder(target.rpartition("/")[0])
        try:
            self.rename(source, target)
        except (OSError, Py4JJavaError):
            if self.exists(source) or not self.exists(target):
                raise

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> OwnedFolder:
        """Return a uniquely named folder under `parent`. It is not created until the first write."""
        return OwnedFolder(self, parent, prefix)


class OwnedFolder:
    """A uniquely named folder owned by this process. Only owned folders can be deleted."""

    def __init__(self, files: HadoopFileSystem, parent: str, prefix: str) -> None:
        self._files = files
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files._system.delete(self._files._path(self.path), True)
