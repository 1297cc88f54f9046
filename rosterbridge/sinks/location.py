"""Paths on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the session's Hadoop file systems and credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified(self) -> str:
        """The URI with its scheme and authority, for readers that lack Hadoop's defaults."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small file into memory as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this folder; raise ``FileExistsError`` if it exists."""
        temp_file = self / f"_pending-{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        try:
            temp_file.move_to(self / name)
        except OSError:
            self._files.delete(temp_file._path, False)
            raise

    def move_to(self, target: Location) -> None:
        """Rename to a path that does not exist yet."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def _unused_child(self, prefix: str) -> Location:
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    @contextmanager
    def new_folder(self, prefix: str, keep: bool = True) -> Iterator[Location]:
        """Yield a unique subfolder, deleted on exit if the block fails or ``keep`` is false."""
        child = self._unused_child(prefix)
        should_keep = False
        try:
            yield child
            should_keep = keep
        finally:
            if not should_keep:
                self._files.delete(child._path, True)

    def session_folder(self, prefix: str) -> SessionFolder:
        """Create a unique subfolder that is deleted when the Spark application exits."""
        child = SessionFolder(self.spark, self._unused_child(prefix).uri)
        self._files.mkdirs(child._path)
        self._files.deleteOnExit(child._path)
        return child


class SessionFolder(Location):
    """A temporary folder owned by this application, which can therefore delete it before exit."""

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
