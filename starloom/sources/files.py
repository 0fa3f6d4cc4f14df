"""Path utilities and a JSON commit log for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed the same version."""


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self._hadoop_path.getName()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [status.getPath().getName() for status in statuses]

    def new_child(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory."""
        child = OwnedFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)
        child._file_system.mkdirs(child._hadoop_path)
        return child

    def temporary_child(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subdirectory and mark it for deletion on application exit."""
        child = self.new_child(prefix)
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    def read_text(self) -> str:
        """Return the file contents as a string."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, which must not already exist."""
        temp_path = self._hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)


class OwnedFolder(Location):
    """A directory created by the current run, and therefore safe for it to delete."""

    def remove(self) -> None:
        """Delete the directory recursively and cancel any pending delete-on-exit."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


class CommitLog:
    """A log of versioned JSON records in ``_commits``. The latest record lists the current data directories.

    Data is always written to a new directory and published atomically by a single commit, so readers still
    see the previous version if a job fails partway. Only one writer at a time is supported.
    """

    def __init__(self, root: Location) -> None:
        self._folder = root / "_commits"

    def latest(self) -> Record:
        """Return the latest commit record, or ``{"version": 0}`` if there are no commits.

        Versions are contiguous, so the latest is found by binary search without listing the directory.
        """
        upper_bound = 1
        while self._file(upper_bound).exists():
            upper_bound *= 2
        version = (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda v: not self._file(v).exists(),
            )
            - 1
        )
        return (
            json.loads(self._file(version).read_text()) if version else {"version": 0}
        )

    def commit(self, previous: Record, **changes: Any) -> Record:
        """Commit ``changes`` on top of ``previous`` as the next version and return the new record."""
        record = {**previous, **changes, "version": previous["version"] + 1}
        try:
            self._file(record["version"]).create_text(json.dumps(record, indent=1))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"another writer has committed {error}"
            ) from error
        return record

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:012d}.json"
