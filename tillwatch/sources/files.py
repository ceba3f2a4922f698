"""File and directory operations on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.[a-z.0-9]+")


def sort_by_write_order(names: Iterable[str]) -> list[str]:
    """Sort the part files of a single write by task number, then file counter. Non-Spark file names sort first."""

    def sort_key(name: str) -> tuple:
        match = _PART_FILE_PATTERN.fullmatch(name)
        return tuple(map(int, match.groups())) if match else (), name

    return sorted(names, key=sort_key)


class Location:
    """A local or remote path backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.uri}/{name}")

    def _at(self, uri: str) -> Location:
        location = copy.copy(self)
        location.uri, location._path = uri, self._new_path(uri)
        return location

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rsplit("/", 1)[-1]

    def modified_at(self) -> int:
        """Return the file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def date(self, epoch_millis: int) -> None:
        """Set the file's modification time."""
        self._system.setTimes(self._path, epoch_millis, -1)
        if self.modified_at() != epoch_millis:
            raise OSError(
                f"The file system of {self.uri} cannot date a file to the millisecond."
            )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, excluding those Spark treats as hidden. Empty if the directory is missing."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(
            name
            for name in (entry.getPath().getName() for entry in entries)
            if name[0] not in "._"
        )

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def write(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read the contents of a small file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories the caller wrote during this run."""
        self._system.delete(self._path, True)

    def create_once(self, write_files: Callable[[Location], None]) -> bool:
        """Create this directory atomically by calling ``write_files`` on a hidden temp directory and renaming it.

        Readers never see partial output. If the directory exists from an earlier attempt, nothing is written.
        Return whether this call created it.
        """
        if self.exists():
            return False
        temp_dir = self._at(
            f"{self.uri.removesuffix(self.name)}.draft-{uuid.uuid4().hex}"
        )
        try:
            write_files(temp_dir)
            temp_dir.move_to(self)
        except BaseException:
            temp_dir.remove()
            raise
        return True
