"""Paths on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession


class Location:
    """A file or folder, with the file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._is_temporary = False

    def __truediv__(self, relative_path: str) -> Location:
        if relative_path.startswith("/") or ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path!r} does not lie below {self.path}")
        return Location(self.spark, f"{self.path}/{relative_path}")

    def resolve(self, path: str) -> Location:
        """Resolve a relative path against this folder. Absolute paths and URIs are used as is."""
        return (
            Location(self.spark, path)
            if re.match(r"/|[\w+.-]+:/", path)
            else self / path
        )

    def relative_to(self, folder: Location) -> str:
        """Return this path relative to the given ancestor folder."""
        prefix = f"{folder.address.rstrip('/')}/"
        if not self.address.startswith(prefix):
            raise ValueError(f"{self.path!r} does not lie below {folder.path}")
        return self.address.removeprefix(prefix)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _open(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def address(self) -> str:
        """The fully qualified path, including the scheme."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        file_system, path = self._open()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._open()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        file_system, path = self._open()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, or 0 if it is missing."""
        file_system, path = self._open()
        return (
            file_system.getContentSummary(path).getLength()
            if file_system.exists(path)
            else 0
        )

    def file_sizes(self, suffix: str) -> dict[str, int]:
        """Map relative path to size in bytes for files with the suffix, up to one subfolder deep."""
        file_system, pattern = (self / f"{{*,*/*}}{suffix}")._open()
        prefix = f"{self.address}/"
        return {
            status.getPath().toString().removeprefix(prefix): status.getLen()
            for status in file_system.globStatus(pattern) or ()
        }

    def make_folder(self, *, temporary: bool = False) -> None:
        """Create the folder. A temporary folder must be new and is deleted on application exit."""
        file_system, path = self._open()
        if temporary and file_system.exists(path):
            raise FileExistsError(self.path)
        file_system.mkdirs(path)
        if temporary:
            file_system.deleteOnExit(path)
            self._is_temporary = True

    def delete_below(self, folder: Location) -> None:
        """Delete a subfolder early. Only allowed on the instance that created the temporary folder."""
        if not self._is_temporary:
            raise PermissionError(f"{self.path} was not made by this run")
        file_system, path = (self / folder.relative_to(self))._open()
        file_system.delete(path, True)

    def rename_to(self, target: Location) -> None:
        """Rename this file or folder. The target must not already exist."""
        file_system, path = self._open()
        if target.exists():
            raise FileExistsError(target.path)
        if not file_system.rename(path, target._open()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        file_system, path = self._open()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small metadata file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file."""
        file_system, path = self._open()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
