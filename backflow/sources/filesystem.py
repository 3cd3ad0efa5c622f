"""File operations for table storage on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop FileSystem API to manage marker and metadata files alongside the data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. The catalog would resolve a relative path incorrectly."""
        return self._fs.makeQualified(self._path(path)).toString().rstrip("/")

    def uri(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def absolute(self, path: str) -> str:
        """Return the absolute path without a scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def names(self, directory: str, pattern: str = ".*") -> list[str]:
        """Return the sorted entry names matching a regex, or ``[]`` if ``directory`` is missing."""
        if not self.exists(directory):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if re.fullmatch(pattern, name))

    def matching(self, glob: str) -> list[str]:
        """Return the paths matching a glob pattern, which may use ``*`` and ``{a,b}``."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(glob)) or ()
        ]

    def find(self, directory: str, pattern: str) -> list[str]:
        """Recursively find entries whose names match a regex and return their relative paths.

        Matching directories are not searched further.
        """
        matches = []
        for status in (
            self._fs.listStatus(self._path(directory)) if self.exists(directory) else ()
        ):
            name = status.getPath().getName()
            if re.fullmatch(pattern, name):
                matches.append(name)
            elif status.isDirectory():
                matches += [
                    f"{name}/{subpath}"
                    for subpath in self.find(f"{directory}/{name}", pattern)
                ]
        return sorted(matches)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._fs.create(self._path(path)).close()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Move a file or directory. The destination must not exist."""
        target = self._path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path(source), target):
            raise OSError(f"Could not move {source} to {destination}.")

    def copy(self, source: str, destination: str) -> None:
        """Copy a small directory. The destination must not exist."""
        fs = self._fs
        self._tools.copy(
            fs, self._path(source), fs, self._path(destination), False, fs.getConf()
        )

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary directory, deleting it on success and keeping it on failure."""
        temp_dir = f"{prefix}{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        yield temp_dir
        self._fs.delete(self._path(temp_dir), True)
