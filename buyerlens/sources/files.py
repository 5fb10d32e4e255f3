"""File metadata operations for any file system that Spark supports. Does not read or write table data."""

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

# Spark writes this file to an output folder after all of its data files are committed.
SUCCESS_MARKER = "_SUCCESS"


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that accepts string paths."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, such as ``file:/home/me/data`` for ``data``."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_finished(self, folder: str) -> bool:
        """Return whether the folder contains the success marker of a completed Spark write."""
        return self.exists(f"{folder}/{SUCCESS_MARKER}")

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def data_files(self, pattern: str) -> Iterator[tuple[str, int]]:
        """Recursively list the path and byte size of each file under a path or glob, skipping Spark's hidden files."""
        return (
            (status.getPath().toString(), status.getLen())
            for status in self._data_entries(pattern)
        )

    def fingerprint(self, patterns: Iterable[str]) -> str:
        """Compute an order-independent hash of the path, size and modification time of all ``data_files``."""
        digest = 0
        for pattern in patterns:
            for status in self._data_entries(pattern):
                metadata = (
                    pattern,
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
                digest += int(hashlib.sha256(repr(metadata).encode()).hexdigest(), 16)
        return f"{digest:x}"

    def _data_entries(self, pattern: str) -> Iterator:
        fs, hadoop_path = self._locate(pattern)
        listings = [fs.globStatus(hadoop_path) or []]
        while listings:
            for status in listings.pop():
                path = status.getPath()
                if path.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    listings.append(fs.listStatus(path))
                else:
                    yield status

    def size(self, folder: str) -> int:
        fs, hadoop_path = self._locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def remove_own_folder(self, folder: str) -> None:
        """Recursively delete a folder that the caller created during this run."""
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, folder: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            raise FileExistsError(folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def write_note(self, path: str, text: str) -> None:
        """Write a small text file, such as a load status."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_note(self, path: str) -> str | None:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
