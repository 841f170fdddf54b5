"""Small-file access to any storage that Spark can read: HDFS, object stores or mounted disks."""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. ``location / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        child = Location.__new__(Location)
        child._new_path, child._files = self._new_path, self._files
        child._text = f"{self._text.rstrip('/')}/{name}"
        child._path = self._new_path(child._text)
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def folders(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of subdirectories that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._glob(pattern)
            if entry.isDirectory()
        ]

    def filled_files(self, pattern: str) -> list[str]:
        """Return the sorted names of non-empty files that match a glob pattern."""
        non_empty = (
            entry for entry in self._glob(pattern) if entry.isFile() and entry.getLen()
        )
        return [entry.getPath().getName() for entry in non_empty]

    def _glob(self, pattern: str) -> list:
        return self._files.globStatus((self / pattern)._path) or []

    def pattern_with(self, other: "Location") -> str | None:
        """Return a glob matching exactly these two paths, or None if their file systems differ."""
        paths = [location._path.toUri().getPath() for location in (self, other)]
        root = self._text.removesuffix(paths[0])
        if root != other._text.removesuffix(paths[1]):
            return None
        escaped_paths = (
            re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path[1:]) for path in paths
        )
        return f"{root}/{{{','.join(escaped_paths)}}}"

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was created by another writer")


class TemporaryFolder(Location):
    """A uniquely named directory under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory now instead of on exit."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
