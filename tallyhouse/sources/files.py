"""Path utilities for any file system Spark is configured for: local, HDFS or an object store."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import accumulate
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Location:
    """A file or folder. ``location / "name"`` returns a child and ``str(location)`` the path."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "Location":
        return self._on_same_file_system(f"{self}/{name}")

    def _on_same_file_system(self, path: str) -> "Location":
        location = Location(self.spark, path)
        location._file_system = self._file_system
        return location

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def parent(self) -> "Location":
        return self._on_same_file_system(dirname(self._path))

    def unique_child(self, prefix: str) -> "Location":
        """Return a child path with a UUID suffix, so that runs don't collide."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Location"]:
        """Yield a unique child path and delete it recursively when the context exits."""
        child = self.unique_child(prefix)
        try:
            yield child
        finally:
            self._file_system.delete(child._hadoop_path, True)

    def child_until_exit(self, prefix: str) -> "Location":
        """Create a unique subfolder that is deleted recursively on JVM shutdown."""
        child = self.unique_child(prefix)
        self._file_system.mkdirs(child._hadoop_path)
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    def filled_child(self, prefix: str, write_fn: Callable) -> tuple["Location", int]:
        """Call ``write_fn`` on a unique child path and return the path and the row count.

        The path is deleted if the write fails or produces no rows.
        """
        child, row_count = self.unique_child(prefix), 0
        try:
            row_count = write_fn(child)
        finally:
            if not row_count:
                self._file_system.delete(child._hadoop_path, True)
        return child, row_count

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, excluding those hidden from Spark."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``. Raises if the target exists or the rename fails."""
        if target.exists():
            raise FileExistsError(f"cannot move {self}: {target} exists")
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small metadata file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small metadata file. Fails if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def is_within_size_limit(
    spark: SparkSession, paths: Iterable[str], max_bytes: int
) -> bool:
    """Return whether ``paths`` total at most ``max_bytes``, stopping early once it is exceeded."""
    sizes = (Location(spark, path).size() for path in paths)
    return all(total <= max_bytes for total in accumulate(sizes))


def plain_path(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format of ``Location.qualified``."""
    return re.sub(r"^(\w+):///", r"\1:/", unquote(uri))
