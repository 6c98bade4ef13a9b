"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class StorePath:
    """A path on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StorePath:
        return self._on_same_store(f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return self._new_path(self._text)

    def qualified(self) -> str:
        """Return the normalised, fully qualified URI."""
        return self._store.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist.

        Names starting with ``_`` or ``.``, which Spark ignores, are omitted unless ``hidden``
        is true.
        """
        if not self.exists():
            return []
        try:
            statuses = self._store.listStatus(self._path)
        except Py4JJavaError:
            if self.exists():
                raise
            return []
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically, so readers never see a partial write."""
        temp_path = self._on_same_store(
            f"{self._text.removesuffix(self.name)}_{uuid4().hex}"
        )
        stream = self._store.create(temp_path._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StorePath) -> None:
        """Rename this file or directory, raising ``FileExistsError`` if the target exists."""
        if self._store.exists(target._path):
            raise FileExistsError(str(target))
        if not self._store.exists(parent := target._path.getParent()):
            self._store.mkdirs(parent)
        if not self._store.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def session_folder(self, prefix: str) -> StorePath:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder(prefix)
        temp_dir._store.deleteOnExit(temp_dir._path)
        return temp_dir

    @contextmanager
    def working_folder(
        self, prefix: str, keep_on_error: bool = True
    ) -> Iterator[StorePath]:
        """Yield a temporary subdirectory and delete it on exit. By default, keep it on error."""
        temp_dir, failed = self._new_folder(prefix), True
        try:
            yield temp_dir
            failed = False
        finally:
            if not (failed and keep_on_error):
                temp_dir._store.delete(temp_dir._path, True)

    def _on_same_store(self, path: str) -> StorePath:
        """Build a path that reuses this FileSystem handle, avoiding the JVM calls to resolve it."""
        store_path = object.__new__(StorePath)
        store_path._text, store_path._new_path, store_path._store = (
            path,
            self._new_path,
            self._store,
        )
        return store_path

    def _new_folder(self, prefix: str) -> StorePath:
        subdir = self / f"{prefix}-{uuid4().hex}"
        subdir.make_folder()
        return subdir
