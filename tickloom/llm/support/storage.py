"""Helpers for reading and writing binary files on shared storage from Spark tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import StorePath

_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, raising ``FileExistsError`` if it exists and is not empty."""
    path = StorePath(spark, folder)
    if path.names(hidden=True):
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return str(path)


def repartition_file_list(files: DataFrame) -> DataFrame:
    """Repartition a materialised file list by row count: rows are tiny but costly to process."""
    return files.repartition(max(files.count(), 1))


def open_file(location: str) -> pa.NativeFile:
    """Open an absolute path or URI for random-access reads."""
    filesystem, path = FileSystem.from_uri(location)
    return filesystem.open_input_file(path)


@contextmanager
def created_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it so a failed task leaves no partial output."""
    filesystem, path = FileSystem.from_uri(location)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
