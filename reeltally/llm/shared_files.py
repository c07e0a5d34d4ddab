"""Write and memory-map binary files in a directory shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from reeltally.filesystem import locate


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, which tasks can resolve without Spark's default file system."""
    fs, path = locate(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI. Raises ``FileExistsError`` if it is not empty."""
    fs, path = locate(spark, folder)
    fs.mkdirs(path)
    if fs.listStatusIterator(path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    return folder_uri(spark, folder)


@contextmanager
def publish(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so that task failures and retries are safe."""
    fs, path = FileSystem.from_uri(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, path)


def open_mapped(uri: str) -> pa.NativeFile:
    """Memory-map a file on a locally mounted file system, or otherwise open it for regular reads."""
    fs, path = FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )
