"""Path utilities for any file system Spark can read: local, HDFS or an object store."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Write option that forces the success marker, even if the cluster disables it by default.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = locate(spark, path)
    return fs.isFile(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    fs, marker_path = locate(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(marker_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths matching a file name, directory name or glob pattern."""
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def move(spark: SparkSession, folder: str, target: str) -> bool:
    """Rename a directory. Return False if the file systems differ or the rename fails, e.g. across mount points."""
    (source_fs, source_path), (target_fs, target_path) = locate(spark, folder), locate(
        spark, target
    )
    try:
        return (
            source_fs.getUri() == target_fs.getUri()
            and source_fs.mkdirs(target_path.getParent())
            and source_fs.rename(source_path, target_path)
        )
    except Py4JJavaError:
        return False


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()
