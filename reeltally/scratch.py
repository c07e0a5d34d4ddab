"""Intermediate tables in the cluster's shared checkpoint directory.

Jobs truncate their lineage by writing Parquet there. Unlike cached blocks, these tables survive
executor loss and give Spark accurate size statistics for broadcast decisions. Each unit of work
gets a new, randomly named directory. Only those directories are ever deleted: when their :func:`scope`
exits, or otherwise when the application ends. A table's shuffle files are cleaned up once it is written.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reeltally import filesystem
from reeltally.session import lent_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Local sessions fall back to a temporary directory deleted on exit."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reeltally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty work directory that is deleted with the current scope, or on exit if there is no scope."""
    scope_dir = _scope_folder.get()
    work_dir = f"{scope_dir or get_shared_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.locate(spark, work_dir)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return work_dir


def _delete_folder(spark: SparkSession, work_dir: str) -> None:
    fs, hadoop_path = filesystem.locate(spark, work_dir)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new work directory and delete it when the ``with`` block exits."""
    work_dir = create_work_folder(spark, purpose)
    try:
        yield work_dir
    finally:
        _delete_folder(spark, work_dir)


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the ``with`` block when it exits."""
    with temporary_folder(spark, "scope") as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as soon as each action in the ``with`` block completes."""
    return lent_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def _write_and_read(
    rows: DataFrame, path: str, split_by: str | None = None
) -> DataFrame:
    with eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path, partitionBy=split_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(path)
    )


def materialize(
    rows: DataFrame, purpose: str = "table", *, split_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to an intermediate Parquet table and return a DataFrame that reads it back.

    ``split_by`` names a boolean partition column. Each value gets its own directory, such as ``flag=true``.
    """
    path = f"{create_work_folder(rows.sparkSession, purpose)}/rows"
    if split_by is None:
        return _write_and_read(rows, path)
    # Allow more concurrent writers than partition values, or each task would sort by the partition column.
    with lent_settings(rows.sparkSession, {OPEN_FILES_SETTING: "4"}):
        return _write_and_read(rows, path, split_by)


def move_partition(rows: DataFrame, partition: str, target: str) -> bool:
    """Move a partition directory of the table backing ``rows`` to ``target``, and return whether it succeeded.

    Only partitions of intermediate tables in the current :func:`scope` can be moved.
    """
    scope_dir = _scope_folder.get()
    input_dirs = {dirname(unquote(file)) for file in rows.inputFiles()}
    matches = [
        path
        for path in input_dirs
        if scope_dir and basename(scope_dir) in path and basename(path) == partition
    ]
    return len(matches) == 1 and filesystem.move(rows.sparkSession, matches[0], target)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost blocks are recomputed from their lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationState:
    """Checkpointed state of an iterative job. Disk usage doesn't grow with the number of iterations."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = create_work_folder(spark, purpose)
        self._generation = 0

    def save(self, rows: DataFrame) -> DataFrame:
        """Checkpoint and return the next state. Only the two most recent checkpoints are retained."""
        self._generation += 1
        checkpoint = _write_and_read(rows, f"{self._folder}/{self._generation}")
        if self._generation > 2:
            _delete_folder(self._spark, f"{self._folder}/{self._generation - 2}")
        return checkpoint
