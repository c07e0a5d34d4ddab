"""Repartitioning helpers that distribute data ahead of expensive per-row work."""

from math import ceil

from pyspark.sql import DataFrame

# Target row count for a task that sorts or groups narrow rows.
ROWS_PER_TASK = 500_000

# A task sorts all its chunks before processing them, so cap the number of chunks per task.
CHUNKS_PER_TASK = 4


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer splits than there are cores. Larger inputs are returned unchanged."""
    return (
        scan.repartition(_default_parallelism(scan))
        if scan.rdd.getNumPartitions() < _default_parallelism(scan)
        else scan
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_chunk_count(rows: DataFrame, total_size: int, max_chunk_size: int) -> int:
    """Return the chunk count needed to stay within ``max_chunk_size``, rounded up to a multiple of the core count."""
    return max(
        ceil(total_size / max_chunk_size / _default_parallelism(rows)), 1
    ) * _default_parallelism(rows)


def fits_one_task(row_count: int) -> bool:
    """Return whether a single task can sort or group ``row_count`` narrow rows."""
    return row_count <= ROWS_PER_TASK


def repartition_by_keys(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using the estimated ``row_count`` to bound the partition size.

    Spark never exceeds the configured shuffle partition count, and coalesces partitions by compressed size, which
    for ratings means millions of rows each. The count is left to Spark only if the table fits in one task.
    """
    if fits_one_task(row_count):
        return rows.repartition(*keys)
    return rows.repartition(get_chunk_count(rows, row_count, ROWS_PER_TASK), *keys)


def get_partition_count(rows: DataFrame, num_chunks: int) -> int:
    """Return the partition count: one per chunk, or one per few chunks beyond the shuffle partition setting."""
    return min(
        num_chunks,
        max(
            shuffle_partitions(rows), get_chunk_count(rows, num_chunks, CHUNKS_PER_TASK)
        ),
    )


def repartition_by_chunk(rows: DataFrame, chunk_col: str, num_chunks: int) -> DataFrame:
    """Repartition by a zero-based chunk id column. Unlike hash partitioning, this leaves no partition empty."""
    return rows.repartitionById(get_partition_count(rows, num_chunks), chunk_col)
