"""Top-N and ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from reeltally.operators.joins import lookup
from reeltally.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number in this many low bits, and the partition id above them.
ROW_BITS = 33


def best_rated_first() -> SortOrder:
    """Return a sort order of descending ``avg_rating``, with ties broken by ascending ``movie_id``."""
    return [desc("avg_rating"), "movie_id"]


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so even a very large group shuffles only
    a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def assign_ordered_ids(
    df: DataFrame, order_by: SortOrder, output_col: str = "code"
) -> DataFrame:
    """Materialize ``df`` with unique, non-consecutive ids that increase with ``order_by``, which must have no ties."""
    return materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        "numbered",
    )


def assign_range_buckets(
    df: DataFrame, order_by: SortOrder, output_col: str = "range"
) -> DataFrame:
    """Materialize ``df`` range-partitioned by ``order_by`` into numbered buckets that each fit in one task."""
    return assign_ordered_ids(df, order_by, output_col).withColumn(
        output_col, shiftright(output_col, ROW_BITS)
    )


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Adding a
    per-partition offset, based on the sizes of the preceding partitions, gives the global row number.
    """
    with_ids = assign_ordered_ids(df, order_by, output_col)
    partition_id = shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    return with_ids.withColumn(
        output_col,
        lit(np.fromiter(offsets, np.int64))[partition_id]
        + col(output_col) % (1 << ROW_BITS),
    )


def add_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number within each group, for groups too large for a window function."""
    numbered = add_global_row_number(df, [*group_cols, *order_by], output_col)
    group_starts = numbered.groupBy(*group_cols).agg(
        F.min(output_col).alias("group_start")
    )
    row_number = col(output_col) - col("group_start") + 1
    return lookup(numbered, group_starts, group_cols).select(
        *df.columns, row_number.alias(output_col)
    )
