"""Skew-aware per-user transformations that need a single shuffle for all but hot users.

Once rows are partitioned by user, per-user aggregations and windows need no further shuffle.
However, that would send all rows of a hot user to a single task. Hot users are therefore detected
first and processed through a separate path that stays distributed. Each row goes through exactly
one of the two paths, and both produce the same result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from reeltally.operators.layout import repartition_by_keys, shuffle_partitions
from reeltally.operators.ranking import SortOrder, add_group_row_number
from reeltally.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# A hot user has at least HOT_USER_MIN_ROWS rows and fills at least 1 / MAX_HOT_USERS_PER_PARTITION of an
# average shuffle partition. Both are estimated by sampling SKEW_SAMPLE_FRACTION of the rows.
HOT_USER_MIN_ROWS = 20_000
MAX_HOT_USERS_PER_PARTITION = 8
SKEW_SAMPLE_FRACTION = 0.001


def _estimate_user_skew(df: DataFrame) -> tuple[int, list[str]]:
    """Return the estimated number of rows with a non-null ``user_id``, and the ids of the hot users."""
    max_hot_users = MAX_HOT_USERS_PER_PARTITION * shuffle_partitions(df)
    sample_counts = (
        df.select("user_id")
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
        .dropna()
        .rollup("user_id")
        .count()
    )
    top_counts = dict(
        sample_counts.filter(col("count") >= HOT_USER_MIN_ROWS * SKEW_SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .take(max_hot_users + 1)
    )
    sample_size = top_counts.pop(None, 0)
    return round(sample_size / SKEW_SAMPLE_FRACTION), [
        user_id
        for user_id, count in top_counts.items()
        if count * max_hot_users >= sample_size
    ]


def find_hot_users(df: DataFrame) -> list[str]:
    """Return the hot user ids. By definition, there are at most ``MAX_HOT_USERS_PER_PARTITION`` per shuffle partition."""
    return _estimate_user_skew(df)[1]


def transform_per_user(
    df: DataFrame,
    transform: Transform,
    *,
    for_busy: Transform | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` to the rows with a non-null ``user_id``. It must process each user independently.

    A transform that only aggregates is already safe for hot users. One that uses a per-user window needs a
    skew-safe equivalent in ``for_busy``. If ``df`` is expensive to compute, pass its source as ``probe`` for sampling.
    """
    row_count, hot_users = _estimate_user_skew(df if probe is None else probe)
    if not hot_users:
        return transform(
            repartition_by_keys(df.filter(isnotnull("user_id")), row_count, "user_id")
        )
    is_hot_user = col("user_id").isin(hot_users)
    regular_result = transform(
        repartition_by_keys(df.filter(~is_hot_user), row_count, "user_id")
    )
    return regular_result.unionByName((for_busy or transform)(df.filter(is_hot_user)))


def materialize_user_history(
    ratings: DataFrame, to_pairs: Transform, **aggregates: Column
) -> DataFrame:
    """Materialize the user-movie pairs returned by ``to_pairs``.

    Each row includes the user's pair count as ``history_size``, and the named ``aggregates`` computed per user.
    """
    aggregates["history_size"] = F.count("*")

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id")
        return to_pairs(df).withColumns(
            {
                name: aggregate.over(user_window)
                for name, aggregate in aggregates.items()
            }
        )

    def aggregate_with_join(df: DataFrame) -> DataFrame:
        hot_user_stats = (
            to_pairs(df)
            .groupBy("user_id")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        )
        # Safe to broadcast: there is one row per hot user, and their number is bounded (see find_hot_users).
        return to_pairs(df).join(broadcast(hot_user_stats), "user_id")

    return materialize(
        transform_per_user(
            ratings, aggregate_with_window, for_busy=aggregate_with_join
        ),
        "history",
    )


def add_user_row_number(
    df: DataFrame, order_by: SortOrder, *, probe: DataFrame | None = None
) -> DataFrame:
    """Add a 1-based row number per user as ``place``. ``order_by`` must have no ties."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy(*order_by))
        .cast("bigint")
    )
    return transform_per_user(
        df,
        lambda user_rows: user_rows.withColumn("place", row_number),
        for_busy=lambda user_rows: add_group_row_number(
            user_rows, ["user_id"], order_by
        ),
        probe=probe,
    )
