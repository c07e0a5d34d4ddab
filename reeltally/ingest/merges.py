"""Upsert deliveries into keyed tables.

Each merge is one atomic upsert of the changed rows, so an interrupted run leaves either the old or the new table.
Merges are idempotent.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from reeltally.operators.dimensions import deduplicate_by_key
from reeltally.operators.ratings import (
    USER_MOVIE_KEY,
    RECENCY_COLUMNS,
    get_latest_ratings,
)
from reeltally.scratch import materialize
from reeltally.sinks.versioned import KeyedTable
from reeltally.sources.tables import SCHEMAS


def catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the catalogue table, keyed by ``movie_id``."""
    return KeyedTable(spark, path, SCHEMAS["movies"], keys=["movie_id"])


def profile_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the user profile table, keyed by ``user_id``."""
    return KeyedTable(spark, path, SCHEMAS["users"], keys=["user_id"])


def current_ratings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest rating per user and movie."""
    return KeyedTable(spark, path, SCHEMAS["ratings"], keys=USER_MOVIE_KEY)


def store_dimension(table: KeyedTable, df: DataFrame) -> None:
    """Overwrite a catalogue or profile table, deduplicating by key. The input may have duplicate or missing keys."""
    table.replace(deduplicate_by_key(df.select(*table.columns), table.keys))


def take_delivered(delivered: Column, stored: Column) -> Column:
    """Return the delivered value, ignoring the stored one."""
    return delivered


def take_filled(delivered: Column, stored: Column) -> Column:
    """Return the delivered value, falling back to the stored one if it is null or empty."""
    return when(delivered.cast("string") != "", delivered).otherwise(stored)


def plan_merge(
    target: DataFrame,
    source: DataFrame,
    resolve: Callable[[Column, Column], Column],
    *,
    whole: bool = False
) -> DataFrame:
    """Return the merged row and ``action`` for each key in ``source``. The key is the first column of ``target``.

    For matched keys, ``resolve(delivered, stored)`` picks each column's value. With ``whole``, rows found only
    in ``target`` are retained, so a single full outer join produces the complete merged table.
    """
    key, *columns = target.columns
    delivered = col("delivered")
    stored = col("stored")
    merged = col("merged")
    updates = deduplicate_by_key(source.select(key, *columns), key).select(
        key, struct(*columns).alias("delivered")
    )
    joined = updates.join(
        target.select(key, struct(*columns).alias("stored")),
        key,
        "full" if whole else "left",
    )
    resolved = struct(
        *(
            resolve(delivered[column], stored[column]).alias(column)
            for column in columns
        )
    )
    action = when(stored.isNull(), "inserted").when(delivered.isNull(), "retained")
    action = action.when(merged.eqNullSafe(stored), "unchanged").otherwise("updated")
    merged_row = (
        when(stored.isNull(), delivered)
        .when(delivered.isNull(), stored)
        .otherwise(resolved)
    )
    return joined.withColumn("merged", merged_row).select(
        key, "merged.*", action.alias("action")
    )


def _merge_dimension(
    table: KeyedTable, source: DataFrame, resolve: Callable[[Column, Column], Column]
) -> DataFrame:
    """Upsert ``source`` and return the merged table with the ``action`` taken on each row."""
    merge_plan = materialize(plan_merge(table.read(), source, resolve), "merge")
    table.upsert(merge_plan.filter(col("action") != "unchanged"))
    return (
        table.read()
        .join(merge_plan.select(*table.keys, "action"), table.keys, "left")
        .fillna({"action": "retained"})
    )


def merge_catalog(table: KeyedTable, movies: DataFrame) -> DataFrame:
    """Upsert movies, overwriting all columns of matched rows.

    Returns the merged catalogue with an ``action``: inserted, updated, unchanged or retained.
    """
    return _merge_dimension(table, movies, take_delivered)


def merge_profiles(table: KeyedTable, users: DataFrame) -> DataFrame:
    """Upsert users. Null or empty values never overwrite stored values.

    Returns the merged users with an ``action``: inserted, updated, unchanged or retained.
    """
    return _merge_dimension(table, users, take_filled)


def merge_current_ratings(table: KeyedTable, ratings: DataFrame) -> None:
    """Upsert ratings, keeping the latest per user and movie even if batches arrive out of order."""
    recency = struct(*RECENCY_COLUMNS)
    stored_recency = col("stored")
    with table.compare(get_latest_ratings(ratings)) as (latest, stored):
        joined = latest.join(
            stored.select(*USER_MOVIE_KEY, recency.alias("stored")),
            list(USER_MOVIE_KEY),
            "left",
        )
        table.upsert(
            joined.filter(stored_recency.isNull() | (recency > stored_recency))
        )
