"""Incremental update jobs, one per stored table. Each ingests text files into the table at path ``table``.

A table that doesn't exist yet starts empty. Every job is idempotent and can be rerun with the same
files, including after an interrupted run.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.ingest import merges
from reeltally.ingest.history import RatingHistory
from reeltally.ingest.movie_stats import StoredMovieStats
from reeltally.ingest.store import RatingStore
from reeltally.sources.parsing import read_movies, read_users
from reeltally.sources.text_files import Paths


def update_catalog(spark: SparkSession, *, movies: Paths, table: str) -> DataFrame:
    """Upsert catalogue files into the catalogue table, and return each movie with its merge action."""
    return merges.merge_catalog(
        merges.catalog_table(spark, table), read_movies(spark, movies)
    )


def update_users(spark: SparkSession, *, users: Paths, table: str) -> DataFrame:
    """Upsert user files into the profile table, and return each profile with its merge action."""
    return merges.merge_profiles(
        merges.profile_table(spark, table), read_users(spark, users)
    )


def update_history(spark: SparkSession, *, ratings: Paths, table: str) -> DataFrame:
    """Append new rating files to the history table, and return a monthly summary."""
    history = RatingHistory(spark, table)
    history.add_files(ratings)
    return history.monthly_summary()


def update_movie_stats(spark: SparkSession, *, ratings: Paths, table: str) -> DataFrame:
    """Update the stored per-movie statistics from new rating files, and return before/after values."""
    stats = StoredMovieStats(spark, table)
    last_version = stats.table.next_version() - 1
    stats.add_files(ratings)
    return stats.movement(since=last_version)


def apply_delivery(
    spark: SparkSession, *, ratings: Paths, movies: Paths, users: Paths, table: str
) -> DataFrame:
    """Ingest rating, movie and user files atomically, and return the restated genre, gender and age metrics."""
    return (
        RatingStore(spark, table)
        .apply(ratings=ratings, movies=movies, users=users)
        .read("figures")
    )
