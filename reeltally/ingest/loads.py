"""Convert text files to Parquet tables so downstream jobs don't have to parse them again.

Each job returns the written table. ``rules`` are the parsing options of
:mod:`reeltally.sources.parsing`.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sinks.files import write_table
from reeltally.sources.parsing import read_movies, read_ratings, read_users
from reeltally.sources.text_files import Paths


def load_ratings(
    spark: SparkSession, *, ratings: Paths, output: str, replace: bool = False, **rules
) -> DataFrame:
    """Load rating shards into one typed table, dropping blank, header and malformed lines."""
    return write_table(read_ratings(spark, ratings, **rules), output, replace=replace)


def load_movies(
    spark: SparkSession, *, movies: Paths, output: str, replace: bool = False, **rules
) -> DataFrame:
    """Load catalogue files into a typed table with a genre list."""
    return write_table(read_movies(spark, movies, **rules), output, replace=replace)


def load_users(
    spark: SparkSession, *, users: Paths, output: str, replace: bool = False, **rules
) -> DataFrame:
    """Load user files into a typed table, keeping users whose age can't be parsed."""
    return write_table(read_users(spark, users, **rules), output, replace=replace)
