"""Denormalised ratings table with movie and user attributes."""

from pyspark.sql import DataFrame

from reeltally.operators.dimensions import user_demographics, catalog
from reeltally.operators.joins import lookup
from reeltally.operators.ratings import filter_valid_ratings
from reeltally.sinks.files import write_table
from reeltally.sources.parsing import RATING_COLUMNS


def enrich_ratings(
    ratings: DataFrame, *, movies: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one row per finite rating, with title, genres, gender and age band where available."""
    # Join the wide title and genres columns last to avoid shuffling them with the ratings.
    with_user = lookup(
        filter_valid_ratings(ratings), user_demographics(users), "user_id", "left"
    )
    with_movie = lookup(with_user, catalog(movies), "movie_id", "left")
    return with_movie.select(*RATING_COLUMNS, "title", "genres", "gender", "age_band")


def publish_enriched_ratings(
    ratings: DataFrame, *, movies: DataFrame, users: DataFrame, output: str
) -> DataFrame:
    """Write the enriched ratings as Parquet, overwriting any previous output, and return the written table."""
    return write_table(
        enrich_ratings(ratings, movies=movies, users=users), output, replace=True
    )
