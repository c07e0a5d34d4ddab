"""Common filtering, deduplication and pre-aggregation steps for the ratings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from reeltally.functions.scores import (
    MIN_LIKED_RATING,
    sum_totals,
    is_finite,
    mean_from_totals,
    round_score,
    totals,
)
from reeltally.operators.dimensions import explode_genres, deduplicate_by_key

USER_MOVIE_KEY = ("user_id", "movie_id")

# A user's latest rating of a movie is the one that sorts last by these columns.
RECENCY_COLUMNS = ("rated_at", "batch_no", "rating")


def is_valid_rating(*required_cols: str) -> Column:
    """Check that the rating is finite and all ``required_cols`` are non-null. The result is never null."""
    condition = is_finite(col("rating"))
    for column in ("rating", *required_cols):
        condition &= isnotnull(column)
    return condition


def filter_valid_ratings(ratings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep finite ratings whose ``required_cols`` are all non-null. Duplicates are not removed."""
    return ratings.filter(is_valid_rating(*required_cols))


def movie_totals(ratings: DataFrame, *, rounded: bool = False) -> DataFrame:
    """Aggregate rating totals by ``movie_id``. With ``rounded``, each rating is first rounded to two decimals."""
    score = round_score(col("rating")) if rounded else None
    return (
        filter_valid_ratings(ratings, "movie_id")
        .groupBy("movie_id")
        .agg(*totals(score))
    )


def genre_totals(per_movie: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up per-movie totals by ``genre``, which avoids joining and exploding individual ratings."""
    return (
        explode_genres(per_movie.join(catalog, "movie_id"))
        .groupBy("genre")
        .agg(*sum_totals())
    )


def user_movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate rating totals by ``user_id`` and ``movie_id``."""
    return (
        filter_valid_ratings(ratings, *USER_MOVIE_KEY)
        .groupBy(*USER_MOVIE_KEY)
        .agg(*totals())
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``movie_id``) pairs with a valid rating."""
    return (
        filter_valid_ratings(ratings, *USER_MOVIE_KEY)
        .select(*USER_MOVIE_KEY)
        .distinct()
    )


def liked_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``movie_id``) pairs with any rating of at least ``MIN_LIKED_RATING``."""
    return rated_pairs(ratings.filter(col("rating") >= MIN_LIKED_RATING))


def mean_votes(ratings: DataFrame) -> DataFrame:
    """Return the mean rating of each user-movie pair as ``vote``."""
    return user_movie_totals(ratings).select(
        *USER_MOVIE_KEY, mean_from_totals().alias("vote")
    )


def viewing_history(ratings: DataFrame) -> DataFrame:
    """Return one row per rated user-movie pair, flagged ``liked`` if any rating is at least ``MIN_LIKED_RATING``."""
    return (
        filter_valid_ratings(ratings, *USER_MOVIE_KEY)
        .groupBy(*USER_MOVIE_KEY)
        .agg(F.max(col("rating") >= MIN_LIKED_RATING).alias("liked"))
    )


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating of each user-movie pair. Null timestamps are treated as oldest."""
    return deduplicate_by_key(
        filter_valid_ratings(ratings).select(
            *USER_MOVIE_KEY, "rating", "rated_at", "batch_no"
        ),
        USER_MOVIE_KEY,
        RECENCY_COLUMNS,
    )


def get_latest_batch_numbers(ratings: DataFrame, num_batches: int) -> list[int]:
    """Return the ``num_batches`` highest distinct values of ``batch_no``, in ascending order."""
    batch_numbers = ratings.select("batch_no").distinct().orderBy(desc("batch_no"))
    return sorted(row.batch_no for row in batch_numbers.take(num_batches))


def get_max_batch_number(ratings: DataFrame) -> int | None:
    """Return the highest ``batch_no``, or None for an empty table."""
    return ratings.agg(F.max("batch_no")).first()[0]
