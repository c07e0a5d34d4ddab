"""Impute missing genres and age bands from rating history, so that reports can include more ratings.

Both models are count-based and subtract a movie's or user's own label before predicting it.
A single pass therefore produces leave-one-out predictions without label leakage, and the labelled
rows can be used to measure accuracy.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from reeltally.functions.demographics import age_band_labels
from reeltally.functions.scores import MIN_RATINGS
from reeltally.operators.dimensions import user_demographics, explode_genres, genre_sets
from reeltally.operators.joins import join_dimension, lookup
from reeltally.operators.ranking import add_global_row_number
from reeltally.operators.ratings import USER_MOVIE_KEY, rated_pairs
from reeltally.operators.users import transform_per_user, materialize_user_history
from reeltally.scratch import materialize

# Pseudocount of movies without a genre, used to smooth each rater's genre shares.
GENRE_SMOOTHING = 3

# Pseudocount of raters, used to shrink a movie's age band distribution toward the global distribution.
AGE_SMOOTHING = 20


def suggest_movie_genres(
    ratings: DataFrame,
    *,
    movies: DataFrame,
    min_raters: int = MIN_RATINGS,
    min_share: float = 0.05
) -> DataFrame:
    """Suggest a genre for each movie with at least ``min_raters`` raters, based on the other movies they rated.

    A rater votes for genres that make up at least ``min_share`` of their other movies, which bounds the fan-out
    regardless of the number of genres. Votes are normalized by history size. Ties, such as when no rater has
    rated another movie with a genre, go to the genre that is most common among other movies.
    """
    movie_genres = materialize(genre_sets(movies).filter(size("genres") > 0), "genres")
    history = materialize_user_history(ratings, rated_pairs)
    count_col = col("count")
    min_count = (col("history_size") - 1) * min_share
    # Weights are integer millionths, so vote totals and ties are deterministic regardless of row order.
    vote_weight = ceil(1e6 / (col("history_size") + GENRE_SMOOTHING))

    def compute_votes(
        user_history: DataFrame,
        join: Callable = lambda left, right, key: left.join(right, key),
    ) -> DataFrame:
        genre_counts = (
            explode_genres(user_history)
            .groupBy("user_id", "history_size", "genre")
            .count()
        )
        user_votes = genre_counts.filter(count_col >= min_count).select(
            "user_id",
            "genre",
            (count_col * vote_weight).alias("if_unlisted"),
            when(count_col - 1 >= min_count, (count_col - 1) * vote_weight).alias(
                "if_listed"
            ),
        )
        return join(user_history.select(*USER_MOVIE_KEY), user_votes, "user_id")

    with_genres = join_dimension(history, movie_genres, "movie_id", "left")
    rater_counts = history.groupBy("movie_id").count().filter(count_col >= min_raters)
    eligible_movies = materialize(
        rater_counts.join(movie_genres, "movie_id", "left").drop("count"),
        "rated_movies",
    )
    genre_ranks = add_global_row_number(
        explode_genres(movie_genres).groupBy("genre").count(),
        [desc("count"), desc("genre")],
    )
    # For a movie with n genres, the top n + 1 include one it lacks, which outranks all later genres with no votes.
    fallbacks = eligible_movies.withColumn(
        "place", explode(sequence(lit(1), zeroifnull(size("genres")) + 1))
    )
    candidates = transform_per_user(
        with_genres,
        compute_votes,
        for_busy=partial(compute_votes, join=lookup),
        probe=history,
    ).unionByName(
        lookup(
            fallbacks.withColumn("place", col("place").cast("bigint")),
            genre_ranks,
            "place",
        ),
        allowMissingColumns=True,
    )
    vote_sums = [
        zeroifnull(F.sum(name)).alias(name) for name in ("if_listed", "if_unlisted")
    ]
    candidates = join_dimension(
        join_dimension(
            candidates.groupBy("movie_id", "genre").agg(*vote_sums),
            genre_ranks,
            "genre",
        ),
        eligible_movies,
        "movie_id",
    )

    has_genre = array_contains("genres", col("genre")).eqNullSafe(True)
    votes = when(has_genre, col("if_listed")).otherwise(col("if_unlisted"))
    other_movie_count = count_col - has_genre.cast("int")
    top_genre = F.max(struct(votes, other_movie_count, "genre"))["genre"].alias(
        "suggested_genre"
    )
    suggestions = eligible_movies.join(
        candidates.filter(other_movie_count > 0).groupBy("movie_id").agg(top_genre),
        "movie_id",
        "left",
    )
    return suggestions.select(
        "movie_id", isnotnull("genres").alias("has_genres"), "suggested_genre"
    )


def estimate_age_band(
    ratings: DataFrame, *, users: DataFrame, min_movies: int = MIN_RATINGS
) -> DataFrame:
    """Predict the age band of each user with at least ``min_movies`` movies, based on those movies' other raters.

    Uses naive Bayes with uniform priors, so that predictions are not biased toward larger bands.
    """
    bands = age_band_labels()
    stated_bands = user_demographics(users).select(
        "user_id", col("age_band").alias("stated_band")
    )
    history = materialize_user_history(
        ratings, lambda df: lookup(rated_pairs(df), stated_bands, "user_id", "left")
    )
    in_band = [col("stated_band").eqNullSafe(band).cast("int") for band in bands]
    band_counts = array(*(F.sum(indicator) for indicator in in_band))
    movie_band_counts = history.groupBy("movie_id").agg(band_counts.alias("movie_mix"))
    features = lookup(
        history.filter(col("history_size") >= min_movies), movie_band_counts, "movie_id"
    )
    features = features.withColumn("overall_mix", history.agg(band_counts).scalar())

    leave_one_out_counts = [
        col("overall_mix")[i] - indicator * col("history_size") + 1
        for i, indicator in enumerate(in_band)
    ]
    total_count = sum(leave_one_out_counts)
    log_likelihoods = [
        struct(
            F.sum(
                log(
                    (col("movie_mix")[i] - in_band[i])
                    * total_count
                    / leave_one_out_counts[i]
                    + AGE_SMOOTHING
                )
            ),
            lit(band).alias("band"),
        )
        for i, band in enumerate(bands)
    ]
    return features.groupBy("user_id", "stated_band").agg(
        greatest(*log_likelihoods)["band"].alias("estimated_band")
    )
