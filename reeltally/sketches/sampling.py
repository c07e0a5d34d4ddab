"""Approximate genre report using stratified sampling with a fixed sample size per genre.

Each rating is assigned a random ``draw``, and each genre keeps the ratings with the lowest values (bottom-k
sampling). Cutoffs derived from the genres' rating counts filter out nearly all rows during the scan.
"""

from math import sqrt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    xxhash64,
    zeroifnull,
)

from reeltally.functions.scores import exact_mean, sample_variance
from reeltally.operators.dimensions import catalog, explode_genres
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import top_per_group
from reeltally.operators.ratings import filter_valid_ratings
from reeltally.scratch import cached, materialize

# Oversample each genre by this many standard deviations so there are enough candidates to fill its sample.
OVERSAMPLING_STDDEVS = 10

# Maximum number of (movie, genre) cutoffs to broadcast. Those of the smallest genres take priority.
MAX_BROADCAST_CUTOFFS = 200_000


def _deterministic_rand(ratings: DataFrame, seed: int) -> Column:
    """Return a pseudorandom value from 0 to 1 based on the row's position in its file, or else in its partition.

    Duplicate rows get independent values, and the same files produce the same values regardless of partitioning.
    """
    try:
        metadata = ratings.metadataColumn("_metadata")
        row_id_columns = [metadata["file_name"], metadata["row_index"]]
        ratings.select(row_id_columns)
    except AnalysisException:
        row_id_columns = [monotonically_increasing_id()]
    return (xxhash64(lit(seed), "movie_id", *row_id_columns) / 2.0**64 + 0.5).alias(
        "draw"
    )


def _filter_sample_candidates(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Join ratings to their (movie, genre) cutoffs and keep rows with ``draw <= cutoff``, shuffling few others."""
    if cutoffs.count() <= MAX_BROADCAST_CUTOFFS:
        return df.join(broadcast(cutoffs), "movie_id").filter("draw <= cutoff")
    top_cutoffs = cutoffs.orderBy(desc("cutoff")).limit(MAX_BROADCAST_CUTOFFS)
    movie_cutoffs = broadcast(
        top_cutoffs.groupBy("movie_id").agg(F.max("cutoff").alias("cutoff"))
    )
    cutoff = coalesce("cutoff", top_cutoffs.agg(F.min("cutoff")).scalar())
    prefiltered = (
        df.join(movie_cutoffs, "movie_id", "left")
        .filter(col("draw") <= cutoff)
        .drop("cutoff")
    )
    return lookup(prefiltered, cutoffs, "movie_id").filter("draw <= cutoff")


def sample_genre_scores(
    ratings: DataFrame, *, movies: DataFrame, sample_size: int = 2_000, seed: int = 0
) -> DataFrame:
    """Return a simple random sample per genre, with ``genre``, ``rating`` and the genre's total ``rating_count``."""
    valid_df = filter_valid_ratings(ratings, "movie_id")
    movie_genres = explode_genres(
        valid_df.groupBy("movie_id")
        .count()
        .join(catalog(movies).drop("title"), "movie_id")
    )
    target_size = (sqrt(sample_size) + OVERSAMPLING_STDDEVS / 2) ** 2
    with cached(movie_genres):
        sizes = movie_genres.groupBy("genre").agg(F.sum("count").alias("rating_count"))
        cutoffs = lookup(
            movie_genres.drop("count"),
            sizes.withColumn("cutoff", target_size / col("rating_count")),
            "genre",
        )
        cutoffs = materialize(cutoffs, "listings")
    candidates = _filter_sample_candidates(
        valid_df.select("movie_id", "rating", _deterministic_rand(valid_df, seed)),
        cutoffs,
    )
    return top_per_group(candidates, ["genre"], ["draw"], sample_size).select(
        "genre", "rating", "rating_count"
    )


def sampled_genre_ratings(
    ratings: DataFrame, *, movies: DataFrame, sample_size: int = 2_000, seed: int = 0
) -> DataFrame:
    """Return each genre's sample mean rating and its standard error. Small genres use all their ratings."""
    rating = col("rating")
    sample_count = count("*")
    variance_of_mean = zeroifnull(sample_variance(rating)) * (
        1 / sample_count - 1 / col("rating_count")
    )
    sample = sample_genre_scores(
        ratings, movies=movies, sample_size=sample_size, seed=seed
    )
    return sample.groupBy("genre", "rating_count").agg(
        sample_count.alias("sample_size"),
        exact_mean(rating).alias("approx_avg_rating"),
        F.sqrt(variance_of_mean).alias("std_error"),
    )
