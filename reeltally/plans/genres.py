"""Rating statistics by genre. A rating counts in full toward every genre of its movie."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    posexplode,
    size,
    sort_array,
)

from reeltally.functions.catalog import remove_empty_genres
from reeltally.functions.scores import MIN_RATINGS, sum_totals, avg_rating, half_stars
from reeltally.operators.dimensions import catalog, explode_genres
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import best_rated_first, top_per_group
from reeltally.operators.ratings import genre_totals, movie_totals, filter_valid_ratings


def genre_stats_from_totals(per_movie: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Compute :func:`genre_rating_stats` from pre-aggregated totals, which may have a few rows per movie."""
    return genre_totals(per_movie, catalog(movies)).select(
        "genre", avg_rating(), "rating_count"
    )


def genre_rating_stats(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Return the mean rating and rating count of each rated genre. The mean is over ratings, not over movies."""
    return genre_stats_from_totals(movie_totals(ratings), movies=movies)


def top_movies_per_genre(
    ratings: DataFrame,
    *,
    movies: DataFrame,
    count: int = 10,
    min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the ``count`` top-rated movies of each genre among those with at least ``min_ratings`` ratings."""
    qualified = (
        movie_totals(ratings)
        .filter(col("rating_count") >= min_ratings)
        .select("*", avg_rating())
    )
    candidates = explode_genres(
        qualified.join(catalog(movies), "movie_id"), distinct=True
    )
    top_movies = top_per_group(candidates, ["genre"], best_rated_first(), count)
    return top_movies.select(
        "genre", "place", "movie_id", "title", "avg_rating", "rating_count"
    )


def genre_rating_histogram(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Return each genre's rating count and share per half-star bucket, rounding ratings down."""
    stars = half_stars(col("rating")).alias("stars")
    per_movie = (
        filter_valid_ratings(ratings, "movie_id").groupBy("movie_id", stars).count()
    )
    histogram = explode_genres(lookup(per_movie, catalog(movies), "movie_id"))
    histogram = histogram.groupBy("genre", "stars").agg(
        F.sum("count").alias("rating_count")
    )
    genre_window = Window.partitionBy("genre")
    genre_total = F.sum("rating_count").over(genre_window)
    return histogram.select(
        "*",
        (col("rating_count") / genre_total).alias("share"),
        (F.sum("rating_count").over(genre_window.orderBy("stars")) / genre_total).alias(
            "cumulative_share"
        ),
    )


def genre_pair_stats(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Return the movie count and rating statistics for each pair of co-occurring genres.

    Movies are pre-aggregated by genre set, so pairs are generated once per distinct set
    rather than once per movie.
    """
    genre_set = sort_array(array_distinct(remove_empty_genres("genres"))).alias(
        "genre_set"
    )
    per_set = (
        catalog(movies)
        .join(movie_totals(ratings), "movie_id", "left")
        .groupBy(genre_set)
    )
    per_set = per_set.agg(F.count("*").alias("movie_count"), *sum_totals())
    remaining_genres = F.slice("genre_set", col("position") + 2, size("genre_set"))
    genre_pairs = per_set.select(
        "*", posexplode("genre_set").alias("position", "genre_a")
    )
    genre_pairs = genre_pairs.withColumn("genre_b", explode(remaining_genres))
    stats = genre_pairs.groupBy("genre_a", "genre_b").agg(
        F.sum("movie_count").alias("movie_count"), *sum_totals()
    )
    return stats.select(
        "genre_a", "genre_b", "movie_count", "rating_count", avg_rating()
    )
