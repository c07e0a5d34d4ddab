"""Entry points that run each analysis with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.layout import ensure_min_parallelism
from reeltally.plans import genres, movies, raters, trends, words
from reeltally.sources.tables import read_table, read_tables


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count of each movie."""
    return movies.movie_rating_stats(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def top_rated_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie with at least 5 ratings."""
    return movies.top_rated_movie(**read_tables(spark, data_dir, "ratings", "movies"))


def top_movie_by_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-rated movie for each of six minimum rating counts."""
    return movies.top_movie_by_min_ratings(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def weighted_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by a Bayesian average, which shrinks small samples toward the global mean."""
    return movies.weighted_movie_ranking(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ratings across twenty popularity groups of the catalog."""
    return movies.catalog_long_tail(**read_tables(spark, data_dir, "ratings", "movies"))


def movie_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating standard deviation, quartiles, and shares of low and high ratings."""
    return movies.movie_rating_spread(**read_tables(spark, data_dir, "ratings"))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count of each genre."""
    return genres.genre_rating_stats(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies of each genre."""
    return genres.top_movies_per_genre(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating distribution in half-star buckets."""
    return genres.genre_rating_histogram(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for each pair of co-occurring genres."""
    return genres.genre_pair_stats(**read_tables(spark, data_dir, "ratings", "movies"))


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rating activity profile for each user."""
    return raters.user_rating_profiles(
        **read_tables(spark, data_dir, "ratings", "users")
    )


def user_favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three top-rated genres."""
    return raters.user_favorite_genres(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention for the months after each user's first rating."""
    return raters.rater_cohort_retention(**read_tables(spark, data_dir, "ratings"))


def suspicious_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who always give the same score, rate too quickly or submit many repeat ratings."""
    return raters.suspicious_raters(**read_tables(spark, data_dir, "ratings"))


def vetted_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each movie's mean when counting one vote per user and excluding suspicious users."""
    return raters.vetted_movie_stats(**read_tables(spark, data_dir, "ratings"))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's monthly rating count and mean rating."""
    return trends.genre_monthly_trend(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def movie_running_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's cumulative mean and rating count for every day on which it was rated."""
    return trends.movie_running_average(**read_tables(spark, data_dir, "ratings"))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a movie's rating volume spiked."""
    return trends.rating_bursts(**read_tables(spark, data_dir, "ratings"))


def monthly_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's twenty most-rated movies, with their rank in the previous month."""
    return trends.monthly_movie_chart(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def title_word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating statistics for each word that appears in movie titles."""
    return words.title_word_ratings(**read_tables(spark, data_dir, "ratings", "movies"))


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's total occurrence count and document frequency."""
    return words.document_word_count(
        ensure_min_parallelism(read_table(spark, data_dir, "documents").select("text"))
    )
