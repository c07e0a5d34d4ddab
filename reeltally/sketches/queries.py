"""Entry points that run the approximate queries on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.scratch import create_work_folder
from reeltally.sinks.files import write_table
from reeltally.sketches import frequent_words, quantiles, reach, sampling
from reeltally.sources.tables import read_table, read_tables


def approx_movie_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per movie."""
    return reach.approx_movie_reach(read_table(spark, data_dir, "ratings"))


def approx_genre_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per genre and month, then roll up to monthly, yearly and all-time distinct rater estimates."""
    sketches = reach.monthly_genre_sketches(
        **read_tables(spark, data_dir, "ratings", "movies")
    )
    return reach.reach_rollup(
        write_table(sketches, f"{create_work_folder(spark, 'genre_sketches')}/table")
    )


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of raters shared by each pair of genres."""
    return reach.approx_genre_audience_overlap(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def approx_rater_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of per-user rating count and mean rating for each age band."""
    return quantiles.approx_rater_quantiles(
        **read_tables(spark, data_dir, "ratings", "users")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of the archived text."""
    return frequent_words.approx_frequent_words(
        read_table(spark, data_dir, "text_lines")
    )


def sampled_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's mean rating and its standard error from a sample of 2,000 ratings."""
    return sampling.sampled_genre_ratings(
        **read_tables(spark, data_dir, "ratings", "movies")
    )
