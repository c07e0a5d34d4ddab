"""Entry points that train each model with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import cold_start, imputation, segments
from reeltally.scratch import create_work_folder
from reeltally.sources.tables import read_table, read_tables


def cold_start_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which user-movie pairs in the latest batch are liked, using only their attributes."""
    return cold_start.cold_start_like_model(
        **read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def user_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the genres they rate."""
    return segments.user_taste_clusters(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def suggest_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for each movie based on the users who rate it."""
    return imputation.suggest_movie_genres(
        **read_tables(spark, data_dir, "ratings", "movies")
    )


def estimate_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate users' age bands from the movies they rate."""
    return imputation.estimate_age_band(
        **read_tables(spark, data_dir, "ratings", "users")
    )
