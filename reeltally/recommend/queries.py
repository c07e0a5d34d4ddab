"""Entry points that run the recommenders with default settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.recommend import personal
from reeltally.sources.tables import read_table, read_tables


def also_liked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten unseen movies most often liked together with each user's liked movies."""
    return personal.also_liked_recommendations(read_table(spark, data_dir, "ratings"))


def audience_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the five unseen movies rated highest within each user's gender and age band."""
    return personal.audience_recommendations(
        **read_tables(spark, data_dir, "ratings", "users")
    )
