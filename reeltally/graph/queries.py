"""Graph queries that run with default settings on a data directory's ratings table."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.graph import communities, components, core, lookalikes, scores
from reeltally.sources.tables import read_table


def movie_rater_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model that separates movie quality from rater bias."""
    return scores.movie_rater_bias_fit(read_table(spark, data_dir, "ratings"))


def reputation_weighted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean movie ratings, down-weighting users who deviate from the consensus."""
    return scores.reputation_weighted_ratings(read_table(spark, data_dir, "ratings"))


def movie_random_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's random-walk centrality in the graph of users and the movies they like."""
    return scores.movie_random_walk_rank(read_table(spark, data_dir, "ratings"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of movies linked by shared raters."""
    return components.rating_graph_components(read_table(spark, data_dir, "ratings"))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean movie ratings within the k-core (k=5) of the rating graph."""
    return core.dense_rating_core(read_table(spark, data_dir, "ratings"))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies with a shared audience."""
    return communities.movie_communities(read_table(spark, data_dir, "ratings"))


def approx_lookalike_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that rated nearly the same movies."""
    return lookalikes.lookalike_raters(read_table(spark, data_dir, "ratings"))
