"""Load and merge queries over a data directory. Each builds its table in a new work directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltally.ingest import loads, merges, updates
from reeltally.ingest.enrichment import publish_enriched_ratings
from reeltally.ingest.history import RatingHistory
from reeltally.ingest.movie_stats import StoredMovieStats
from reeltally.ingest.store import RatingStore
from reeltally.operators.ratings import get_max_batch_number
from reeltally.scratch import create_work_folder
from reeltally.sources.archive import unpacked
from reeltally.sources.parsing import parse_movies, parse_users
from reeltally.sources.tables import read_table, read_tables


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived rating files into a typed table."""
    with unpacked(spark, data_dir, "ratings") as paths:
        return loads.load_ratings(
            spark, **paths, output=f"{create_work_folder(spark, 'ratings')}/table"
        )


def load_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived catalogue files into a typed table."""
    with unpacked(spark, data_dir, "movies") as paths:
        return loads.load_movies(
            spark, **paths, output=f"{create_work_folder(spark, 'movies')}/table"
        )


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived user files into a typed table."""
    with unpacked(spark, data_dir, "users") as paths:
        return loads.load_users(
            spark, **paths, output=f"{create_work_folder(spark, 'users')}/table"
        )


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the catalogue, upsert the parsed movie lines, and return each movie with its merge action."""
    table = merges.catalog_table(spark, create_work_folder(spark, "catalog"))
    merges.store_dimension(table, read_table(spark, data_dir, "movies"))
    return merges.merge_catalog(
        table, parse_movies(read_table(spark, data_dir, "movie_lines"))
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the profile table, upsert the parsed user lines, and return each profile with its merge action."""
    table = merges.profile_table(spark, create_work_folder(spark, "profiles"))
    merges.store_dimension(table, read_table(spark, data_dir, "users"))
    return merges.merge_profiles(
        table, parse_users(read_table(spark, data_dir, "user_lines"))
    )


def current_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest rating per user and movie from the earlier batches, then upsert the latest batch."""
    ratings = read_table(spark, data_dir, "ratings")
    is_latest_batch = col("batch_no") == lit(get_max_batch_number(ratings))
    table = merges.current_ratings_table(
        spark, create_work_folder(spark, "current_ratings")
    )
    merges.merge_current_ratings(table, ratings.filter(~is_latest_batch))
    merges.merge_current_ratings(table, ratings.filter(is_latest_batch))
    return table.read()


def append_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the month-partitioned history, append the archived rating files, and return a monthly summary."""
    history = RatingHistory(spark, create_work_folder(spark, "history"))
    history.seed(read_table(spark, data_dir, "ratings"))
    with unpacked(spark, data_dir, "ratings") as paths:
        history.add_files(paths["ratings"])
    return history.monthly_summary()


def incremental_movie_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed per-movie statistics, update them from the archived rating files, and return before/after values."""
    stats = StoredMovieStats(spark, create_work_folder(spark, "movie_stats"))
    stats.seed(read_table(spark, data_dir, "ratings"))
    with unpacked(spark, data_dir, "ratings") as paths:
        stats.add_files(paths["ratings"])
    return stats.movement()


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed ratings, movies and users, ingest the archived files atomically, and return before/after metrics."""
    store_path = create_work_folder(spark, "store")
    RatingStore(spark, store_path).seed(
        **read_tables(spark, data_dir, "ratings", "movies", "users")
    )
    with unpacked(spark, data_dir, "ratings", "movies", "users") as paths:
        return updates.apply_delivery(spark, **paths, table=store_path)


def enriched_ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ratings with movie and user attributes as one denormalised table."""
    tables = read_tables(spark, data_dir, "ratings", "movies", "users")
    return publish_enriched_ratings(
        **tables, output=f"{create_work_folder(spark, 'enriched')}/table"
    )
