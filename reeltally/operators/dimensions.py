"""Movie and user dimension tables, deduplicated by id so that joins never fan out ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, struct

from reeltally.functions.catalog import remove_empty_genres
from reeltally.functions.demographics import age_band, gender_code


def deduplicate_by_key(
    df: DataFrame, keys: str | Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row that sorts last for each non-null key.

    Rows are compared by the ``order_by`` columns, then by the remaining columns in schema order, nulls first.
    The result is therefore independent of input order, and rows are partially aggregated before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sort_cols = [
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by)),
    ]
    max_per_key = (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.max(struct(*sort_cols)).alias("greatest"))
    )
    return max_per_key.select(
        *(column if column in keys else f"greatest.{column}" for column in df.columns)
    )


def catalog(movies: DataFrame) -> DataFrame:
    """Return ``movie_id``, ``title`` and ``genres``, with one row per movie."""
    return deduplicate_by_key(movies.select("movie_id", "title", "genres"), "movie_id")


def titles(movies: DataFrame) -> DataFrame:
    """Return the same ``movie_id`` and ``title`` as :func:`catalog`, without reading the genres."""
    return deduplicate_by_key(movies.select("movie_id", "title"), "movie_id")


def genre_sets(movies: DataFrame) -> DataFrame:
    """Return ``movie_id`` and its distinct, non-empty ``genres``, with one row per movie."""
    return catalog(movies).select(
        "movie_id", array_distinct(remove_empty_genres("genres")).alias("genres")
    )


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``gender`` and ``age``, with one row per user."""
    return deduplicate_by_key(users.select("user_id", "gender", "age"), "user_id")


def user_demographics(users: DataFrame) -> DataFrame:
    """Return ``user_id``, ``gender`` (M or F) and ``age_band``, with nulls for unknown values."""
    gender = gender_code(col("gender")).alias("gender")
    band = age_band(col("age")).alias("age_band")
    return deduplicate_users(users).select("user_id", gender, band)


def labelled_demographics(users: DataFrame) -> DataFrame:
    """Return :func:`user_demographics` with nulls filled as ``other`` for gender and ``unknown`` for age band."""
    return user_demographics(users).fillna({"gender": "other", "age_band": "unknown"})


def explode_genres(df: DataFrame, *, distinct: bool = False) -> DataFrame:
    """Explode ``genres`` into one row per non-empty ``genre``. Duplicates are kept unless ``distinct`` is set."""
    genres = remove_empty_genres("genres")
    return df.withColumn(
        "genre", explode(array_distinct(genres) if distinct else genres)
    ).drop("genres")
