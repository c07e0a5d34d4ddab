"""Per-movie rating statistics and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reeltally.functions.scores import (
    MIN_LIKED_RATING,
    MIN_RATINGS,
    sum_totals,
    avg_rating,
    mean_from_totals,
    to_score_units,
)
from reeltally.functions.text import null_if_empty
from reeltally.operators.dimensions import titles
from reeltally.operators.ranking import (
    best_rated_first,
    assign_range_buckets,
    add_global_row_number,
    top_per_group,
)
from reeltally.operators.ratings import movie_totals, filter_valid_ratings

MIN_RATINGS_LEVELS = (1, 5, 50, 500, 5_000, 500_000)
MAX_DISLIKED_RATING = 2.0


def _title_or_id() -> Column:
    return coalesce(null_if_empty("title"), "movie_id")


def movie_stats_from_totals(per_movie: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Compute :func:`movie_rating_stats` from pre-aggregated totals with one row per rated movie."""
    stats = per_movie.join(titles(movies), "movie_id", "full")
    return stats.select(
        "movie_id",
        "title",
        avg_rating(),
        zeroifnull("rating_count").alias("rating_count"),
    )


def movie_rating_stats(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Return the mean rating and rating count of every movie that is in the catalog or has ratings.

    Each rating is first rounded to two decimals. Unrated movies have a null mean, and movies missing
    from the catalog have a null title.
    """
    return movie_stats_from_totals(movie_totals(ratings, rounded=True), movies=movies)


def select_top_movie(stats: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """Return the top-rated row of :func:`movie_rating_stats` with at least ``min_ratings`` ratings, if any.

    Ties are broken by the smallest ``movie_id``. A missing title falls back to the id.
    """
    qualified = stats.filter(col("rating_count") >= max(min_ratings, 1))
    return (
        qualified.orderBy(*best_rated_first())
        .limit(1)
        .withColumn("title", _title_or_id())
    )


def top_rated_movie(
    ratings: DataFrame, *, movies: DataFrame, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return the top-rated movie with at least ``min_ratings`` ratings. The result has at most one row."""
    return select_top_movie(movie_rating_stats(ratings, movies=movies), min_ratings)


def top_movie_by_min_ratings(
    ratings: DataFrame,
    *,
    movies: DataFrame,
    thresholds: Sequence[int] = MIN_RATINGS_LEVELS,
) -> DataFrame:
    """Return the top-rated movie for each minimum rating count, with nulls where no movie qualifies."""
    threshold = explode(lit(list(thresholds))).alias("min_ratings")
    candidates = (
        movie_rating_stats(ratings, movies=movies)
        .select("*", threshold)
        .filter("rating_count >= min_ratings")
    )
    top_movies = top_per_group(candidates, ["min_ratings"], best_rated_first(), 1)
    per_threshold = (
        ratings.sparkSession.range(1)
        .select(threshold)
        .join(top_movies, "min_ratings", "left")
    )
    return per_threshold.select(
        "min_ratings",
        "movie_id",
        _title_or_id().alias("title"),
        "avg_rating",
        "rating_count",
    )


def weighted_movie_ranking(
    ratings: DataFrame, *, movies: DataFrame, prior_weight: int = MIN_RATINGS
) -> DataFrame:
    """Rank all rated movies by a Bayesian average ``score``, which shrinks small samples toward the global mean.

    The prior adds ``prior_weight`` ratings at the global mean to each movie. The score is
    computed as a single fraction, so that equal scores tie exactly.
    """
    per_movie = movie_totals(ratings)
    global_totals = (
        per_movie.agg(*sum_totals())
        .select(struct("score_units", "rating_count"))
        .scalar()
    )
    global_count = col("overall.rating_count").cast("double")
    score = mean_from_totals(
        col("score_units") * global_count + col("overall.score_units") * prior_weight,
        (col("rating_count") + prior_weight) * global_count,
    )
    scored = per_movie.withColumn("overall", global_totals).join(
        titles(movies), "movie_id", "left"
    )
    scored = scored.select(
        "movie_id", "title", "rating_count", avg_rating(), score.alias("score")
    )
    return add_global_row_number(scored, [desc("score"), "movie_id"])


def catalog_long_tail(
    ratings: DataFrame, *, movies: DataFrame, num_groups: int = 20
) -> DataFrame:
    """Split the catalog into equal-sized groups by descending rating count, and aggregate each group's ratings."""
    catalog_ids = movies.select("movie_id").dropna().distinct()
    per_movie = catalog_ids.join(movie_totals(ratings), "movie_id", "left").fillna(
        {"rating_count": 0}
    )
    ranked = add_global_row_number(per_movie, [desc("rating_count"), "movie_id"])
    ranked = ranked.withColumn("catalog_size", ranked.agg(count("*")).scalar())
    popularity_group = expr(
        f"cast(1 + {num_groups} * (place - 1) div catalog_size as int)"
    ).alias("popularity_group")
    per_group = ranked.groupBy(popularity_group).agg(
        count("*").alias("movie_count"),
        count_if(col("rating_count") >= MIN_RATINGS).alias("qualified_movies"),
        *sum_totals(),
    )
    # These unpartitioned windows process only one row per group, regardless of catalog size.
    cumulative_window = Window.orderBy("popularity_group")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("rating_count").over(cumulative_window),
        F.sum("rating_count").over(global_window),
    )
    return per_group.select(
        "popularity_group",
        "movie_count",
        "qualified_movies",
        "rating_count",
        avg_rating(),
        share.alias("cumulative_share"),
    )


def _cumulative_histogram(ratings: DataFrame) -> DataFrame:
    """Return counts (``votes``) and cumulative counts (``votes_so_far``) per movie and rating, with movie totals.

    Rating values are bucketed by range, so the per-movie window processes only the bucket totals.
    """
    histogram = (
        filter_valid_ratings(ratings, "movie_id")
        .groupBy("movie_id", "rating")
        .agg(count("*").alias("votes"))
    )
    histogram = assign_range_buckets(histogram, ["movie_id", "rating"])
    bucket_keys = ["movie_id", "range"]
    votes = col("votes")
    movie_window = Window.partitionBy("movie_id")
    score_units = to_score_units(col("rating")) * votes
    bucket_totals = histogram.groupBy(bucket_keys).agg(
        F.sum(votes).alias("votes"), F.sum(score_units).alias("score_units")
    )
    bucket_totals = bucket_totals.select(
        *bucket_keys,
        (F.sum(votes).over(movie_window.orderBy("range")) - votes).alias(
            "votes_before"
        ),
        F.sum(votes).over(movie_window).alias("rating_count"),
        F.sum("score_units").over(movie_window).alias("score_units"),
    )
    cumulative_votes = col("votes_before") + F.sum(votes).over(
        Window.partitionBy(bucket_keys).orderBy("rating")
    )
    return histogram.join(bucket_totals, bucket_keys).withColumn(
        "votes_so_far", cumulative_votes
    )


def movie_rating_spread(ratings: DataFrame) -> DataFrame:
    """Return each movie's rating standard deviation, exact quartiles, and shares of low and high ratings.

    All statistics come from the movie's rating histogram, so a billion ratings typically require sorting only
    a few dozen rows. If the rating values are all distinct, they are distributed across many tasks.
    """
    histogram = _cumulative_histogram(ratings)
    rating = col("rating")
    votes = col("votes")

    def quantile(fraction: float) -> Column:
        position = (col("rating_count") - 1) * fraction
        lower, upper = (
            F.min(when(col("votes_so_far") > round_fn(position), rating))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    def share_where(condition: Column) -> Column:
        return F.sum(when(condition, votes).otherwise(0)) / col("rating_count")

    sum_squared_deviations = when(count("*") == 1, 0.0).otherwise(
        F.sum(votes * (rating - mean_from_totals()) ** 2)
    )
    return histogram.groupBy("movie_id", "rating_count").agg(
        sqrt(try_divide(sum_squared_deviations, col("rating_count") - 1)).alias(
            "stddev_rating"
        ),
        quantile(0.25).alias("q1_rating"),
        quantile(0.5).alias("median_rating"),
        quantile(0.75).alias("q3_rating"),
        share_where(rating <= MAX_DISLIKED_RATING).alias("low_share"),
        share_where(rating >= MIN_LIKED_RATING).alias("high_share"),
    )
