"""Approximate distinct rater counts, computed by merging HyperLogLog sketches instead of user lists.

Per-movie counts shuffle only sketches. So do per-genre counts if the catalog is small enough to broadcast;
otherwise the genre join shuffles every rating once. Monthly sketches of large inputs need one more shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    xxhash64,
)

from reeltally.functions.dates import format_year_month, to_month_index, format_year
from reeltally.operators.dimensions import genre_sets
from reeltally.operators.joins import join_dimension
from reeltally.operators.layout import fits_one_task, repartition_by_keys
from reeltally.operators.ranking import add_global_row_number
from reeltally.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings

# 2^14 registers use at most 16 kB and give about 0.8% relative error. Low cardinalities are nearly exact.
SKETCH_BITS = 14


def _rater_sketch() -> Column:
    # Hash the IDs first because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("raters")


def _explode_rating_genres(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return join_dimension(
        filter_valid_ratings(ratings, *USER_MOVIE_KEY), genre_sets(movies), "movie_id"
    ).withColumn("genre", explode("genres"))


def approx_movie_reach(ratings: DataFrame) -> DataFrame:
    """Return each movie's exact rating count and approximate distinct rater count."""
    per_movie = (
        filter_valid_ratings(ratings, *USER_MOVIE_KEY)
        .groupBy("movie_id")
        .agg(count("*").alias("rating_count"), _rater_sketch())
    )
    estimate = least(hll_sketch_estimate("raters"), "rating_count")
    return per_movie.select("movie_id", "rating_count", estimate.alias("approx_raters"))


def monthly_genre_sketches(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Build one ``raters`` sketch per genre and month, to be stored and rolled up later."""
    df = _explode_rating_genres(
        ratings.dropna(subset="rated_at").withColumn(
            "month", to_month_index("rated_at")
        ),
        movies,
    )
    # Spark falls back to sort-based aggregation when a task builds more than a few sketches, so keep partitions small.
    if not fits_one_task(row_count := ratings.count()):
        df = repartition_by_keys(
            df.select("user_id", "genre", "month"),
            row_count,
            "user_id",
            "genre",
            "month",
        )
    return df.groupBy("genre", "month").agg(_rater_sketch())


def reach_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to estimate each genre's distinct raters per month, per year and for ``all`` time.

    A month may have several sketches, for example one per ingested batch.
    """
    month = col("month")
    period = explode(array(format_year_month(month), format_year(month), lit("all")))
    by_period = sketches.withColumn("period", period).groupBy("genre", "period")
    return by_period.agg(
        hll_sketch_estimate(hll_union_agg("raters")).alias("approx_raters")
    )


def approx_genre_audience_overlap(
    ratings: DataFrame, *, movies: DataFrame
) -> DataFrame:
    """Estimate the size of the union and intersection of raters for each pair of genres.

    Ratings are aggregated to one sketch per genre, and only those sketches are compared.
    """
    sketches = add_global_row_number(
        _explode_rating_genres(ratings, movies).groupBy("genre").agg(_rater_sketch()),
        ["genre"],
    )
    sketches_b = sketches.filter(col("place") > 1).select(
        col("genre").alias("genre_b"),
        col("raters").alias("raters_b"),
        explode(sequence(lit(1), col("place") - 1)).alias("place"),
    )
    size_a = hll_sketch_estimate("raters")
    size_b = hll_sketch_estimate("raters_b")
    union_size = greatest(
        hll_sketch_estimate(hll_union("raters", "raters_b")), size_a, size_b
    )
    return sketches_b.join(sketches, "place").select(
        col("genre").alias("genre_a"),
        "genre_b",
        union_size.alias("approx_either"),
        greatest(size_a + size_b - union_size, lit(0)).alias("approx_both"),
    )
