"""Rating trends by UTC day or month.

Ratings are pre-aggregated by day or month before any window function runs, so window partition size
depends on the date range rather than on a movie's popularity.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    desc,
    zeroifnull,
)

from reeltally.functions.dates import to_epoch_day, format_year_month, to_month_index
from reeltally.functions.scores import (
    MIN_RATINGS,
    sum_totals,
    avg_rating,
    mean_from_totals,
    totals,
)
from reeltally.operators.dimensions import catalog, explode_genres, titles
from reeltally.operators.ranking import add_group_row_number
from reeltally.operators.ratings import USER_MOVIE_KEY, filter_valid_ratings


def _movie_totals_by_period(ratings: DataFrame, period: Column) -> DataFrame:
    return (
        filter_valid_ratings(ratings, "movie_id", "rated_at")
        .groupBy("movie_id", period)
        .agg(*totals())
    )


def _count_over(window: WindowSpec) -> Column:
    return zeroifnull(F.sum("rating_count").over(window))


def _mean_over(window: WindowSpec) -> Column:
    return mean_from_totals(
        F.sum("score_units").over(window), F.sum("rating_count").over(window)
    )


def genre_monthly_trend(ratings: DataFrame, *, movies: DataFrame) -> DataFrame:
    """Return monthly rating statistics per genre, with a three-month rolling mean and the count a year earlier."""
    per_movie = _movie_totals_by_period(
        ratings, to_month_index("rated_at").alias("month")
    )
    monthly = (
        explode_genres(per_movie.join(catalog(movies), "movie_id"))
        .groupBy("genre", "month")
        .agg(*sum_totals())
    )
    genre_window = Window.partitionBy("genre").orderBy("month")
    return monthly.select(
        "genre",
        format_year_month(col("month")).alias("rating_month"),
        "rating_count",
        avg_rating(),
        _mean_over(genre_window.rangeBetween(-2, 0)).alias("avg_3_months"),
        _count_over(genre_window.rangeBetween(-12, -12)).alias("count_year_before"),
    )


def movie_running_average(
    ratings: DataFrame, *, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Return each movie's running count and mean per day with ratings, flagging the day it reached ``min_ratings``."""
    running_window = Window.partitionBy("movie_id").orderBy("day")
    running = _movie_totals_by_period(
        ratings, to_epoch_day("rated_at").alias("day")
    ).select(
        "movie_id",
        date_from_unix_date("day").alias("rating_day"),
        col("rating_count").alias("day_count"),
        _count_over(running_window).alias("running_count"),
        _mean_over(running_window).alias("running_avg"),
    )
    count = col("running_count")
    return running.withColumn(
        "reached_minimum",
        (count >= min_ratings) & (count - col("day_count") < min_ratings),
    )


def rating_bursts(
    ratings: DataFrame, *, min_count: int = 20, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Find days when a movie received at least ``min_count`` ratings and over ``factor`` times its prior daily rate."""
    prior_window = (
        Window.partitionBy("movie_id").orderBy("day").rangeBetween(-prior_days, -1)
    )
    daily_stats = _movie_totals_by_period(
        ratings, to_epoch_day("rated_at").alias("day")
    ).select(
        "movie_id",
        date_from_unix_date("day").alias("rating_day"),
        col("rating_count").alias("day_count"),
        mean_from_totals().alias("day_avg"),
        _count_over(prior_window).alias("prior_count"),
        _mean_over(prior_window).alias("prior_avg"),
    )
    count = col("day_count")
    return daily_stats.filter(
        (count >= min_count) & (count * prior_days > col("prior_count") * factor)
    )


def monthly_movie_chart(
    ratings: DataFrame, *, movies: DataFrame, count: int = 20
) -> DataFrame:
    """Return each month's top movies by distinct raters, with their prior-month rank even if outside the chart."""
    valid_ratings = filter_valid_ratings(
        ratings, *USER_MOVIE_KEY, "rated_at"
    ).withColumn("month", to_month_index("rated_at"))
    rater_counts = valid_ratings.groupBy("month", "movie_id").agg(
        count_distinct("user_id").alias("rater_count")
    )
    ranked = add_group_row_number(
        rater_counts, ["month"], [desc("rater_count"), "movie_id"]
    )
    previous_ranks = ranked.select(
        (col("month") + 1).alias("month"),
        "movie_id",
        col("place").alias("previous_place"),
    )
    chart = ranked.filter(col("place") <= count).join(
        previous_ranks, ["month", "movie_id"], "left"
    )
    return chart.join(titles(movies), "movie_id", "left").select(
        format_year_month(col("month")).alias("rating_month"),
        col("place").cast("int"),
        "movie_id",
        "title",
        "rater_count",
        "previous_place",
    )
