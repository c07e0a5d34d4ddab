"""Per-user rating analytics. Ratings can be heavily skewed by user, so hot users are never processed in one task."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lag,
    lit,
    row_number,
    sequence,
    sqrt,
    unix_micros,
)

from reeltally.functions.catalog import remove_empty_genres
from reeltally.functions.dates import (
    MICROS_PER_SECOND,
    to_epoch_day,
    format_year_month,
    to_month_index,
)
from reeltally.functions.scores import (
    MIN_RATINGS,
    avg_rating,
    exact_mean,
    sample_variance,
    totals,
)
from reeltally.operators.dimensions import catalog
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import top_per_group
from reeltally.operators.ratings import (
    USER_MOVIE_KEY,
    RECENCY_COLUMNS,
    get_latest_ratings,
    filter_valid_ratings,
)
from reeltally.operators.users import transform_per_user
from reeltally.scratch import materialize

# Default thresholds: STREAK ratings within STREAK_SECONDS seconds flag a user as suspicious.
STREAK, STREAK_SECONDS = 10, 60

IS_SUSPICIOUS = "one_score or too_fast or repeat_voter"


def user_rating_profiles(ratings: DataFrame, *, users: DataFrame) -> DataFrame:
    """Return rating counts, score statistics and the active period for each user in ``users`` or with ratings."""
    rating = col("rating")
    valid_ratings = filter_valid_ratings(ratings, "user_id")
    activity = valid_ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_count"),
        count_distinct("movie_id").alias("movie_count"),
        count_distinct(to_epoch_day("rated_at")).alias("active_days"),
        exact_mean(rating).alias("avg_rating"),
        sqrt(sample_variance(rating)).alias("stddev_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    known_users = (
        users.select("user_id").dropna().distinct().withColumn("listed", lit(True))
    )
    defaults = {"listed": False, "rating_count": 0, "movie_count": 0, "active_days": 0}
    return known_users.join(activity, "user_id", "full").fillna(defaults)


def user_favorite_genres(
    ratings: DataFrame,
    *,
    movies: DataFrame,
    count: int = 3,
    min_ratings: int = MIN_RATINGS,
) -> DataFrame:
    """Return each user's top ``count`` genres by mean rating, among those rated at least ``min_ratings`` times."""
    movie_genres = catalog(movies).select(
        "movie_id", remove_empty_genres("genres").alias("genres")
    )

    def select_top_genres(user_ratings: DataFrame) -> DataFrame:
        stats = (
            user_ratings.withColumn("genre", explode("genres"))
            .groupBy("user_id", "genre")
            .agg(*totals())
        )
        eligible_genres = stats.filter(col("rating_count") >= min_ratings).select(
            "*", avg_rating()
        )
        return top_per_group(
            eligible_genres, ["user_id"], [desc("avg_rating"), "genre"], count
        )

    top_genres = transform_per_user(
        lookup(
            filter_valid_ratings(ratings, *USER_MOVIE_KEY), movie_genres, "movie_id"
        ),
        select_top_genres,
        probe=ratings,
    )
    return top_genres.select("user_id", "place", "genre", "avg_rating", "rating_count")


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts, defined by the month of each user's first rating."""
    valid_ratings = filter_valid_ratings(ratings, "user_id", "rated_at")
    active_months = valid_ratings.groupBy("user_id").agg(
        collect_set(to_month_index("rated_at")).alias("months")
    )
    user_months = active_months.select(
        array_min("months").alias("cohort"), explode("months").alias("month")
    )
    cohort_activity = user_months.groupBy("cohort", "month").agg(
        F.count("*").alias("active_users")
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        format_year_month(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        "active_users",
        cohort_users.alias("cohort_users"),
        (col("active_users") / cohort_users).alias("retention"),
    )


def _find_fast_raters(counted: DataFrame, streak: int, seconds: int) -> DataFrame:
    """Return users with at least ``streak`` ratings within ``seconds``. The result may contain duplicates.

    Each user's ratings are split into time buckets so that no task sorts their full history. The end of
    each bucket is replicated into the next to detect streaks that cross a bucket boundary.
    """
    window_micros = seconds * MICROS_PER_SECOND
    instant = col("instant")
    buckets = sequence(
        floor(instant / (60 * window_micros)),
        floor((instant + window_micros) / (60 * window_micros)),
    )
    counts = (
        counted.dropna(subset="rated_at")
        .groupBy("user_id", unix_micros("rated_at").alias("instant"))
        .count()
    )
    window = (
        Window.partitionBy("user_id", "stretch")
        .orderBy("instant")
        .rangeBetween(-window_micros, 0)
    )
    rolling_counts = counts.withColumn("stretch", explode(buckets)).withColumn(
        "pace", F.sum("count").over(window)
    )
    return rolling_counts.filter(col("pace") >= streak).select("user_id")


def _flag_aggregates(
    streak: int, per_user: Callable[[Column], Column] = lambda aggregate: aggregate
) -> list[Column]:
    """Build the per-user rating count and flag aggregates. The ``ratings`` column is each row's rating count."""
    rating_count = per_user(F.sum("ratings"))
    mode_count = per_user(F.max("with_score"))
    return [
        rating_count.alias("rating_count"),
        ((rating_count >= streak) & (mode_count * 10 >= rating_count * 9)).alias(
            "one_score"
        ),
        (per_user(count_if("fast")) > 0).alias("too_fast"),
        (per_user(count_if("repeating")) > 0).alias("repeat_voter"),
    ]


def _with_evidence(gathered: DataFrame, streak: int, seconds: int) -> DataFrame:
    """Add the columns used by :func:`_flag_aggregates`. The input is partitioned by user, so this adds no shuffle."""
    streak_start = lag("rated_at", streak - 1).over(
        Window.partitionBy("user_id").orderBy("rated_at")
    )
    return gathered.withColumns(
        {
            "ratings": lit(1),
            "with_score": F.count("*").over(Window.partitionBy("user_id", "rating")),
            "fast": unix_micros("rated_at") - unix_micros(streak_start)
            <= seconds * MICROS_PER_SECOND,
            "repeating": F.count("*").over(Window.partitionBy(*USER_MOVIE_KEY))
            >= streak,
        }
    )


def _flag_hot_users(counted: DataFrame, streak: int, seconds: int) -> DataFrame:
    """Compute flags from pre-aggregated data for hot users, whose ratings are too many for one partition."""
    count = F.count("*")
    per_score = counted.groupBy("user_id", "rating").agg(
        count.alias("ratings"), count.alias("with_score")
    )
    fast_raters = _find_fast_raters(counted, streak, seconds).withColumn(
        "fast", lit(True)
    )
    repeat_raters = (
        counted.groupBy(*USER_MOVIE_KEY)
        .agg((count >= streak).alias("repeating"))
        .filter("repeating")
    )
    evidence = per_score.unionByName(fast_raters, allowMissingColumns=True).unionByName(
        repeat_raters, allowMissingColumns=True
    )
    return evidence.groupBy("user_id").agg(*_flag_aggregates(streak))


def suspicious_raters(
    ratings: DataFrame, *, streak: int = STREAK, seconds: int = STREAK_SECONDS
) -> DataFrame:
    """Return users whose rating patterns distort the means, with one flag per pattern.

    * ``one_score``: at least ``streak`` ratings, 90% or more of them with the same value;
    * ``too_fast``: at least ``streak`` ratings within ``seconds``;
    * ``repeat_voter``: at least ``streak`` ratings of the same movie.
    """
    flags = transform_per_user(
        filter_valid_ratings(ratings, *USER_MOVIE_KEY),
        lambda gathered: _with_evidence(gathered, streak, seconds)
        .groupBy("user_id")
        .agg(*_flag_aggregates(streak)),
        for_busy=partial(_flag_hot_users, streak=streak, seconds=seconds),
        probe=ratings,
    )
    return flags.filter(IS_SUSPICIOUS)


def _vet_partitioned_ratings(gathered: DataFrame) -> DataFrame:
    """Return every ``rating``, copied to ``vote`` if it is a non-suspicious user's latest rating of the movie."""
    recency_rank = row_number().over(
        Window.partitionBy(*USER_MOVIE_KEY).orderBy(*map(desc, RECENCY_COLUMNS))
    )
    evidence = _with_evidence(
        gathered.withColumn("age", recency_rank), STREAK, STREAK_SECONDS
    )
    flagged = evidence.select(
        "*",
        *_flag_aggregates(
            STREAK, lambda aggregate: aggregate.over(Window.partitionBy("user_id"))
        ),
    )
    return flagged.selectExpr(
        "movie_id", "rating", f"if(age > 1 or {IS_SUSPICIOUS}, null, rating) as vote"
    )


def _with_null_vote(counted: DataFrame) -> DataFrame:
    return counted.selectExpr("movie_id", "rating", "double(null) as vote")


def _vet_hot_user_ratings(counted: DataFrame) -> DataFrame:
    """Vet hot users' ratings. The rows aggregate to the same totals as those of :func:`_vet_partitioned_ratings`."""
    counted = materialize(counted, "busy")
    suspicious_users = _flag_hot_users(counted, STREAK, STREAK_SECONDS).filter(
        IS_SUSPICIOUS
    )
    votes = get_latest_ratings(
        lookup(
            counted, materialize(suspicious_users, "suspects"), "user_id", "left_anti"
        )
    )
    return _with_null_vote(counted).union(votes.select("movie_id", lit(None), "rating"))


def vetted_movie_stats(ratings: DataFrame) -> DataFrame:
    """Return each rated movie's raw mean, its manipulation-resistant mean and the ``shift`` between them.

    The vetted mean uses only each user's latest rating of the movie and excludes :func:`suspicious_raters`.
    """
    valid_ratings = filter_valid_ratings(ratings, "movie_id")
    vetted = transform_per_user(
        valid_ratings,
        _vet_partitioned_ratings,
        for_busy=_vet_hot_user_ratings,
        probe=ratings,
    )
    per_movie = vetted.union(
        _with_null_vote(valid_ratings.filter(isnull("user_id")))
    ).groupBy("movie_id")
    stats = per_movie.agg(
        F.count("rating").alias("rating_count"),
        exact_mean(col("rating")).alias("avg_rating"),
        F.count("vote").alias("vetted_count"),
        exact_mean(col("vote")).alias("vetted_avg"),
    )
    return stats.withColumn("shift", col("vetted_avg") - col("avg_rating"))
