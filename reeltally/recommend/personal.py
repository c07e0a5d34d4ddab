"""Personalized recommendations of unseen movies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if

from reeltally.functions.scores import MIN_RATINGS, avg_rating
from reeltally.operators.cooccurrence import shared_raters
from reeltally.operators.dimensions import user_demographics
from reeltally.operators.joins import prefilter_by_keys
from reeltally.operators.ranking import best_rated_first, add_group_row_number
from reeltally.operators.ratings import (
    USER_MOVIE_KEY,
    filter_valid_ratings,
    viewing_history,
)
from reeltally.operators.unseen import first_unseen
from reeltally.operators.users import materialize_user_history
from reeltally.operators.voting import ballots_from, best_voted
from reeltally.plans.audiences import AUDIENCE, audience_movie_totals
from reeltally.scratch import materialize

# Extra top-ranked candidates to keep beyond the requested count. Affects performance only, not results.
SPARE_PLACES = 256


def also_liked_recommendations(
    ratings: DataFrame,
    *,
    count: int = 10,
    neighbours: int = 20,
    min_common: int = MIN_RATINGS
) -> DataFrame:
    """Recommend the unseen movies most often liked together with each user's liked movies.

    Each liked movie votes for its nearest ``neighbours``, weighted by the number of users who like both.
    """
    history = materialize_user_history(
        ratings, viewing_history, likes=count_if("liked")
    )
    history = history.withColumn("weight", col("liked").cast("double"))
    cooccurrences = shared_raters(
        history.filter("liked").withColumn("history_size", col("likes")), min_common
    )
    related = cooccurrences.select(
        "movie_id",
        col("other_movie_id").alias("candidate"),
        col("common").alias("strength"),
    )
    recommendations = best_voted(
        history, materialize(ballots_from(related, neighbours), "ballots"), count
    )
    return recommendations.withColumn("score", col("score").cast("bigint"))


def _with_history_size(members: DataFrame, seen: DataFrame) -> DataFrame:
    history_sizes = seen.groupBy("user_id").agg(F.count("*").alias("history_size"))
    return materialize(
        members.join(history_sizes, "user_id", "left").fillna(0), "sized_members"
    )


def _unseen_in_audience(
    members: DataFrame, ranking: DataFrame, seen: DataFrame, count: int
) -> DataFrame:
    """Apply :func:`first_unseen` per audience, without shuffling ratings that can't affect the result.

    For users with at most ``SPARE_PLACES`` ratings of top-ranked movies, those movies provide enough candidates
    regardless of their other ratings. Only the remaining heavy users need their full history and the full ranking.
    """
    top_ranked = materialize(
        ranking.filter(col("rank") <= SPARE_PLACES + count), "head"
    )
    # There is one top-N list per gender and age band, so the broadcast size is bounded.
    seen_in_top = materialize(
        seen.join(broadcast(top_ranked.select("movie_id")), "movie_id", "left_semi"),
        "seen",
    )
    member_activity = _with_history_size(members, seen_in_top)
    is_heavy_user = col("history_size") > SPARE_PLACES
    recommendations = first_unseen(
        member_activity.filter(~is_heavy_user), top_ranked, seen_in_top, count, AUDIENCE
    )
    heavy_users = member_activity.filter(is_heavy_user).drop("history_size")
    if heavy_users.isEmpty():
        return recommendations
    history = materialize(prefilter_by_keys(seen, heavy_users, "user_id"), "history")
    return recommendations.unionByName(
        first_unseen(
            _with_history_size(heavy_users, history), ranking, history, count, AUDIENCE
        )
    )


def audience_recommendations(
    ratings: DataFrame,
    *,
    users: DataFrame,
    count: int = 5,
    min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Recommend their audience's top-rated unseen movies to each user with a gender and age, including non-raters."""
    members = materialize(user_demographics(users).dropna(), "members")
    stats = audience_movie_totals(ratings, members).filter(
        col("rating_count") >= min_ratings
    )
    # Materialize first: ranking samples its input before sorting, which would run the aggregation twice.
    means = materialize(stats.select(*AUDIENCE, "movie_id", avg_rating()), "means")
    ranking = add_group_row_number(means, AUDIENCE, best_rated_first(), "rank")
    recommendations = _unseen_in_audience(
        members,
        ranking,
        filter_valid_ratings(ratings, *USER_MOVIE_KEY).select(*USER_MOVIE_KEY),
        count,
    )
    return recommendations.select(
        "user_id", "place", "movie_id", col("avg_rating").alias("audience_avg")
    )
