"""Audience recommendations are complete however many top movies a user has rated, and shuffle the ratings once."""

import pytest

from reeltally.equivalent_sql import get_sql_statement
from reeltally.recommend import personal, queries
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import NAN, rating_row, table
from tests.measuring import measured


@pytest.mark.parametrize("spare", [0, 3, 20])
def test_candidate_limit_does_not_affect_recommendations(
    spark, folders, monkeypatch, spare
):
    monkeypatch.setattr(personal, "SPARE_PLACES", spare)
    recommendations = queries.audience_recommendations(spark, folders["awkward"])
    assert_matches_sql(
        recommendations,
        get_sql_statement("audience_recommendations"),
        folders["awkward"],
    )


def test_recommends_beyond_top_candidates_with_nulls_and_duplicates(spark):
    buffer_size = personal.SPARE_PLACES
    movies = [f"m{rank:04d}" for rank in range(buffer_size + 20)]
    movies_by_user = {
        "nothing": [],
        "just fits": movies[:buffer_size],
        "one too many": movies[: buffer_size + 1],
        "repeats": movies[:1] * (buffer_size + 1),
        "nearly all": movies[:-2],
        "everything": movies,
    }
    ratings = [
        rating_row(user, movie, 4.0)
        for user, rated_movies in movies_by_user.items()
        for movie in rated_movies
    ]
    ratings += [rating_row("nothing", movies[0], NAN), rating_row("nothing", None, 1.0)]
    ratings += [
        rating_row(user, movie, 1.0)
        for user in (None, "unlisted", "ageless")
        for movie in movies
    ]
    users = [
        *((user, "F", 30) for user in movies_by_user),
        ("repeats", "F", 30),
        ("ageless", "F"),
        (None, "F", 30),
    ]
    recommendations = personal.audience_recommendations(
        table(spark, "ratings", ratings),
        users=table(spark, "users", users),
        min_ratings=1,
    )
    expected = [
        (user, rank, movie, 4.0)
        for user, rated_movies in movies_by_user.items()
        for rank, movie in enumerate(sorted(set(movies) - set(rated_movies))[:5], 1)
    ]
    assert_rows(recommendations, expected)


def test_ratings_are_shuffled_once_except_for_hot_users(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_ratings = 200_000
    ratings = spark.range(num_ratings).selectExpr(
        "if(id % 5 = 0, '0', string(id % 997)) as user_id",
        "string(pmod(hash(id), 4000)) as movie_id",
        "1d + pmod(hash(-id), 5) as rating",
    )
    users = spark.range(997).selectExpr(
        "string(id) as user_id", "'F' as gender", "30 as age"
    )
    with measured(spark) as metrics:
        assert (
            len(
                personal.audience_recommendations(ratings, users=users)
                .filter("user_id != '0'")
                .collect()
            )
            == 996 * 5
        )
    assert metrics.shuffled_rows < 2 * num_ratings
