"""Check the boundary conditions of each analysis against hand-computed results."""

import sys
from datetime import date

from pyspark.sql.functions import col
from reeltally.plans.movies import (
    catalog_long_tail,
    movie_rating_spread,
    movie_rating_stats,
    top_rated_movie,
)
from reeltally.plans.raters import suspicious_raters, vetted_movie_stats
from reeltally.plans.trends import monthly_movie_chart, rating_bursts
from reeltally.quality.tables import batch_score_drift, report_exclusions
from tests.comparing import assert_rows
from tests.made_up import SECONDS_PER_DAY, NAN, rating_row, table


def test_extreme_scores_do_not_overflow_or_distort_top_movie(spark):
    scores = {
        "huge": [1e305],
        "largest": [sys.float_info.max] * 4,
        "even": [1e305, -1e305, 1, 1, 1],
        "best": [5] * 5,
    }
    ratings = table(
        spark,
        "ratings",
        [
            rating_row(1, movie, float(score))
            for movie in scores
            for score in scores[movie]
        ],
    )
    tables = {"ratings": ratings.coalesce(1), "movies": table(spark, "movies", [])}
    expected_means = [
        ("huge", 1e305),
        ("largest", sys.float_info.max),
        ("even", 0.6),
        ("best", 5.0),
    ]
    assert_rows(
        movie_rating_stats(**tables).select("movie_id", "avg_rating"), expected_means
    )
    assert top_rated_movie(**tables).first().movie_id == "best"


def test_suspicious_rater_flags_trigger_at_exact_thresholds(spark):
    def make_alternating_ratings(user: str, time_offsets: list) -> list[tuple]:
        return [
            rating_row(user, n, 1.0 + n % 2, offset)
            for n, offset in enumerate(time_offsets)
        ]

    ratings = [
        *make_alternating_ratings("in 60 s", [0] * 9 + [60]),
        *make_alternating_ratings("in 61 s", [0] * 9 + [61]),
        *make_alternating_ratings("one undated", [0] * 9 + [None]),
        *(
            rating_row("9 of 10 alike", n, 5.0 if n else 1.0, n * SECONDS_PER_DAY)
            for n in range(10)
        ),
        *(
            rating_row("9 of 11 alike", n, 5.0 if n > 1 else 1.0, n * SECONDS_PER_DAY)
            for n in range(11)
        ),
        *(
            rating_row("10 votes", "a", 1.0 + n % 2, n * SECONDS_PER_DAY)
            for n in range(10)
        ),
        *(rating_row("9 votes", "a", 1.0 if n else NAN) for n in range(10)),
    ]
    expected_flags = [
        ("in 60 s", False, True, False),
        ("9 of 10 alike", True, False, False),
        ("10 votes", False, False, True),
    ]
    assert_rows(
        suspicious_raters(table(spark, "ratings", ratings)),
        [(user, 10, *flags) for user, *flags in expected_flags],
    )


def test_vetted_stats_exclude_spam_superseded_and_anonymous_ratings(spark):
    ratings = [
        *[rating_row("flood", "a", 5.0)] * 10,
        rating_row("flood", "b", 4.0),
        rating_row("fair", "a", 4.0, None),
        rating_row("fair", "a", 2.0, 0),
        rating_row("other", "a", 3.0),
        rating_row(None, "a", 4.0),
    ]
    expected = [("a", 14, 4.5, 2, 2.5, -2.0), ("b", 1, 4.0, 0, None, None)]
    assert_rows(vetted_movie_stats(table(spark, "ratings", ratings)), expected)


def test_burst_requires_twenty_ratings_and_over_five_times_prior_rate(spark):
    prior_activity = {
        "at the rate": (112, 1),
        "above it": (111, 1),
        "long ago": (500, 0),
    }
    ratings = [
        rating_row(1, movie, 2.0, day * SECONDS_PER_DAY)
        for movie, (count, day) in prior_activity.items()
        for _ in range(count)
    ]
    ratings += [
        rating_row(1, movie, 4.0, 30 * SECONDS_PER_DAY - 1) for movie in prior_activity
    ] * 20 + [rating_row(1, "few", 4.0, 29 * SECONDS_PER_DAY)] * 19
    bursts = rating_bursts(table(spark, "ratings", ratings))
    day = date(2023, 1, 31)
    expected = [
        ("above it", day, 20, 4.0, 111, 2.0),
        ("long ago", day, 20, 4.0, 0, None),
    ]
    assert_rows(bursts.filter(col("rating_day") == day), expected)


def test_chart_reports_previous_rank_outside_top_twenty_but_not_across_month_gaps(
    spark,
):
    january = [rating_row(1, f"m{n:02}", 3.0) for n in range(1, 26)] + [
        rating_row(1, "m25", 3.0)
    ] * 3
    february = [
        rating_row(1, "m25", 3.0, 30 * SECONDS_PER_DAY),
        rating_row(2, "m25", 3.0, 30 * SECONDS_PER_DAY),
        rating_row(1, "new", 3.0, 30 * SECONDS_PER_DAY),
    ]
    ratings = table(
        spark,
        "ratings",
        [*january, *february, rating_row(1, "m25", 3.0, 100 * SECONDS_PER_DAY)],
    )
    chart = monthly_movie_chart(
        ratings, movies=table(spark, "movies", [("m25", "Riser")])
    )
    expected = [("2023-01", n, f"m{n:02}", None, 1, None) for n in range(1, 21)] + [
        ("2023-02", 1, "m25", "Riser", 2, 25),
        ("2023-02", 2, "new", None, 1, None),
        ("2023-04", 1, "m25", "Riser", 1, None),
    ]
    assert_rows(chart, expected)


def test_long_tail_distributes_small_catalog_across_twenty_buckets(spark):
    ratings = (
        [rating_row(1, "9", 2.0), rating_row(1, "10", 4.0)] * 5
        + [rating_row(1, "rare", 1.0)] * 2
        + [rating_row(1, "?", 5.0)]
    )
    movies = table(
        spark, "movies", [("9",), ("9",), ("10",), ("rare",), ("unrated",), (None,)]
    )
    expected = [
        (1, 1, 1, 5, 4.0, 5 / 12),
        (6, 1, 1, 5, 2.0, 10 / 12),
        (11, 1, 0, 2, 1.0, 1),
        (16, 1, 0, 0, None, 1),
    ]
    assert_rows(
        catalog_long_tail(table(spark, "ratings", ratings), movies=movies), expected
    )


def test_quartiles_use_linear_interpolation(spark):
    scores = {"spread": [5.0, 2.0, 1.0, 4.0], "single": [3.0], "equal": [4.1] * 3}
    ratings = table(
        spark,
        "ratings",
        [rating_row(1, movie, score) for movie in scores for score in scores[movie]],
    )
    expected = [
        ("spread", 4, (10 / 3) ** 0.5, 1.75, 3.0, 4.25, 0.5, 0.5),
        ("single", 1, None, 3.0, 3.0, 3.0, 0, 0),
        ("equal", 3, 0, 4.1, 4.1, 4.1, 0, 1),
    ]
    assert_rows(movie_rating_spread(ratings), expected)


def test_quartiles_for_hot_key_with_distinct_scores_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    ratings = [rating_row(1, "hit", step / 200) for step in range(1_001)] + [
        rating_row(1, movie, 3.0) for movie in "az"
    ]
    hot_key_row = (
        "hit",
        1_001,
        (1_001 * 1_002 / 12) ** 0.5 / 200,
        1.25,
        2.5,
        3.75,
        401 / 1_001,
        201 / 1_001,
    )
    expected = [hot_key_row, *((movie, 1, None, 3.0, 3.0, 3.0, 0, 0) for movie in "az")]
    assert_rows(movie_rating_spread(table(spark, "ratings", ratings)), expected)


def test_every_rating_has_one_outcome_per_breakdown(spark):
    ratings = [
        rating_row(1, "a", 1.0),
        rating_row(2, "bare", 2.0),
        rating_row(None, "?", 3.0),
        rating_row(1, None, 4.0),
    ]
    outcomes = report_exclusions(
        table(spark, "ratings", [*ratings, rating_row(None, None, NAN)]),
        movies=table(spark, "movies", [("a", "A", ["War"]), ("bare", "B", [""])]),
        users=table(spark, "users", [("1", "m", 30), ("2", "X", None)]),
    )
    expected = [
        ("movie", "counted", 3, 2.0),
        *(
            (breakdown, "counted", 1, 1.0)
            for breakdown in ("genre", "gender", "age_band")
        ),
        ("genre", "no_genre", 1, 2.0),
        ("gender", "other_gender", 1, 2.0),
        ("age_band", "no_age", 1, 2.0),
        *((breakdown, "unknown_movie", 1, 3.0) for breakdown in ("genre", "age_band")),
        ("gender", "unknown_user", 1, 3.0),
    ]
    for breakdown in ("movie", "genre", "gender", "age_band"):
        expected += [
            (breakdown, "bad_rating", 1, None),
            (breakdown, "no_movie", 1, 4.0),
        ]
    assert_rows(outcomes, expected)


def test_drift_compares_each_batch_with_all_previous_batches(spark):
    batches = {1: [1.0, 3.0], 2: [3.0, 5.0], 4: [1.25, 3.25, 3.25, 5.25]}
    ratings = table(
        spark,
        "ratings",
        [
            rating_row(1, 1, score, batch_no=batch_no)
            for batch_no in batches
            for score in batches[batch_no]
        ],
    )
    assert_rows(
        batch_score_drift(ratings),
        [(1, 2, 2.0, None, None), (2, 2, 4.0, 2.0, 0.5), (4, 4, 3.25, 0.25, 0.0)],
    )
