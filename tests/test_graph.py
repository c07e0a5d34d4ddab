"""Test graph algorithm invariants and the data layouts used only for large graphs."""

import random
from itertools import combinations

import numpy as np
import pytest
from reeltally.graph import lookalikes, queries
from reeltally.graph.communities import movie_communities
from reeltally.graph.components import connected_components
from reeltally.graph.core import dense_rating_core
from tests.comparing import assert_rows, query_result_arrays, rows_of
from tests.made_up import rating_row, table
from tests.measuring import measured


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_biases_satisfy_normal_equations(spark, folders, folder):
    sql = """
        WITH sides AS (
            SELECT unnest(['movie', 'user']) AS kind, unnest([movie_id, user_id]) AS id,
                   rating - avg(rating) OVER () - unnest([u.bias, m.bias]) AS rest, avg(rating) OVER () AS mean
            FROM by_both
            LEFT JOIN result m ON m.kind = 'movie' AND m.id = movie_id
            LEFT JOIN result u ON u.kind = 'user' AND u.id = user_id)
        FROM (SELECT kind, id, mean, count(*) AS n, sum(rest) / (count(*) + 5) AS wanted FROM sides GROUP BY ALL)
        FULL JOIN result USING (kind, id)"""
    fit = query_result_arrays(
        queries.movie_rater_bias_fit(spark, folders[folder]), sql, folders[folder]
    )
    assert np.all(fit.rating_count == fit.n) and fit.global_mean == pytest.approx(
        fit.mean
    )
    assert abs(fit.bias - fit.wanted).max() <= 0.001


def test_connected_components_merge_long_chains_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    edges = (
        spark.range(3_000)
        .filter("id <> 999")
        .repartition(4)
        .selectExpr("id as a", "id + 1 as b")
    )
    assert_rows(
        connected_components(edges).groupBy("leader").count().drop("leader"),
        [(1_000,), (2_001,)],
    )


def test_k_core_prunes_until_convergence(spark):
    core_ratings = [
        rating_row(user, movie, 4.0) for user in "ab" for movie in ("0", "x")
    ]
    chain_ratings = [
        rating_row(f"tail{i}", i + offset, 1.0)
        for i in range(7)
        for offset in (0, 1, 1)
    ]
    result = dense_rating_core(
        table(spark, "ratings", core_ratings + chain_ratings), minimum=2
    )
    assert_rows(result, [("0", 2, 2, 4.0), ("x", 2, 2, 4.0)])


def test_pruning_a_chain_shuffles_only_its_edges(spark):
    core_ratings = [
        rating_row(f"u{user}", f"m{(user + offset) % 2_000}", 4.0)
        for user in range(2_000)
        for offset in range(5)
    ]

    def count_shuffled_rows(chain_length: int) -> int:
        chain_ratings = [
            rating_row(user, user + offset, 1.0)
            for user in range(chain_length)
            for offset in range(5)
        ]
        with measured(spark) as metrics:
            assert (
                dense_rating_core(
                    table(spark, "ratings", core_ratings + chain_ratings)
                ).count()
                == 2_000
            )
        return metrics.shuffled_rows

    assert 0 < count_shuffled_rows(60) - count_shuffled_rows(1) < 2_000


def test_communities_match_audiences_despite_movie_rated_by_all_users(spark):
    rng = random.Random(1)
    communities = {
        community: [f"{community}{i}" for i in range(12)] for community in "abc"
    }
    ratings = [
        rating_row(f"{community}-fan{user}", movie, 3.0)
        for community, movies in communities.items()
        for user in range(60)
        for movie in (
            "hit",
            *rng.sample(movies, 7),
            rng.choice(communities[rng.choice("abc")]),
        )
    ]
    result = (
        movie_communities(table(spark, "ratings", ratings))
        .filter("movie_id <> 'hit'")
        .collect()
    )
    assert (
        len({(row.movie_id[0], row.community_id) for row in result})
        == len({row.community_id for row in result})
        == 3
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.7, 1.0])
def test_lookalikes_match_brute_force(spark, monkeypatch, min_similarity):
    monkeypatch.setattr(lookalikes, "SLICE_ROWS", 4)
    rng = random.Random(2)
    base_histories = [rng.sample(range(30), rng.randrange(2, 16)) for _ in range(8)]
    movie_sets = {
        f"u{user}": {
            *rng.choice(base_histories),
            *rng.sample(range(30), rng.randrange(4)),
        }
        for user in range(90)
    }
    movie_sets |= {f"copy{user}": set(base_histories[0]) for user in range(12)}
    expected = [
        (a, b, len(movie_sets[a] & movie_sets[b]), similarity)
        for a, b in combinations(
            sorted(user for user in movie_sets if len(movie_sets[user]) >= 3), 2
        )
        if (
            similarity := len(movie_sets[a] & movie_sets[b])
            / len(movie_sets[a] | movie_sets[b])
        )
        >= min_similarity
    ]
    ratings = table(
        spark,
        "ratings",
        [
            rating_row(user, movie, 3.0)
            for user, movies in movie_sets.items()
            for movie in movies
        ],
    )
    assert_rows(
        lookalikes.lookalike_raters(
            ratings, min_similarity=min_similarity, min_movies=3
        ),
        expected,
    )


def test_lookalikes_match_brute_force_for_long_histories_of_varying_length(spark):
    rng = random.Random(3)
    movie_sets = {
        f"u{size:03}": set(rng.sample(range(size + size // 6), size))
        for size in range(10, 200, 2)
    }
    expected = [
        (a, b, len(movie_sets[a] & movie_sets[b]), similarity)
        for a, b in combinations(movie_sets, 2)
        if (
            similarity := len(movie_sets[a] & movie_sets[b])
            / len(movie_sets[a] | movie_sets[b])
        )
        >= 0.7
    ]
    ratings = table(
        spark,
        "ratings",
        [
            rating_row(user, movie, 3.0)
            for user, movies in movie_sets.items()
            for movie in movies
        ],
    )
    assert_rows(lookalikes.lookalike_raters(ratings), expected)


def test_hash_collisions_are_not_treated_as_duplicate_sets(spark):
    first = "1 2 5 9 15 19 21 22 23 24 27 32 37 39 40 42 43 44 46 48 49 50 53 54 56 57 58 60 62 66 67"
    second = "69 71 74 76 77 78 82 83 86 87 90 92 93 94 96 97 103 104 105 109 111 113 114 115 117 119 121"
    second += " 123 125 127 129"
    movie_sets = {"a": first, "b": second, "c": second}
    ratings = table(
        spark,
        "ratings",
        [
            rating_row(user, movie, 3.0)
            for user in movie_sets
            for movie in movie_sets[user].split()
        ],
    )
    assert (
        ratings.groupBy("user_id")
        .agg(lookalikes._set_hash())
        .drop("user_id")
        .distinct()
        .count()
        == 1
    )
    assert_rows(lookalikes.lookalike_raters(ratings), [("b", "c", 31, 1.0)])


def test_avoids_pair_explosion_when_many_users_rate_few_movies(spark):
    rng = random.Random(4)
    ratings = [
        rating_row(user, movie, 3.0)
        for user in range(2_000)
        for movie in rng.sample(range(60), 10)
    ]
    with measured(spark) as metrics:
        lookalikes.lookalike_raters(table(spark, "ratings", ratings)).count()
    assert metrics.shuffled_rows < 30 * len(ratings)


def test_signatures_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    signatures = spark.range(9_000).selectExpr(
        "id as set", "10 as size", "id % 8990 signature", "true as as_smaller"
    )
    with measured(spark) as metrics:
        assert lookalikes._join_on_signatures(signatures).count() == 40
    assert metrics.shuffled_rows < 10_000
