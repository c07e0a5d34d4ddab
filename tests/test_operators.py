"""Test shared operators against brute-force results, with size thresholds lowered to cover every code path."""

import random

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from reeltally.operators import users
from reeltally.operators.dimensions import catalog, explode_genres, deduplicate_by_key
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import add_global_row_number, add_group_row_number
from reeltally.operators.ratings import rated_pairs
from tests.comparing import assert_rows, rows_of
from tests.made_up import EDGE_CASE_IDS, make_df, table

MOVIES = [*map(str, range(25)), *EDGE_CASE_IDS]


@pytest.fixture(scope="module")
def histories() -> dict[str, dict[str, float]]:
    """Generate synthetic weights by user and movie. Six users rated nearly every movie, and all rated movie 7."""
    rng = random.Random(3)
    sizes = [len(MOVIES) - num_omitted for num_omitted in range(6)] + [
        rng.randrange(10) for _ in range(70)
    ]
    return {
        f"u{user}": {
            movie: float(rng.randrange(4)) for movie in ["7", *rng.sample(MOVIES, size)]
        }
        for user, size in enumerate(sizes)
    }


@pytest.fixture(scope="module")
def entries(spark, histories):
    user_ids, movie_ids, weights = zip(
        *(
            (user, *item)
            for user, history in histories.items()
            for item in history.items()
        )
    )
    return users.materialize_user_history(
        make_df(spark, user_id=user_ids, movie_id=movie_ids, weight=weights),
        lambda pairs: pairs,
    )


def test_catalog_keeps_max_row_per_key(spark):
    movies = [
        ("1", "A", ["x"]),
        ("1", "A", ["x", None]),
        ("1", None, ["z"]),
        ("2", None, None),
        (None, "B", []),
    ]
    assert_rows(
        catalog(table(spark, "movies", movies * 2)),
        [("1", "A", ["x", None]), ("2", None, None)],
    )


def test_deduplication_prioritizes_order_by_columns(spark):
    df = make_df(spark, id=[1, 1], name=["z", "a"], edition=[1, 2])
    assert_rows(deduplicate_by_key(df, "id", order_by=["edition"]), [(1, "a", 2)])


@pytest.mark.parametrize(("distinct", "expected"), [(False, "aAa"), (True, "aA")])
def test_explode_genres_drops_null_and_empty_values(spark, distinct, expected):
    movies = table(
        spark, "movies", [("1", "", ["a", None, "A", "", "a"]), ("2", "", None)]
    )
    assert_rows(explode_genres(movies, distinct=distinct).select("genre"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    fact_df = make_df(spark, id=["7", "7", "007", None], n=range(4))
    dim_df = make_df(spark, id=["7", "8", None], name="abc")
    assert_rows(
        lookup(fact_df, dim_df, "id", how), rows_of(fact_df.join(dim_df, "id", how))
    )


def test_rows_are_numbered_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    df = spark.range(500).withColumn("hot", col("id") >= 20)
    assert_rows(
        add_global_row_number(df, [desc("id")]).drop("hot"),
        [(n, 500 - n) for n in range(500)],
    )
    per_group = add_group_row_number(df, ["hot"], ["id"]).drop("hot")
    assert_rows(per_group, [(n, n - 19 if n >= 20 else n + 1) for n in range(500)])


def test_hot_user_spans_partitions_and_is_fully_counted(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ratings = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, 'busy', string(id % 300)) as user_id",
        "string(id) as movie_id",
        "4d as rating",
    )
    assert users.find_hot_users(ratings) == ["busy"]
    user_partitions = (
        users.transform_per_user(ratings, rated_pairs)
        .select("user_id", spark_partition_id())
        .distinct()
    )
    assert_rows(
        user_partitions.groupBy("user_id").count().filter("count > 1"), [("busy", 3)]
    )
    size_counts = (
        users.materialize_user_history(ratings, rated_pairs)
        .groupBy("history_size")
        .count()
    )
    assert_rows(size_counts, [(50_000, 50_000), (500, 100_000)])
