"""Check that task sizes stay bounded when there are many ratings and the session has few shuffle partitions."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reeltally.models.segments import build_genre_profiles
from reeltally.operators import layout
from reeltally.registry import all_queries
from reeltally.sketches import reach
from reeltally.sources.tables import read_tables, table_path
from tests.measuring import measured

RATING_COUNT = 120_000


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    """Return a directory of synthetic tables, skewed so that one movie has a third of the ratings."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    ratings = spark.range(RATING_COUNT).selectExpr(
        "string(id % 5003) as user_id",
        "string(if(id % 3 = 0, 0, pmod(hash(id), 200))) as movie_id",
        "3d + pmod(hash(-id), 3) as rating",
        "timestamp_seconds(id * 900) as rated_at",
        "1 as batch_no",
    )
    movies = spark.range(200).selectExpr(
        "string(id) as movie_id", "array(string(id % 9), 'Drama') as genres"
    )
    users = spark.range(5_003).selectExpr(
        "string(id) as user_id", "'F' as gender", "int(id % 70) as age"
    )
    for name, df in {"ratings": ratings, "movies": movies, "users": users}.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


@pytest.fixture
def run(spark, data, configure, monkeypatch):
    """Return a function that runs a query with auto-broadcast disabled and returns its metrics and final ``plan``."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )
    monkeypatch.setattr(layout, "ROWS_PER_TASK", RATING_COUNT // 10)

    def run_query(name: str):
        with measured(spark) as metrics:
            result = all_queries()[name](spark, data)
            result.collect()
        metrics.plan = (
            result._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )
        return metrics

    return run_query


def max_user_partitions(plan: str) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\(user_id#[^)]*, (\d+)\)", plan)),
        default=0,
    )


def test_vetted_movie_stats_task_size_is_bounded(run):
    metrics = run("vetted_movie_stats")
    assert (
        metrics.task_rows < RATING_COUNT / 7 and max_user_partitions(metrics.plan) >= 8
    )


def test_suspicious_raters_task_size_is_bounded(run):
    assert run("suspicious_raters").task_rows < RATING_COUNT / 7


@pytest.mark.usefixtures("run")
def test_genre_profiles_task_size_is_bounded(spark, data):
    plan = (
        build_genre_profiles(**read_tables(spark, data, "ratings", "movies"))
        ._jdf.queryExecution()
        .simpleString()
    )
    assert "SortMergeJoin [movie_id" not in plan and max_user_partitions(plan) >= 8


def test_repartition_by_chunk_limits_chunks_per_partition(spark):
    partitioned_df = layout.repartition_by_chunk(
        spark.range(100).selectExpr("int(id) as piece"), "piece", 100
    )
    assert (
        max(
            row["count"]
            for row in partitioned_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 4
    )


def test_explode_rating_genres_avoids_sort_merge_join(spark, data, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        }
    )
    plan = (
        reach._explode_rating_genres(**read_tables(spark, data, "ratings", "movies"))
        ._jdf.queryExecution()
        .simpleString()
    )
    assert "SortMergeJoin" not in plan


def test_monthly_genre_sketches_task_size_is_bounded(spark, data, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_TASK", RATING_COUNT // 10)
    sketches = reach.monthly_genre_sketches(
        **read_tables(spark, data, "ratings", "movies")
    )
    assert max_user_partitions(sketches._jdf.queryExecution().simpleString()) >= 8


def test_suggest_movie_genres_task_size_is_bounded(run):
    assert max_user_partitions(run("suggest_movie_genres").plan) >= 8
