"""Test analysis options and the physical plan properties that keep the queries fast at scale."""

import re

import pytest
from pyspark.sql.functions import col
from reeltally.operators.ranking import top_per_group
from reeltally.plans import queries
from reeltally.plans.movies import movie_rating_stats
from reeltally.registry import all_queries
from reeltally.sources.parsing import read_ratings
from tests.made_up import rating_row, table, write_text

ANALYSES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_python_udfs_or_cross_joins(
    spark, folders, configure, plan_of, name
):
    configure(NO_BROADCAST)
    plan = plan_of(getattr(queries, name)(spark, folders["small"]))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_movie_stats_use_column_pruning_pushdown_and_partial_aggregation(
    spark, folders, plan_of
):
    plan = plan_of(queries.movie_rating_stats(spark, folders["small"]))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "movie_id:string,rating:double",
        "movie_id:string,title:string",
    ]
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(rating", plan)
    assert (
        len(re.findall(r"Exchange .*\n.*partial_", plan)) == plan.count("Exchange") == 2
    )


def test_top_rated_movie_avoids_global_sort(spark, folders, plan_of):
    plan = plan_of(queries.top_rated_movie(spark, folders["small"]))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    ("name", "passes"), [("suspicious_raters", 1), ("vetted_movie_stats", 2)]
)
def test_suspicious_rater_detection_shuffles_by_user_once(
    spark, folders, configure, plan_of, name, passes
):
    configure(NO_BROADCAST)
    plan = plan_of(getattr(queries, name)(spark, folders["small"]))
    assert plan.count("FileScan") == plan.count("Exchange") == passes
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_per_group(
            spark.range(9).withColumn("group", col("id") % 2), ["group"], ["id"], 3
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_rating_lines_are_split_and_parsed_once(spark, tmp_path, plan_of):
    ratings = read_ratings(spark, write_text(tmp_path / "ratings.txt", ["1,2,3,4"]))
    plan = plan_of(
        movie_rating_stats(ratings, movies=table(spark, "movies", [("2", "A")]))
    )
    assert plan.count("split(") == plan.count("RLIKE(") == 1
