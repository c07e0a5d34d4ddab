"""Tests for versioned tables and intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reeltally import scratch
from reeltally.concurrency import run_concurrently
from reeltally.sinks.versioned import AppendTable, KeyedTable
from tests.comparing import assert_rows
from tests.made_up import make_df
from tests.measuring import measured
from tests.stopping import stopped_at_write

SCHEMA = "key string, total bigint"


def make_keyed_table(spark, path, **options) -> KeyedTable:
    return KeyedTable(spark, str(path), SCHEMA, keys=["key"], **options)


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/odd [name]", SCHEMA, partition_by=["key"])
    assert_rows(table.read(), [])
    for version in (0, 1, 1):
        table.append(
            make_df(spark, key=["007", "7"], total=[version, version]), version
        )
    assert_rows(table.read(), [("007", 0), ("7", 0), ("007", 1), ("7", 1)])
    assert_rows(table.read(before=1), [("007", 0), ("7", 0)])


def test_read_applies_upserts_and_deletes_to_snapshot(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.replace(make_df(spark, key="abc", total=[1, 2, 3]))
    table.upsert(
        make_df(spark, key="abd", total=[0, 20, 4], deleted=[True, False, False])
    )
    table.upsert(make_df(spark, key="ad", total=[10, 0], deleted=[False, True]))
    assert_rows(table.read(), [("a", 10), ("b", 20), ("c", 3)])
    assert_rows(table.read(before=2), [("b", 20), ("c", 3), ("d", 4)])
    assert_rows(table.read(matching=make_df(spark, key="ccdb")), [("b", 20), ("c", 3)])


def test_read_unreconciled_returns_latest_snapshot_and_later_upserts(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.replace(make_df(spark, key="z", total=[9]))
    table.replace(make_df(spark, key="ab", total=[1, 2]))
    table.upsert(make_df(spark, key="ab", total=[0, 20], deleted=[True, False]))
    assert_rows(table.read_unreconciled(), [("a", 1), ("b", 2), ("b", 20)])


def test_read_ignores_uncommitted_write(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    table.replace(make_df(spark, key="a", total=[1]))
    with stopped_at_write(1, committed=False):
        table.upsert(make_df(spark, key="ab", total=[2, 2]))
    assert len(list(tmp_path.glob("commit=*"))) == 2
    assert_rows(table.read(), [("a", 1)])


def test_small_upsert_writes_one_file_regardless_of_shuffle_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "200"})
    table = make_keyed_table(spark, tmp_path)
    counts = (
        spark.range(2_000)
        .selectExpr("string(id div 2) as key")
        .groupBy("key")
        .count()
        .toDF("key", "total")
    )
    for version in (0, 1):
        table.accumulate(counts, version)
    assert len(list(tmp_path.rglob("part-*"))) == 2


def test_pruning_bounds_history_and_preserves_commits_from_other_runs(spark, tmp_path):
    make_keyed_table(spark, tmp_path).accumulate(make_df(spark, key="a", total=[1]), 0)
    table = make_keyed_table(spark, tmp_path, compact_after=2, prune=True)
    for version in (1, 2, 3, 4, 5, 6, 6):
        table.accumulate(make_df(spark, key="ab", total=[1, version]), version)
    assert_rows(table.read(), [("a", 7), ("b", 21)])
    assert_rows(table.read(before=6), [("a", 6), ("b", 15)])
    assert [commit.version for commit in table.commits()] == [0, 4, 5, 6, 6]
    assert [commit.version for commit in table.superseded()] == [0]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    paths_before = set(Path(scratch.get_shared_root(spark)).iterdir())
    with scratch.scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: scratch.materialize(outer_df)])
        assert_rows(scoped_df, [(0,)])
    assert set(Path(scratch.get_shared_root(spark)).iterdir()) == paths_before
    assert_rows(outer_df, [(0,)])


def test_materialize_writes_partitions_without_sorting(spark):
    with measured(spark) as metrics:
        partitioned_df = scratch.materialize(
            spark.range(100).selectExpr("id", "id % 3 = 0 as flag"), split_by="flag"
        )
    assert metrics.task_memory == 0 and partitioned_df.filter("flag").count() == 34


def test_append_moves_only_files_owned_by_current_scope(spark, tmp_path):
    df = spark.range(4).selectExpr("id", "id < 2 as flag")
    table = AppendTable(spark, f"{tmp_path}/table", "id bigint")
    outer_df = scratch.materialize(df, split_by="flag")
    with scratch.scope(spark):
        for partitioned_df in (outer_df, scratch.materialize(df, split_by="flag")):
            table.append(partitioned_df.filter("flag"), part="flag=true")
    assert_rows(table.read(), [(0,), (1,)] * 2)
    assert len(outer_df.collect()) == 4


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_retains_last_two_checkpoints(spark):
    state = scratch.IterationState(spark, "doubling")
    df = spark.range(1, 2)
    for _ in range(4):
        df = state.save(df.selectExpr("id * 2 as id"))
    assert_rows(df, [(16,)])
    assert sorted(
        path.name for path in Path(scratch.get_shared_root(spark)).glob("doubling-*/*")
    ) == ["3", "4"]
