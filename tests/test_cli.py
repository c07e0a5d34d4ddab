"""CLI tests on synthetic input. Report commands are covered by the report tests."""

import pytest

from reeltally.cli import main
from reeltally.equivalent_sql import get_sql_statement
from reeltally.registry import all_queries
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import write_text


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_queries())


def test_query_writes_and_prints_result(spark, folders, tmp_path, capsys):
    main(
        [
            "query",
            "--name",
            "genre_rating_stats",
            "--data",
            folders["small"],
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert "avg_rating" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        get_sql_statement("genre_rating_stats"),
        folders["small"],
    )


def test_loads_multiple_shards(spark, tmp_path):
    shards = [write_text(tmp_path / name, ["1,2,3.5"]) for name in ("a.txt", "b.txt")]
    main(["load-ratings", "--ratings", *shards, "--output", f"{tmp_path}/out"])
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), [("1", "2", 3.5, None)] * 2)


def test_detects_swapped_inputs(spark, tmp_path, capsys):
    ratings_path = write_text(tmp_path / "ratings.txt", ["1,2,3.5"])
    movies_path = write_text(tmp_path / "movies.txt", ["2,A (1999),Drama"])
    users_path = write_text(tmp_path / "users.txt", ["1,F,30"])
    main(
        [
            "misplaced-input-check",
            "--ratings",
            ratings_path,
            "--movies",
            users_path,
            "--users",
            movies_path,
        ]
    )
    assert capsys.readouterr().out.count("true") == 2


@pytest.mark.parametrize(
    ("command", "status", "message"),
    [
        ("word-count-report --output {folder}/out", 2, "required: --text"),
        (
            "word-count-report --text {folder}/missing --output {folder}/out",
            1,
            "missing input",
        ),
        ("word-count-report --text {folder} --output {folder}", 1, "already exists"),
        (
            "watch --job genre-stats --inbox {folder} --folder {folder}/job",
            1,
            "needs a data folder with movies",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, command, status, message
):
    with pytest.raises(SystemExit) as exc_info:
        main([arg.format(folder=tmp_path) for arg in command.split()])
    assert exc_info.value.code == status and message in capsys.readouterr().err
