"""Tests for reading and parsing text files. All input is synthetic, and many lines are deliberately malformed."""

import gzip
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unix_seconds

from reeltally import filesystem
from reeltally.sources import parsing
from reeltally.sources.tables import check_schema
from reeltally.sources.text_files import list_files, read_lines, restore_files
from tests.comparing import assert_rows
from tests.made_up import make_df, table, write_text

PADDING = "".join(map(chr, range(33)))


def test_reads_files_directories_and_globs_together(spark, tmp_path):
    file_path = write_text(tmp_path / "one.txt", ["a", "a"], "\r\n")
    write_text(tmp_path / "folder" / "deep" / "two.txt", ["b", ""])
    write_text(tmp_path / "shard_1.txt", ["c"])
    (tmp_path / "shard_2.txt.gz").write_bytes(gzip.compress(b"d\n"))
    assert_rows(
        read_lines(spark, [file_path, f"{tmp_path}/folder", f"{tmp_path}/shard_*"]),
        [
            ("one.txt", "a"),
            ("one.txt", "a"),
            ("two.txt", "b"),
            ("shard_1.txt", "c"),
            ("shard_2.txt.gz", "d"),
        ],
    )


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere.txt"):
        read_lines(spark, f"{tmp_path}/nowhere.txt")


def test_file_name_escaping_round_trips(spark, tmp_path):
    file_names = ["plain.txt", "a b+c%20=.txt", "_hidden", "007", "dir/name", ""]
    lines = [
        (name, line_no, f"line {line_no}")
        for name in file_names
        for line_no in (1, 2, 3)
    ]
    restore_files(
        table(spark, "text_lines", lines).repartition(3), f"{tmp_path}/restored"
    )
    write_text(tmp_path / "x y+%41=.txt", ["loose"])
    restored_rows = [(name, text) for name, _, text in lines]
    assert_rows(
        read_lines(spark, str(tmp_path)), [*restored_rows, ("x y+%41=.txt", "loose")]
    )
    paths_by_name = dict(list_files(spark, str(tmp_path)).collect())
    assert paths_by_name.keys() == {*file_names, "x y+%41=.txt"}
    assert (
        read_lines(
            spark, [filesystem.escape_glob(path) for path in paths_by_name.values()]
        ).count()
        == len(lines) + 1
    )


def test_classifies_rating_lines(spark):
    expected = {
        "1, 2, 4.0, 5": "ok",
        "user42,2,4": "ok",
        " \t\r": "blank",
        "\tUserID,MovieID,4": "header",
        "1,2,,": "too_few_fields",
        "1;2;4.0": "too_few_fields",
        "1,2,,5": "bad_rating",
        "1,2,1e999": "bad_rating",
    }
    classified = parsing.classify_ratings(make_df(spark, line_text=expected))
    assert_rows(classified.select("line_text", "verdict"), expected.items())


def test_min_fields_and_header_prefixes_are_configurable(spark):
    lines = make_df(spark, line_text=["1,2,4.0,", "1,2,3.0, ,", "user42,2,2.0,5"])
    assert_rows(
        parsing.parse_ratings(lines, min_fields=4).select("rating"), [(3.0,), (2.0,)]
    )
    assert_rows(
        parsing.parse_ratings(lines, header_prefixes=["user"]).select("rating"),
        [(4.0,), (3.0,)],
    )


def test_parse_movies_preserves_commas_in_titles(spark):
    lines = [
        "movieId,title",
        "1, Good, the Bad , A| |B |A\r",
        "2,Only title",
        "3,No genres,",
        ",,",
        "no comma",
    ]
    assert_rows(
        parsing.parse_movies(make_df(spark, line_text=lines)),
        [
            ("1", "Good, the Bad", ["A", "B", "A"]),
            ("2", "Only title", []),
            ("3", "No genres", []),
            ("", "", []),
        ],
    )


def test_parse_users_sets_invalid_age_to_null(spark):
    lines = [
        "userId,gender",
        "007, f, +25, 1, 00501, extra",
        "2,M,25.0,,9",
        "3, ,",
        "4,",
    ]
    assert_rows(
        parsing.parse_users(make_df(spark, line_text=lines)),
        [
            ("007", "f", 25, "1", "00501"),
            ("2", "M", None, None, "9"),
            ("3", "", None, None, None),
        ],
    )


def _reference_parse(line: str) -> tuple | None:
    user_id, movie_id, raw_rating, raw_time, *_ = (
        field.strip(PADDING) for field in f"{line},,,".split(",")
    )
    try:
        rating = float(re.fullmatch(r"([0-9.eE+-]+)[dDfF]?", raw_rating)[1])
    except (TypeError, ValueError):
        return None
    epoch_seconds = (
        int(raw_time)
        if raw_time.isascii() and raw_time.isdigit() and len(raw_time) <= 10
        else None
    )
    return (
        (user_id, movie_id, rating, epoch_seconds)
        if math.isfinite(rating) and not user_id.startswith("userId")
        else None
    )


_field_fragments = st.sampled_from(
    [
        "4",
        "0",
        "99999",
        ".",
        "e",
        "-",
        "+",
        "d",
        " ",
        "\t",
        "\x01",
        "\xe9",
        '"',
        "userId",
    ]
)
_lines = st.lists(
    st.lists(_field_fragments, max_size=4).map("".join), min_size=2, max_size=5
).map(",".join)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(lines=st.lists(_lines, min_size=60, max_size=120))
def test_parse_ratings_matches_python_reference(spark, lines):
    parsed = parsing.parse_ratings(make_df(spark, line_text=lines)).withColumn(
        "rated_at", unix_seconds("rated_at")
    )
    assert_rows(parsed, filter(None, map(_reference_parse, lines)))


def test_check_schema_reports_all_mismatches(spark):
    invalid_df = (
        table(spark, "ratings", [])
        .withColumn("rating", lit("4"))
        .withColumnRenamed("batch_no", "batch")
    )
    with pytest.raises(
        ValueError, match="rating: expected double, found string.*batch_no: .*batch: "
    ):
        check_schema(invalid_df, "ratings")
