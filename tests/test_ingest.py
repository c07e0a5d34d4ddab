"""Batches are applied exactly once, regardless of arrival order or job failures. All input is synthetic."""

import pytest

from reeltally.equivalent_sql import get_sql_statement
from reeltally.ingest import merges, updates
from reeltally.ingest.enrichment import publish_enriched_ratings
from reeltally.ingest.history import RatingHistory
from reeltally.ingest.movie_stats import StoredMovieStats
from reeltally.quality.files import input_line_audit
from reeltally.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.made_up import NAN, rating_row, table, write_text
from tests.stopping import stopped_at_write

# Epoch seconds in January and February 2023.
JANUARY, FEBRUARY = 1_673_000_000, 1_676_000_000


def test_interrupted_merge_preserves_existing_catalog(spark, tmp_path):
    existing_rows = [("1", "Old", ["A"]), ("2", "Same", []), ("3", None, None)]
    catalog = merges.catalog_table(spark, f"{tmp_path}/table")
    merges.store_dimension(catalog, table(spark, "movies", existing_rows))
    job_kwargs = {
        "movies": write_text(tmp_path / "movies.txt", ["1,,", "2,Same", "4,New,B"]),
        "table": catalog.path,
    }

    with stopped_at_write(1, committed=False):
        updates.update_catalog(spark, **job_kwargs)
    assert_rows(catalog.read(), existing_rows)

    merged = [("1", "", []), ("2", "Same", []), ("3", None, None), ("4", "New", ["B"])]
    for actions in (
        "updated unchanged retained inserted",
        "unchanged unchanged retained unchanged",
    ):
        assert_rows(
            updates.update_catalog(spark, **job_kwargs),
            [(*row, action) for row, action in zip(merged, actions.split())],
        )


def test_partial_user_updates_preserve_existing_values(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    updates.update_users(
        spark,
        users=write_text(tmp_path / "a.txt", ["1,M,30,4,00501", "2,F,20"]),
        table=table_path,
    )
    merged = updates.update_users(
        spark,
        users=write_text(tmp_path / "b.txt", ["1,,n/a,5", "2,,20"]),
        table=table_path,
    )
    assert_rows(
        merged,
        [
            ("1", "M", 30, "5", "00501", "updated"),
            ("2", "F", 20, None, None, "unchanged"),
        ],
    )


def test_current_ratings_are_independent_of_batch_order(spark, folders, tmp_path):
    ratings = read_table(spark, folders["awkward"], "ratings")
    target_table = merges.current_ratings_table(spark, str(tmp_path))
    for batch_filter in ("batch_no > 5", "batch_no < 2", "batch_no between 1 and 6"):
        merges.merge_current_ratings(target_table, ratings.filter(batch_filter))
    assert_matches_sql(
        target_table.read(),
        get_sql_statement("current_ratings_merge"),
        folders["awkward"],
    )


@pytest.mark.parametrize(
    ("write", "committed"), [(1, False), (1, True), (2, False), (2, True)]
)
def test_files_are_appended_exactly_once_after_failure(
    spark, tmp_path, write, committed
):
    input_dir = tmp_path / "inbox"
    table_path = tmp_path / "table"
    RatingHistory(spark, str(table_path)).seed(
        table(spark, "ratings", [rating_row(1, 1, 1.0), rating_row(None, 1, NAN, None)])
    )
    seed_mtimes = {
        path: path.stat().st_mtime_ns for path in table_path.rglob("*.parquet")
    }

    write_text(input_dir / "a.txt", [f"1,1,4,{JANUARY}", f"1,1,4,{JANUARY}", "broken"])
    with stopped_at_write(write, committed=committed):
        updates.update_history(spark, ratings=str(input_dir), table=str(table_path))
    write_text(input_dir / "b.txt", [f"1,1,2,{FEBRUARY}", "1,1,5"])
    write_text(
        input_dir / "sent again" / "a.txt",
        [f"1,1,4,{JANUARY}", f"1,1,4,{JANUARY}", "broken"],
    )
    monthly_stats = updates.update_history(
        spark, ratings=str(input_dir), table=str(table_path)
    )

    assert_rows(
        monthly_stats,
        [("2023-01", 1, 2, 3.0), ("2023-02", 0, 1, 2.0), ("unknown", 1, 1, 5.0)],
    )
    assert RatingHistory(spark, str(table_path)).add_files(str(input_dir)) == []
    assert {path: path.stat().st_mtime_ns for path in seed_mtimes} == seed_mtimes
    assert {path.parent.name for path in seed_mtimes} == {
        "rating_month=2023-01",
        "rating_month=unknown",
    }


def test_movie_stats_update_is_idempotent(spark, tmp_path):
    job_kwargs = {
        "ratings": write_text(tmp_path / "a.txt", ["1,old,4.125", "1,new,2"]),
        "table": f"{tmp_path}/table",
    }
    StoredMovieStats(spark, job_kwargs["table"]).seed(
        table(spark, "ratings", [rating_row(1, "old", 3.0)] * 4)
    )
    with stopped_at_write(2, committed=False):
        updates.update_movie_stats(spark, **job_kwargs)
    first_result, rerun_result = (
        updates.update_movie_stats(spark, **job_kwargs) for _ in range(2)
    )
    assert_rows(
        first_result, [("old", 4, 3.0, 5, 3.226, True), ("new", 0, None, 1, 2.0, False)]
    )
    assert_rows(
        rerun_result,
        [("old", 5, 3.226, 5, 3.226, False), ("new", 1, 2.0, 1, 2.0, False)],
    )


def test_publishing_enriched_ratings_replaces_previous_version(spark, tmp_path):
    dimensions = {
        "movies": table(spark, "movies", [("1", "A", ["x"])] * 2),
        "users": table(spark, "users", [("1", "f", 50)]),
    }
    for ratings in (
        [rating_row(9, 9, 1.0)],
        [rating_row(1, 1, 2.0), rating_row(None, 2, 3.0)],
    ):
        published = publish_enriched_ratings(
            table(spark, "ratings", ratings), **dimensions, output=f"{tmp_path}/wide"
        )
    assert_rows(
        published.drop("rated_at"),
        [("1", "1", 2.0, "A", ["x"], "F", "50+"), (None, "2", 3.0, *[None] * 4)],
    )


def test_malformed_lines_are_quarantined_with_source_file_name(spark, tmp_path):
    input_line_audit(
        spark,
        ratings=write_text(tmp_path / "r.txt", ["userId", "1,2,3", "1,2,x", "", "1,2"]),
        movies=write_text(tmp_path / "m.txt", ["no comma"]),
        users=write_text(tmp_path / "u.txt", ["1,M,old"]),
        quarantine=f"{tmp_path}/quarantine",
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            ("ratings", "r.txt", "bad_rating", "1,2,x"),
            ("ratings", "r.txt", "too_few_fields", "1,2"),
            ("movies", "m.txt", "too_few_fields", "no comma"),
        ],
    )
