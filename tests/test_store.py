"""Check that deliveries are applied atomically and idempotently, and are rejected if they would cause data loss."""

import pytest

from reeltally.ingest.ledger import content_digest
from reeltally.ingest.movie_stats import StoredMovieStats
from reeltally.ingest.store import TABLES, RatingStore
from reeltally.ingest.updates import apply_delivery, update_history
from reeltally.sources.text_files import read_lines
from tests.comparing import assert_rows, rows_of
from tests.made_up import rating_row, table, write_text
from tests.measuring import measured
from tests.stopping import stopped_at_write


@pytest.fixture
def delivery(tmp_path) -> dict[str, str]:
    write_text(tmp_path / "ratings/first.txt", ["1, a, 5.0, 1700000000"])
    write_text(tmp_path / "movies/movies.txt", ["a, A (1999), Comedy"])
    write_text(tmp_path / "movies/astray.txt", ["a, F, 30", "b, M, 31"])
    write_text(tmp_path / "users/users.txt", ["1, , 35", "2, F, 20"])
    return {name: str(tmp_path / name) for name in ("ratings", "movies", "users")}


def read_store_tables(store: RatingStore) -> dict[str, list]:
    release = store.current()
    return {name: rows_of(release.read(name)) for name in TABLES}


def test_delivery_is_atomic_and_idempotent(spark, tmp_path, delivery):
    store = RatingStore(spark, f"{tmp_path}/store")
    dimensions = {
        "movies": table(spark, "movies", [("a", "A", ["War"])]),
        "users": table(spark, "users", [("1", "M", 34)]),
    }
    store.seed(table(spark, "ratings", [rating_row(1, "a", 2.0)]), **dimensions)
    tables_before = read_store_tables(store)
    with stopped_at_write(1, committed=False):
        store.apply(**delivery)
    assert read_store_tables(store) == tables_before

    expected_changes = [
        ("genre", "War", "all", 1, 2.0, 0, 0.0),
        ("genre", "Comedy", "all", 0, 0.0, 2, 3.5),
        ("gender", "a", "M", 1, 2.0, 2, 3.5),
        ("age", "a", "18-35", 1, 2.0, 0, 0.0),
        ("age", "a", "35-50", 0, 0.0, 2, 3.5),
    ]
    assert_rows(apply_delivery(spark, **delivery, table=store.path), expected_changes)
    tables_after = read_store_tables(store)
    assert tables_after["held_back"] == [("movies", "astray.txt", 2, "users")]
    assert (
        tables_after["movies"] == [("a", "A (1999)", ["Comedy"])]
        and len(tables_after["ratings"]) == 2
    )
    assert_rows(apply_delivery(spark, **delivery, table=store.path), expected_changes)
    assert read_store_tables(store) == tables_after


def test_delivery_skips_ingested_rating_files_but_applies_catalog_updates(
    spark, tmp_path, delivery
):
    store = RatingStore(spark, f"{tmp_path}/store")
    store.apply(**delivery)
    write_text(tmp_path / "movies/movies.txt", ["a, A (1999), Drama"])
    genres = store.apply(**delivery).read("figures").filter("report = 'genre'")
    assert_rows(
        genres.select("subject", "count_before", "count_after"),
        [("Comedy", 1, 0), ("Drama", 0, 1)],
    )
    with pytest.raises(ValueError, match="seeded"):
        store.seed(**{name: table(spark, name, []) for name in delivery})


def test_delivery_is_scanned_once_to_validate_and_once_to_load(
    spark, tmp_path, delivery
):
    write_text(
        tmp_path / "ratings/first.txt", [f"{user}, a, 4.0" for user in range(2_000)]
    )
    with measured(spark) as metrics:
        RatingStore(spark, f"{tmp_path}/store").apply(**delivery)
    # Computing the "figures" table scans the loaded ratings once more.
    assert metrics.read_rows < 3.1 * 2_000


def test_merge_scans_stored_users_once(spark, tmp_path, delivery):
    store = RatingStore(spark, f"{tmp_path}/store")
    users = [(str(user), "F", 30) for user in range(2_000)]
    store.seed(
        table(spark, "ratings", []),
        movies=table(spark, "movies", []),
        users=table(spark, "users", users),
    )
    with measured(spark) as metrics:
        store.apply(**delivery)
    # Computing the "figures" table adds one scan each of the old and new users tables.
    assert metrics.read_rows < 3.1 * 2_000


def test_upsert_preserves_untouched_data_with_nulls_and_duplicates(
    spark, tmp_path, delivery
):
    store = RatingStore(spark, f"{tmp_path}/store")
    movies = [
        ("a", "A", ["War"]),
        ("b", None, None),
        ("c", "C", [None]),
        ("c", "C", [None]),
        (None, "X", []),
    ]
    users = [
        ("1", "M", 34, "4"),
        ("3",),
        ("4", "F", 20),
        ("4", "M", None),
        (None, "F", 50),
    ]
    store.seed(
        table(spark, "ratings", []),
        movies=table(spark, "movies", movies),
        users=table(spark, "users", users),
    )
    write_text(tmp_path / "users/more.txt", ["2, F, 21", "2, F, 21", "", ", M, n/a"])
    release = store.apply(**delivery)
    assert_rows(
        release.read("movies"),
        [("a", "A (1999)", ["Comedy"]), ("b", None, None), ("c", "C", [None])],
    )
    assert_rows(
        release.read("users").drop("zip_code"),
        [
            ("", "M", None, None),
            ("1", "M", 35, "4"),
            ("2", "F", 21, None),
            ("3", None, None, None),
            ("4", "M", None, None),
        ],
    )


def test_delivery_id_combines_digests_of_all_inputs_including_empty_ones(
    spark, tmp_path, delivery
):
    write_text(tmp_path / "users/users.txt", [])
    RatingStore(spark, f"{tmp_path}/store").apply(**delivery)
    input_digests = [
        read_lines(spark, path).agg(content_digest("file_name", "line_text"))
        for path in delivery.values()
    ]
    delivery_ids = spark.read.parquet(f"{tmp_path}/store/releases").select("delivery")
    assert_rows(
        delivery_ids, [(" ".join(str(digest.first()[0]) for digest in input_digests),)]
    )


def test_rejects_files_with_same_name_and_different_content(spark, tmp_path):
    paths = [
        write_text(tmp_path / month / "ratings_1.txt", [f"1, {month}, 4.0"])
        for month in ("feb", "jan")
    ]
    with pytest.raises(
        FileExistsError, match="feb/ratings_1.txt and .*jan/ratings_1.txt"
    ):
        update_history(spark, ratings=paths, table=f"{tmp_path}/history")
    paths[1] = write_text(tmp_path / "copy" / "ratings_1.txt", ["1, feb, 4.0"])
    assert_rows(
        update_history(spark, ratings=paths, table=f"{tmp_path}/history"),
        [("unknown", 0, 1, 4.0)],
    )


def test_movie_stats_cannot_be_seeded_after_delivery(spark, tmp_path, delivery):
    stats = StoredMovieStats(spark, f"{tmp_path}/stats")
    stats.add_files(delivery["ratings"])
    with pytest.raises(ValueError, match="seeded"):
        stats.seed(table(spark, "ratings", [rating_row(1, "a", 2.0)]))
