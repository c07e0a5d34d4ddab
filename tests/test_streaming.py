"""Check that streaming jobs match batch results across restarts, regardless of micro-batch boundaries."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reeltally import filesystem
from reeltally.session import STATE_SETTINGS
from reeltally.streaming.charts import TrendingMovies
from reeltally.streaming.deliveries import DailyTotals, RatingDeduplicator
from reeltally.streaming.service import watch
from reeltally.streaming.sessions import RatingSessions
from tests.comparing import assert_rows, rows_of
from tests.made_up import (
    SECONDS_PER_DAY,
    NAN,
    arrow_table,
    timestamp_at,
    edge_case_tables,
    rating_row,
)
from tests.measuring import measured

ORDERED_BATCH_JOBS = ("top-movie", "daily-totals", "first-copies")


class StreamHarness:
    """Test harness that manages an input directory and recreates the job on every run to simulate a restart."""

    def __init__(self, spark, folder: Path, job: str, data: str | None = None):
        self.inbox = folder / "inbox"
        self.inbox.mkdir(parents=True)
        self.folder = f"{folder}/job"
        self._arguments = {
            "spark": spark,
            "job": job,
            "inbox": str(self.inbox),
            "folder": self.folder,
            "data": data,
        }

    def deliver(self, ratings) -> None:
        pq.write_table(
            arrow_table("ratings", ratings),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )

    def run(self, **options):
        return watch(**self._arguments, **options)

    def micro_batches(self) -> int:
        return len(list(Path(self.folder).glob("checkpoint/commits/[0-9]*")))


def test_late_rating_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "sessions")
    harness.deliver(
        [
            rating_row(1, 1, 1.0, 0),
            rating_row(1, 1, 2.0, 3_600),
            rating_row(1, 1, 5.0, 5_401),
        ]
    )
    assert harness.run().count() == 3
    harness.deliver([rating_row(1, 1, 3.0, 1_800)])
    assert_rows(
        harness.run(),
        [
            ("1", timestamp_at(0), timestamp_at(3_600), 3, 2.0),
            ("1", timestamp_at(5_401), timestamp_at(5_401), 1, 5.0),
        ],
    )


def test_late_rating_does_not_change_finalized_daily_totals(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "daily-totals")
    harness.deliver(
        [rating_row(1, 1, 2.0, 0), rating_row(1, 1, 3.0, 8 * SECONDS_PER_DAY)]
    )
    harness.run()
    late_row = rating_row(2, 1, 5.0, SECONDS_PER_DAY - 1, batch_no=2)
    harness.deliver([late_row, rating_row(2, 1, 4.0, SECONDS_PER_DAY, batch_no=2)])
    finalized_day, open_day, latest_day = (date(2023, 1, day) for day in (2, 3, 10))
    assert_rows(
        harness.run(),
        [(finalized_day, 1, 2.0, 1), (open_day, 1, 4.0, 0), (latest_day, 1, 3.0, 0)],
    )
    assert_rows(DailyTotals(spark, harness.folder).late.read(), [late_row])


def test_deduplicator_quarantines_incomplete_rows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "first-copies")
    incomplete_rows = [
        rating_row(None, 1, 3.0),
        rating_row(None, 1, 3.0),
        rating_row(1, 1, NAN),
        rating_row(1, 1, 3.0, None),
    ]
    harness.deliver(
        [*incomplete_rows, rating_row(1, 1, 3.0), rating_row(1, 1, 3.0, batch_no=2)]
    )
    assert_rows(harness.run(), [rating_row(1, 1, 3.0)])
    assert_rows(
        RatingDeduplicator(spark, harness.folder).set_aside.read(), incomplete_rows
    )


def test_deduplicator_stores_rows_without_rereading_them(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "first-copies")
    harness.deliver(
        [rating_row(None, 1, 3.0), *(rating_row(user, 1, 3.0) for user in range(2_000))]
    )
    with measured(spark) as metrics:
        deduplicated = harness.run()
    # The source is scanned twice: once for complete rows and once for incomplete rows.
    assert metrics.read_rows < 2.1 * 2_000
    assert deduplicated.count() == 2_000


@pytest.mark.parametrize("can_move", [True, False])
def test_deduplicator_routes_mixed_batches_to_output_and_quarantine(
    spark, tmp_path, monkeypatch, can_move
):
    if not can_move:
        monkeypatch.setattr(filesystem, "move", lambda *_: False)
    harness = StreamHarness(spark, tmp_path, "first-copies")
    incomplete_rows = [
        rating_row(None, 1, 3.0),
        rating_row(None, 1, 3.0),
        rating_row(1, None, NAN),
        rating_row(1, 1, None, None),
    ]
    initial_rows = [rating_row(1, 1, 3.0), rating_row("", 1, 3.0)]
    new_row = rating_row(1, 1, 4.0, batch_no=2)
    for batch in (
        incomplete_rows,
        initial_rows * 2,
        [],
        [rating_row(1, 1, 3.0, batch_no=2), new_row, *incomplete_rows],
    ):
        harness.deliver(batch)
    assert_rows(harness.run(batch_bytes=1), [*initial_rows, new_row])
    assert_rows(
        spark.read.parquet(f"{harness.folder}/ratings").drop("commit"),
        [*initial_rows, new_row],
    )
    assert_rows(
        RatingDeduplicator(spark, harness.folder).set_aside.read(), incomplete_rows * 2
    )


def test_recommendation_refresh_counts_pairs_once_and_needs_no_join_on_read(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "recommendations")
    harness.deliver(
        [
            *(rating_row(user, movie, 5.0) for user in range(6) for movie in "ab"),
            rating_row("convert", "a", 1.0),
        ]
    )
    harness.run()
    harness.deliver(
        [
            rating_row("convert", "a", 5.0),
            rating_row("fan", "a", 5.0),
            rating_row("critic", "a", 1.0),
        ]
    )
    recommendations = harness.run()
    scores = {user: score for user, _, _, score in rows_of(recommendations)}
    assert scores["convert"] == scores["fan"] == 2 * scores["critic"] > 0
    assert "Join" not in recommendations._jdf.queryExecution().simpleString()


@pytest.mark.parametrize(
    "job", ["vote-stats", "first-copies", "sessions", "recommendations"]
)
def test_micro_batch_reads_do_not_grow_with_history(spark, tmp_path, job):
    def measure_rows_read(user_count: int) -> int:
        harness = StreamHarness(spark, tmp_path / str(user_count), job)
        harness.deliver(
            [
                rating_row(user, (user + n) % 20, 4.0, n * SECONDS_PER_DAY)
                for user in range(user_count)
                for n in range(5)
            ]
        )
        harness.run()
        harness.deliver(
            [
                rating_row(user, user, 2.0, SECONDS_PER_DAY + 60, batch_no=2)
                for user in range(10)
            ]
        )
        with measured(spark) as metrics:
            harness.run()
        return metrics.read_rows

    assert 0 < measure_rows_read(2_000) <= 1.1 * measure_rows_read(200)


def test_state_store_defaults_to_rocksdb(spark, tmp_path):
    unconfigured_spark = spark.newSession()
    for key in STATE_SETTINGS:
        unconfigured_spark.conf.unset(key)
    harness = StreamHarness(unconfigured_spark, tmp_path, "first-copies")
    harness.deliver([rating_row(1, 1, 3.0), rating_row(1, 1, 3.0)])
    assert_rows(harness.run(), [rating_row(1, 1, 3.0)])
    suffixes = {
        file.suffix for file in Path(harness.folder).glob("checkpoint/state/**/*")
    }
    assert ".sst" in suffixes and ".delta" not in suffixes
    assert all(unconfigured_spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_trending_uses_few_state_rows_per_movie_year(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "trending")
    harness.deliver(
        [rating_row(1, 1, 3.0, week * 7 * SECONDS_PER_DAY) for week in range(52)]
    )
    job = TrendingMovies(spark, harness.folder)
    query = job.start(job.source(spark, str(harness.inbox)), availableNow=True)
    query.awaitTermination()
    assert 0 < query.recentProgress[0].stateOperators[0].numRowsUpdated <= 6
    assert [row[3] for row in rows_of(job.result())] == [1, 2, 3, *[4] * 49, 3, 2, 1]


def test_users_in_same_state_bucket_have_separate_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "sessions")
    job = RatingSessions(spark, harness.folder, user_buckets=2)
    for users, time_offsets in ((range(50), (0, 3_600)), (range(20), (1_800,))):
        harness.deliver(
            [
                rating_row(user, 1, 3.0, user + offset)
                for user in users
                for offset in time_offsets
            ]
        )
        query = job.start(job.source(spark, str(harness.inbox)), availableNow=True)
        query.awaitTermination()
        assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 2
    merged_sessions = [
        (str(user), timestamp_at(user), timestamp_at(user + 3_600), 3, 3.0)
        for user in range(20)
    ]
    unmerged_sessions = [
        (str(user), timestamp_at(user + n), timestamp_at(user + n), 1, 3.0)
        for user in range(20, 50)
        for n in (0, 3_600)
    ]
    assert_rows(job.result(), merged_sessions + unmerged_sessions)
