"""Per-movie statistics, updated incrementally without rescanning the rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.functions.scores import MIN_RATINGS, TOTALS_SCHEMA, mean_from_totals
from reeltally.ingest.ledger import SEED_VERSION, FileLedger
from reeltally.operators.ratings import movie_totals
from reeltally.sinks.versioned import KeyedTable
from reeltally.sources.parsing import parse_ratings
from reeltally.sources.text_files import Paths


class StoredMovieStats:
    """Per-movie totals of ratings at two-decimal precision. Incremental updates exactly match a full recomputation."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, f"movie_id string, {TOTALS_SCHEMA}", keys=["movie_id"]
        )
        self.ledger = FileLedger(self.table)

    def seed(self, ratings: DataFrame) -> None:
        """Initialise totals from historical ratings. No-op if already seeded; raises if a delivery was loaded first."""
        if self.table.commits() and not self.table.has(SEED_VERSION):
            raise ValueError(
                f"{self.table.path} has taken deliveries without a history, and can't be seeded any more"
            )
        self.table.replace(movie_totals(ratings, rounded=True), SEED_VERSION)

    def add_files(self, paths: Paths) -> list[str]:
        """Add the ratings from files whose names are new, and return those names."""
        return self.ledger.load_new_files(paths, self._add_lines)

    def movement(
        self, *, since: int = SEED_VERSION, min_ratings: int = MIN_RATINGS
    ) -> DataFrame:
        """Compare each movie's count and mean with version ``since``, flagging those newly reaching ``min_ratings``."""

        def select_stats(totals: DataFrame, suffix: str) -> DataFrame:
            return totals.select("movie_id", "rating_count", mean_from_totals()).toDF(
                "movie_id", f"count_{suffix}", f"avg_{suffix}"
            )

        before = select_stats(self.table.read(before=since + 1), "before")
        after = select_stats(self.table.read(), "after")
        crossed_threshold = (col("count_before") < min_ratings) & (
            col("count_after") >= min_ratings
        )
        joined = before.join(after, "movie_id", "right").fillna({"count_before": 0})
        return joined.withColumn("newly_qualified", crossed_threshold)

    def _add_lines(self, lines: DataFrame, version: int) -> None:
        self.table.accumulate(movie_totals(parse_ratings(lines), rounded=True), version)
