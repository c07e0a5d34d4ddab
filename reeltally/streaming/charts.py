"""Streaming jobs that rank movies by average rating or rating count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    collect_set,
    date_from_unix_date,
    desc,
    explode,
    floor,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from reeltally.functions.dates import to_epoch_day
from reeltally.functions.scores import (
    MIN_RATINGS,
    TOTALS_SCHEMA,
    sum_totals,
    avg_rating,
    round_score,
    to_score_units,
    totals,
)
from reeltally.operators.dimensions import deduplicate_by_key
from reeltally.operators.ranking import top_per_group
from reeltally.operators.ratings import is_valid_rating, filter_valid_ratings
from reeltally.scratch import materialize
from reeltally.streaming.job import AggregatingJob, StreamJob

# Epoch day 0 (1970-01-01) is a Thursday. Weeks are numbered from the following Monday.
FIRST_MONDAY_EPOCH_DAY = 4

# Number of consecutive periods whose totals share one state row per movie.
SEASON_PERIODS = 13


class TopMovieHistory(StreamJob):
    """Records the top-rated movie with at least ``min_ratings`` ratings after each source batch.

    Ratings must arrive in ascending ``batch_no`` order. A micro-batch may contain several source batches,
    or part of one.
    """

    needs_rising_batches = True

    def __init__(
        self, spark: SparkSession, folder: str, *, min_ratings: int = MIN_RATINGS
    ):
        super().__init__(spark, folder)
        self.min_ratings = max(min_ratings, 1)
        self.totals = self._keyed_table(
            "movies", f"movie_id string, {TOTALS_SCHEMA}", "movie_id"
        )
        schema = "batch_no int, qualified_movies bigint, movie_id string, avg_rating double, rating_count bigint"
        self.leaders = self._keyed_table("leaders", schema, "batch_no")

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("movie_id", "rating", "batch_no")

    def write_batch(self, batch: DataFrame, version: int) -> None:
        # Keep invalid rows as empty totals, so a source batch with no valid rows still gets an output row.
        score = when(is_valid_rating("movie_id"), round_score(F.col("rating")))
        new_totals = materialize(
            batch.groupBy("movie_id", "batch_no").agg(*totals(score)), "arrived"
        )
        if batch_numbers := sorted(new_totals.agg(collect_set("batch_no")).first()[0]):
            previous_totals = self.totals.read(before=version).withColumn(
                "batch_no", lit(batch_numbers[0])
            )
            self.leaders.upsert(
                self._leaders(new_totals.unionByName(previous_totals), batch_numbers),
                version,
            )
            self.totals.accumulate(
                new_totals.dropna().groupBy("movie_id").agg(*sum_totals()), version
            )

    def _leaders(self, increments: DataFrame, batch_numbers: list[int]) -> DataFrame:
        """Return the top movie as of each batch in ``batch_numbers``, given totals per movie and batch."""
        window = Window.partitionBy("movie_id").orderBy("batch_no")
        position = array_position(lit(batch_numbers), F.col("batch_no")).cast("int")
        batches_until_update = (
            lead(position, default=len(batch_numbers) + 1).over(window) - position
        )
        running_totals = increments.select(
            "movie_id",
            F.slice(lit(batch_numbers), position, batches_until_update).alias(
                "holds_for"
            ),
            *(
                F.sum(column).over(window).alias(column)
                for column in ("score_units", "rating_count")
            ),
        )
        per_batch = running_totals.select(
            "*", avg_rating(), explode("holds_for").alias("batch_no")
        )
        sort_key = when(
            F.col("rating_count") >= self.min_ratings,
            struct(-F.col("avg_rating"), "movie_id"),
        )
        top_movie = min_by(
            struct("movie_id", "avg_rating", "rating_count"), sort_key
        ).alias("leader")
        top_movies = per_batch.groupBy("batch_no").agg(
            F.count(sort_key).alias("qualified_movies"), top_movie
        )
        return top_movies.select("*", "leader.*")

    def result(self) -> DataFrame:
        return self.leaders.read()


class TrendingMovies(AggregatingJob):
    """Maintains the most-rated movies per period: a sliding window of ``weeks`` weeks starting each Monday.

    Counts only increase, so a period's new top N is a subset of its previous top N plus the movies updated by the
    micro-batch. No other movie's counts are read from the state store. State has one row per movie and *season*
    (``SEASON_PERIODS`` consecutive periods), so a rating updates one or two keys instead of one per period.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, count: int = 10, weeks: int = 4
    ):
        super().__init__(spark, folder)
        self.count = count
        self.weeks = weeks
        schema = "period_start date, place int, movie_id string, rating_count bigint, avg_rating double"
        self.table = self._keyed_table("lists", schema, "period_start", "place")

    def transform(self, stream: DataFrame) -> DataFrame:
        week, season = F.col("week"), F.col("season")
        ratings = filter_valid_ratings(stream, "movie_id", "rated_at").select(
            "movie_id",
            floor((to_epoch_day("rated_at") - FIRST_MONDAY_EPOCH_DAY) / 7).alias(
                "week"
            ),
            to_score_units(F.col("rating")).alias("units"),
        )
        seasons = sequence(
            floor((week - self.weeks + 1) / SEASON_PERIODS),
            floor(week / SEASON_PERIODS),
        )
        ratings = ratings.withColumn("season", explode(seasons)).withColumn(
            "week", week - season * SEASON_PERIODS
        )
        period_units = [
            when(week.between(i, i + self.weeks - 1), F.col("units"))
            for i in range(SEASON_PERIODS)
        ]
        aggs = [
            struct(F.sum(col).alias("score_units"), F.count(col).alias("rating_count"))
            for col in period_units
        ]
        season_totals = ratings.groupBy("movie_id", "season").agg(
            array(*aggs).alias("periods")
        )
        period_totals = season_totals.select(
            "movie_id", "season", posexplode("periods")
        ).select("*", "col.*")
        start = date_from_unix_date(
            (
                (season * SEASON_PERIODS + F.col("pos")) * 7 + FIRST_MONDAY_EPOCH_DAY
            ).cast("int")
        )
        nonempty_totals = period_totals.filter(F.col("rating_count") > 0)
        return nonempty_totals.select(
            start.alias("period_start"), "movie_id", "rating_count", avg_rating()
        )

    def write_changes(self, updates: DataFrame, version: int) -> None:
        with self.table.compare(
            self._top(updates), on=["period_start"], before=version
        ) as (candidates, existing):
            latest = deduplicate_by_key(
                candidates.unionByName(existing),
                ["period_start", "movie_id"],
                ["rating_count"],
            )
            self.table.upsert(self._top(latest), version)

    def _top(self, counts: DataFrame) -> DataFrame:
        return top_per_group(
            counts, ["period_start"], [desc("rating_count"), "movie_id"], self.count
        )

    def result(self) -> DataFrame:
        return self.table.read()
