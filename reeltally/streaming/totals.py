"""Running means and counts over a stream of ratings. There is no watermark, so late rows are always included."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.scores import TOTALS_SCHEMA, avg_rating
from reeltally.operators.dimensions import catalog, labelled_demographics, titles
from reeltally.operators.ratings import USER_MOVIE_KEY, genre_totals, movie_totals
from reeltally.plans.audiences import AUDIENCE, audience_movie_totals
from reeltally.scratch import materialize
from reeltally.streaming.job import AggregatingJob, StreamJob


class LiveMovieStats(AggregatingJob):
    """Maintains the mean rating and count per rated movie, with ratings rounded to two decimals."""

    fixed_tables = ("movies",)

    def __init__(self, spark: SparkSession, folder: str, *, movies: DataFrame):
        super().__init__(spark, folder)
        self.titles = titles(movies)
        self.table = self._keyed_table(
            "movies",
            "movie_id string, avg_rating double, rating_count bigint",
            "movie_id",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return movie_totals(stream, rounded=True).select("*", avg_rating())

    def result(self) -> DataFrame:
        stats_with_titles = self.table.read().join(self.titles, "movie_id", "left")
        return stats_with_titles.select(
            "movie_id", "title", "avg_rating", "rating_count"
        )


class LiveGenreStats(StreamJob):
    """Maintains the mean rating and count per genre. Micro-batches are aggregated by movie before the catalog join."""

    fixed_tables = ("movies",)

    def __init__(self, spark: SparkSession, folder: str, *, movies: DataFrame):
        super().__init__(spark, folder)
        self.catalog = materialize(catalog(movies).drop("title"), "catalog")
        self.table = self._keyed_table(
            "genres", f"genre string, {TOTALS_SCHEMA}", "genre"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("movie_id", "rating")

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self.table.accumulate(genre_totals(movie_totals(batch), self.catalog), version)

    def result(self) -> DataFrame:
        return self.table.read().select("genre", avg_rating(), "rating_count")


class LiveAudienceStats(StreamJob):
    """Maintains the mean rating and count per movie, gender and age band.

    Users are joined inside ``foreachBatch``. In a stateful streaming plan, Spark couldn't split the
    skewed partition of a very active user.
    """

    fixed_tables = ("users",)

    def __init__(self, spark: SparkSession, folder: str, *, users: DataFrame):
        super().__init__(spark, folder)
        self.raters = materialize(labelled_demographics(users), "raters")
        schema = f"movie_id string, gender string, age_band string, {TOTALS_SCHEMA}"
        self.table = self._keyed_table("audiences", schema, "movie_id", *AUDIENCE)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*USER_MOVIE_KEY, "rating")

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self.table.accumulate(audience_movie_totals(batch, self.raters), version)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "movie_id", *AUDIENCE, "rating_count", avg_rating()
        )
