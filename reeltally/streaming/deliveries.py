"""Streaming jobs that handle late-arriving and duplicate ratings.

Both expect ratings in ascending ``batch_no`` order. A micro-batch may contain several source batches, or part of one.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, map_from_arrays

from reeltally.functions.dates import to_epoch_day, utc_date
from reeltally.functions.scores import TOTALS_SCHEMA, avg_rating, totals
from reeltally.operators.ratings import (
    USER_MOVIE_KEY,
    is_valid_rating,
    filter_valid_ratings,
)
from reeltally.sources.parsing import RATING_COLUMNS
from reeltally.sources.tables import SCHEMAS
from reeltally.streaming.job import StatefulLookupJob, StreamJob, with_batch_timestamp


class DailyTotals(StreamJob):
    """Maintains daily totals, finalized ``open_days`` after the day ends. Late ratings go to a separate table.

    The job derives its own watermark from the latest event time in all earlier source batches. Spark's built-in
    watermark would silently drop late rows, and would advance per micro-batch rather than per source batch.
    """

    needs_rising_batches = True

    def __init__(self, spark: SparkSession, folder: str, *, open_days: int = 7):
        super().__init__(spark, folder)
        self.open_days = open_days
        self.clock = self._keyed_table(
            "clock", "batch_no int, newest_day int", "batch_no"
        )
        self.days = self._keyed_table(
            "days", f"rating_day date, {TOTALS_SCHEMA}", "rating_day"
        )
        self.late = self._append_table("late", SCHEMAS["ratings"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream, "rated_at")

    def write_batch(self, batch: DataFrame, version: int) -> None:
        event_days = self.clock.read(before=version).union(
            batch.select("batch_no", to_epoch_day("rated_at"))
        )
        self.clock.replace(
            event_days.groupBy("batch_no").agg(F.max("newest_day").alias("newest_day")),
            version,
        )
        is_late = self._is_late()
        self.late.append(batch.filter(is_late), version)
        on_time = batch.filter(~is_late).groupBy(
            utc_date("rated_at").alias("rating_day")
        )
        self.days.accumulate(on_time.agg(*totals()), version)

    def _is_late(self) -> Column:
        """Flag ratings whose day was final when their batch arrived. Collects only one row per source batch."""
        max_day_by_batch = dict(sorted(self.clock.read().collect()))
        watermarks = [
            day - self.open_days for day in accumulate(max_day_by_batch.values(), max)
        ]
        watermark_by_batch = map_from_arrays(
            lit(list(max_day_by_batch)[1:]).cast("array<int>"),
            lit(watermarks[:-1]).cast("array<int>"),
        )
        return coalesce(
            to_epoch_day("rated_at") < watermark_by_batch[col("batch_no")], lit(False)
        )

    def result(self) -> DataFrame:
        """Return the count and mean of on-time ratings and the count of late ones for each day, final or not."""
        late = (
            self.late.read()
            .groupBy(utc_date("rated_at").alias("rating_day"))
            .agg(count("*").alias("late_count"))
        )
        daily_totals = (
            self.days.read()
            .join(late, "rating_day", "full")
            .fillna(0, ["rating_count", "late_count"])
        )
        return daily_totals.select(
            "rating_day", "rating_count", avg_rating(), "late_count"
        )


class RatingDeduplicator(StatefulLookupJob):
    """Deduplicates ratings, no matter how late a duplicate arrives. Invalid rows are quarantined.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch, not the one with the lowest ``batch_no``.
    """

    needs_rising_batches = True
    split_by = "passes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.passed = self._append_table("ratings", SCHEMAS["ratings"])
        self.set_aside = self._append_table("set_aside", SCHEMAS["ratings"])

    def transform(self, stream: DataFrame) -> DataFrame:
        is_valid = is_valid_rating(*USER_MOVIE_KEY, "rated_at")
        grouped = with_batch_timestamp(stream.filter(is_valid)).groupBy(*RATING_COLUMNS)
        deduped = grouped.agg(
            F.min("batch_no").alias("batch_no"),
            (F.min("stamp") == F.max("stamp")).alias("passes"),
        )
        return deduped.filter("passes").unionByName(
            stream.filter(~is_valid).withColumn("passes", lit(False))
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self.set_aside.append(batch.filter("not passes"), version)
        self.passed.append(batch.filter("passes"), version, part="passes=true")

    def result(self) -> DataFrame:
        return self.passed.read()
