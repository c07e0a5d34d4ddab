"""Streaming jobs that process lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from reeltally.functions.scores import exact_mean
from reeltally.plans.words import word_count
from reeltally.scratch import cached
from reeltally.sources.parsing import (
    classify_ratings,
    keep_rejected_text,
    filter_accepted,
    filter_rejected,
)
from reeltally.sources.streams import stream_lines
from reeltally.streaming.job import AggregatingJob, StreamJob


class RatingFileIngest(StreamJob):
    """Appends rows from incoming rating files to a typed table and quarantines malformed lines."""

    source = staticmethod(stream_lines)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self._append_table(
            "ratings",
            "user_id string, movie_id string, rating double, rated_at timestamp, file_name string",
        )
        self.quarantine = self._append_table(
            "quarantine", "file_name string, verdict string, line_text string"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return keep_rejected_text(classify_ratings(stream))

    def write_batch(self, batch: DataFrame, version: int) -> None:
        with cached(batch) as lines:
            self.ratings.append(filter_accepted(lines), version)
            self.quarantine.append(filter_rejected(lines), version)

    def result(self) -> DataFrame:
        """Return each file's loaded and quarantined row counts, mean rating and latest rating timestamp."""
        per_file = self.ratings.read().groupBy("file_name")
        accepted = per_file.agg(
            count("*").alias("loaded_rows"),
            exact_mean(col("rating")).alias("avg_rating"),
            F.max("rated_at").alias("last_rated_at"),
        )
        quarantined = (
            self.quarantine.read()
            .groupBy("file_name")
            .agg(count("*").alias("quarantined_lines"))
        )
        file_stats = accepted.join(quarantined, "file_name", "full").fillna(
            0, ["loaded_rows", "quarantined_lines"]
        )
        return file_stats.select(
            "file_name",
            "loaded_rows",
            "quarantined_lines",
            "avg_rating",
            "last_rated_at",
        )


class LiveWordCount(AggregatingJob):
    """Maintains a running count of each word in the incoming text files."""

    source = staticmethod(stream_lines)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._keyed_table(
            "words", "word string, word_count bigint", "word"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return word_count(stream)

    def result(self) -> DataFrame:
        return self.table.read()
