"""Running mean rating per movie, with one vote per user."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count_if,
    struct,
    zeroifnull,
)

from reeltally.functions.scores import TOTALS_SCHEMA, avg_rating, to_score_units
from reeltally.operators.ratings import (
    USER_MOVIE_KEY,
    RECENCY_COLUMNS,
    filter_valid_ratings,
)
from reeltally.streaming.job import StatefulLookupJob, with_batch_timestamp

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _latest_per_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the latest vote per (user, movie) in each Arrow batch.

    This reduces hot keys without a second aggregation, as the streaming query is limited to one.
    """
    for batch in batches:
        newest_first = batch.sort_by(
            [(column, "descending") for column in RECENCY_COLUMNS]
        )
        indexed = pa.table(newest_first.append_column("row", np.arange(len(batch))))
        latest_indices = indexed.group_by(
            list(USER_MOVIE_KEY), use_threads=False
        ).aggregate([("row", "min")])
        yield newest_first.take(latest_indices["row_min"].to_numpy())


class LiveVoteStats(StatefulLookupJob):
    """Maintains each movie's mean rating with one vote per user, where a newer rating replaces the older one.

    The state store holds the votes for each (user, movie) pair, which identifies the current vote and the one
    it replaces. A movie's totals are updated by the delta, without reading its other votes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._keyed_table(
            "movies", f"movie_id string, {TOTALS_SCHEMA}", "movie_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        ratings = filter_valid_ratings(stream, *USER_MOVIE_KEY).select(
            *USER_MOVIE_KEY, *RECENCY_COLUMNS
        )
        pairs = with_batch_timestamp(
            ratings.mapInArrow(_latest_per_pair, ratings.schema)
        ).groupBy(*USER_MOVIE_KEY)
        pairs = with_batch_timestamp(
            pairs.agg(collect_set(struct(*RECENCY_COLUMNS, "stamp")).alias("votes"))
        )
        old_rating = array_max(
            F.filter("votes", lambda vote: vote["stamp"] != col("stamp"))
        )["rating"]
        return pairs.select(
            "movie_id",
            array_max("votes")["rating"].alias("rating"),
            old_rating.alias("replaced"),
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        old_rating = col("replaced")
        deltas = batch.groupBy("movie_id").agg(
            F.sum(
                to_score_units(col("rating")) - zeroifnull(to_score_units(old_rating))
            ).alias("score_units"),
            count_if(old_rating.isNull()).alias("rating_count"),
        )
        self.table.accumulate(deltas, version)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "movie_id", col("rating_count").alias("voter_count"), avg_rating()
        )
