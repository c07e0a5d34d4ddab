"""Sessionize a stream of ratings by user."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reeltally.functions.dates import MICROS_PER_SECOND
from reeltally.functions.scores import TOTALS_SCHEMA, avg_rating, to_score_units
from reeltally.operators.joins import assign_salt
from reeltally.operators.ratings import filter_valid_ratings
from reeltally.sinks.versioned import DELETED
from reeltally.streaming.job import AggregatingJob

# A span summarizes ratings known to share a session: first and last timestamp in microseconds, plus totals.
SPAN_SCHEMA = f"user_id string, first bigint, last bigint, {TOTALS_SCHEMA}"
SPAN_ARROW_SCHEMA = pa.schema(
    {
        "user_id": "string",
        "first": "int64",
        "last": "int64",
        "score_units": "double",
        "rating_count": "int64",
    }
)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _preaggregate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    aggs = [
        ("instant", "min"),
        ("instant", "max"),
        ("units", "sum"),
        ("units", "count"),
    ]
    for batch in batches:
        spans = (
            pa.table(batch)
            .group_by(["user_id", "slot"], use_threads=False)
            .aggregate(aggs)
        )
        yield from spans.select(["user_id", *map("_".join, aggs)]).rename_columns(
            SPAN_ARROW_SCHEMA.names
        ).to_batches()


def _merge_spans(
    span_batches: list[pa.RecordBatch], gap_micros: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Merge spans into sessions. Return the sessions and the session index of each input span."""
    user_ids, *numeric_columns = pa.Table.from_batches(span_batches).columns
    users = user_ids.combine_chunks().dictionary_encode()
    codes, (starts, ends, units, counts) = users.indices.to_numpy(), (
        column.to_numpy() for column in numeric_columns
    )
    # With a user's starts and ends sorted independently, any inactivity gap lies between an end and the next start.
    order = np.lexsort((starts, codes))
    ends = ends[np.lexsort((ends, codes))]
    codes, starts = codes[order], starts[order]
    is_start = np.append(
        True, (codes[1:] != codes[:-1]) | (starts[1:] - ends[:-1] > gap_micros)
    )
    session_indices = np.empty_like(order)
    session_indices[order] = np.cumsum(is_start) - 1
    sums = [
        np.add.reduceat(column[order], np.flatnonzero(is_start))
        for column in (units, counts)
    ]
    columns = [
        users.dictionary.take(codes[is_start]),
        starts[is_start],
        ends[np.roll(is_start, -1)],
        *sums,
    ]
    return pa.record_batch(columns, schema=SPAN_ARROW_SCHEMA), session_indices


def _update_bucket(
    pdf_iter: Iterator[pd.DataFrame], state: GroupState, gap_micros: int
) -> Iterator[pd.DataFrame]:
    """Merge new spans into the state. Yield new or updated sessions, and tombstones (count 0) for superseded ones."""
    incoming = stored = pa.RecordBatch.from_pylist([], SPAN_ARROW_SCHEMA)
    if state.exists:
        stored = pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), SPAN_ARROW_SCHEMA)
    for pdf in pdf_iter:
        spans = pa.record_batch(
            [pdf[name].to_numpy() for name in SPAN_ARROW_SCHEMA.names],
            schema=SPAN_ARROW_SCHEMA,
        )
        incoming = (
            _merge_spans([incoming, spans], gap_micros)[0] if len(incoming) else spans
        )
    sessions, session_indices = _merge_spans([stored, incoming], gap_micros)
    state.update((sessions.serialize().to_pybytes(),))
    stored_indices, incoming_indices = np.split(session_indices, [len(stored)])
    stale = stored.filter(
        sessions["first"].to_numpy()[stored_indices] != stored["first"].to_numpy()
    )
    tombstones = pa.record_batch(
        [*stale.columns[:-1], np.zeros(len(stale), np.int64)], schema=SPAN_ARROW_SCHEMA
    )
    changes = [sessions.take(np.unique(incoming_indices)), tombstones]
    # Spark converts each column separately for every group, so emit the changes as serialized batches.
    yield pd.DataFrame(
        {"spans": [batch.serialize().to_pybytes() for batch in changes if len(batch)]}
    )


def _deserialize_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            pa.ipc.read_record_batch(pa.py_buffer(blob), SPAN_ARROW_SCHEMA)
            for blob in batch["spans"].to_pylist()
        ]
        yield from pa.Table.from_batches(
            spans, SPAN_ARROW_SCHEMA
        ).combine_chunks().to_batches()


class RatingSessions(AggregatingJob):
    """Maintains a table of sessions: sequences of a user's ratings with no inactivity gap above ``gap_seconds``.

    An arbitrarily late rating may extend a session or merge two, so there is no watermark. Spark's state store holds
    each user's sessions, whose number is bounded by the time range covered. One call to the state function costs as
    much as processing hundreds of ratings, so users are hashed into ``user_buckets`` state rows, and only buckets with
    new ratings are read. Allow one bucket per few thousand expected users; the bucket count must not change for an
    existing job folder. Ratings are pre-aggregated into tumbling windows of ``gap_seconds``, so a burst from one
    user is reduced to a few rows before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        gap_seconds: int = 1800,
        user_buckets: int = 4096,
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.user_buckets = user_buckets
        schema = f"user_id string, session_start timestamp, session_end timestamp, {TOTALS_SCHEMA}"
        self.table = self._keyed_table("sessions", schema, "user_id", "session_start")

    def transform(self, stream: DataFrame) -> DataFrame:
        gap_micros = self.gap_seconds * MICROS_PER_SECOND
        ratings = filter_valid_ratings(stream, "user_id", "rated_at").select(
            "user_id",
            floor(unix_seconds("rated_at") / self.gap_seconds).alias("slot"),
            unix_micros("rated_at").alias("instant"),
            to_score_units(col("rating")).alias("units"),
        )
        bucket = assign_salt(lit(self.user_buckets), "user_id")
        per_bucket = (
            ratings.mapInArrow(_preaggregate_spans, SPAN_SCHEMA)
            .withColumn("bucket", bucket)
            .groupBy("bucket")
        )
        changes = per_bucket.applyInPandasWithState(
            lambda _, pdf_iter, state: _update_bucket(pdf_iter, state, gap_micros),
            outputStructType="spans binary",
            stateStructType="sessions binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        bounds = {
            "session_start": timestamp_micros("first"),
            "session_end": timestamp_micros("last"),
        }
        return changes.mapInArrow(_deserialize_spans, SPAN_SCHEMA).withColumns(
            {**bounds, DELETED: col("rating_count") == 0}
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "user_id", "session_start", "session_end", "rating_count", avg_rating()
        )
