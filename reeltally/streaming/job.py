"""Base classes for streaming jobs, covering query startup and checkpoint recovery."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from reeltally.scratch import materialize, scope
from reeltally.session import STATE_SETTINGS, lent_settings
from reeltally.sinks.versioned import AppendTable, KeyedTable, VersionedTable
from reeltally.sources.streams import stream_ratings

# availableNow runs checkpoint state snapshots. Otherwise the next run would replay a changelog key by key.
CATCH_UP_SETTINGS = STATE_SETTINGS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in a dedicated folder.

    Micro-batch *n* reads the table snapshots preceding version *n* and writes version *n*. On restart,
    Spark replays the unfinished micro-batch with the same rows. Committed writes are skipped and the
    rest are recomputed from the same inputs, which gives exactly-once results.
    """

    # The reader for the input folder, and the static tables that the constructor takes as keyword arguments.
    source = staticmethod(stream_ratings)
    fixed_tables: tuple[str, ...] = ()
    needs_rising_batches = False
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan that feeds :meth:`write_batch`. The source scan can only be pruned here."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the options of ``DataStreamWriter.trigger``."""
        for table in vars(self).values():
            if isinstance(table, VersionedTable):
                table.take_over()
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._process)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # A streaming query copies the session config when it starts.
        with lent_settings(
            stream.sparkSession,
            CATCH_UP_SETTINGS if trigger.get("availableNow") else STATE_SETTINGS,
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _process(self, batch: DataFrame, version: int) -> None:
        with scope(self.spark):
            self.write_batch(batch, version)

    def _keyed_table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", schema, keys=keys, prune=True
        )

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)


class AggregatingJob(StreamJob):
    """A job that aggregates in Spark's state store and upserts the updated groups into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def write_batch(self, batch: DataFrame, version: int) -> None:
        if self.table.has(version):
            # This version is already committed, but the state store only advances if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            self.write_changes(batch, version)

    def write_changes(self, updates: DataFrame, version: int) -> None:
        """Upsert the aggregates updated by a micro-batch."""
        self.table.upsert(updates, version)


def with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add a ``stamp`` column that identifies the micro-batch. Spark reuses the same timestamp on replay."""
    return stream.withColumn("stamp", current_timestamp())


class StatefulLookupJob(StreamJob):
    """A job that looks up the history of incoming rows in Spark's state store, reading only their keys.

    No ratings table is scanned, so the cost of a micro-batch does not grow with the history.
    """

    output_mode = "update"

    # Optional boolean column that write_batch uses to route rows to different tables.
    split_by: str | None = None

    def _process(self, batch: DataFrame, version: int) -> None:
        with scope(self.spark):
            # Computing the batch advances the state store, so it must be computed exactly once and in full.
            self.write_batch(
                materialize(batch, "arrived", split_by=self.split_by), version
            )
