"""Spark session builder with the library's default configuration.

These defaults only improve performance or reduce console output. No job requires them.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Streaming state grows with the history, so store it in RocksDB rather than on the heap. Row count tracking is
# disabled because it adds a read to every write.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE split skewed partitions and use a shuffled hash join when every partition is small enough.
    # Ratings compress to a few bytes each, so Spark's default sizes would put too many rows in each task.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **STATE_SETTINGS,
    # Iterations and micro-batches repeat the same plans, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active ``with`` blocks, across all threads, using each session's temporary settings.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_settings_lock = Lock()


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _setting_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in applied_keys:
            spark.conf.set(key, settings[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("reeltally").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
