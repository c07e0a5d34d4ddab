"""Measure the input, shuffle and memory usage of Spark jobs from the session's event log and local directories."""

import json
import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql import SparkSession


def _wait_for_event_log(spark: SparkSession) -> Path:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    return log_path


@contextmanager
def measured(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield task metrics, populated on exit. ``task_rows`` is the maximum shuffle records read by any one task."""
    metrics = SimpleNamespace()
    start_offset = _wait_for_event_log(spark).stat().st_size
    yield metrics
    with _wait_for_event_log(spark).open("rb") as log:
        log.seek(start_offset)
        task_end_events = [
            json.loads(line)
            for line in log
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ]
    tasks = [
        event["Task Metrics"] for event in task_end_events if "Task Metrics" in event
    ]
    metrics.read_rows = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.shuffled_rows = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.shuffled_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics.task_rows = max(
        (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        default=0,
    )
    metrics.task_memory = max(
        (task["Peak Execution Memory"] for task in tasks), default=0
    )


def shuffle_files(spark: SparkSession) -> set[str]:
    """Return the names of the session's shuffle files on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for path in local_dirs
        for _, _, names in os.walk(path)
        for name in names
        if name.endswith(".data")
    }


@contextmanager
def leaving_no_shuffles(spark: SparkSession) -> Iterator[None]:
    """Assert that the block leaks no shuffle files. Polls briefly because Spark removes them asynchronously."""
    existing_files = shuffle_files(spark)
    yield
    deadline = time.monotonic() + 5
    while shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not shuffle_files(spark) - existing_files
