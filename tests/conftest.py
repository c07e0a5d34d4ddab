"""Shared fixtures for the Spark session and test data folders."""

import os
import sys
from pathlib import Path

import pytest

from reeltally.session import build_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")

# Excluded from the event log, since the tests only read task-end events.
BULKY_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("JobStart", "StageSubmitted", "StageCompleted", "TaskStart")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a small local session in a time zone far from UTC, to expose any dependence on the session time zone."""
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    # The inputs are tiny, so tests run fastest with only the JVM's C1 JIT compiler.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(BULKY_EVENTS),
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data folders by name: two sample sizes, plus synthetic edge-case, mostly invalid and empty datasets."""
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    synthetic = {
        "awkward": made_up.edge_case_tables(),
        "unusable": made_up.mostly_invalid_tables(),
        "empty": {},
    }
    return {
        "small": str(samples_dir / "sf0.001"),
        "medium": str(samples_dir / "sf0.01"),
        **{
            name: made_up.write_folder(tmp_path_factory.mktemp(name), tables)
            for name, tables in synthetic.items()
        },
    }
