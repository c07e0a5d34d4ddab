"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.graph import queries as graph
from reeltally.ingest import queries as ingest
from reeltally.models import queries as models
from reeltally.plans import queries as plans
from reeltally.quality import queries as quality
from reeltally.recommend import queries as recommend
from reeltally.reports import queries as reports
from reeltally.sketches import queries as sketches
from reeltally.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all ``(spark, data_dir)`` query functions, keyed by name and ordered by package."""
    return {
        name: function
        for module in (
            reports,
            plans,
            ingest,
            quality,
            streaming,
            sketches,
            recommend,
            graph,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
