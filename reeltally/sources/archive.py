"""Restore text files from the archived line tables in a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from reeltally.concurrency import run_concurrently
from reeltally.scratch import temporary_folder
from reeltally.sources.tables import read_table
from reeltally.sources.text_files import restore_files

LINE_TABLES = {
    "ratings": "rating_lines",
    "movies": "movie_lines",
    "users": "user_lines",
    "text": "text_lines",
}


@contextmanager
def unpacked(
    spark: SparkSession, data_dir: str, *inputs: str
) -> Iterator[dict[str, str]]:
    """Restore the inputs as text files and yield their directories by input name. The files are deleted on exit."""
    with temporary_folder(spark, "files") as temp_dir:
        restore_tasks = [
            partial(
                restore_files,
                read_table(spark, data_dir, LINE_TABLES[name]),
                f"{temp_dir}/{name}",
            )
            for name in inputs
        ]
        yield dict(zip(inputs, run_concurrently(spark, restore_tasks)))
