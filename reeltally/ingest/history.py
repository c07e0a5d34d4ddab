"""Append-only rating history, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from reeltally.functions.dates import format_year_month, to_month_index
from reeltally.functions.scores import exact_mean, finite_or_null
from reeltally.ingest.ledger import SEED_VERSION, FileLedger
from reeltally.sinks.versioned import AppendTable
from reeltally.sources.parsing import classify_ratings, filter_accepted
from reeltally.sources.tables import SCHEMAS
from reeltally.sources.text_files import Paths

HISTORY_SCHEMA = f"{SCHEMAS['ratings']}, file_name string, rating_month string"


def _with_month(ratings: DataFrame) -> DataFrame:
    month = coalesce(format_year_month(col("month")), lit("unknown"))
    return ratings.withColumn("month", to_month_index("rated_at")).withColumn(
        "rating_month", month
    )


def table_to_history_rows(ratings: DataFrame) -> DataFrame:
    """Add the ``HISTORY_SCHEMA`` columns to a typed ratings table, keeping invalid rows."""
    return _with_month(ratings.withColumn("file_name", lit(None).cast("string")))


def lines_to_history_rows(lines: DataFrame) -> DataFrame:
    """Parse lines tagged with their ``file_name`` into ratings with the ``HISTORY_SCHEMA`` columns."""
    return _with_month(
        filter_accepted(classify_ratings(lines)).withColumn(
            "batch_no", lit(None).cast("int")
        )
    )


class RatingHistory:
    """Append-only table of all ingested ratings. Rows loaded from files record their source ``file_name``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, HISTORY_SCHEMA, partition_by=["rating_month"]
        )
        self.ledger = FileLedger(self.table)

    def seed(self, ratings: DataFrame) -> None:
        """Initialise the history from a typed table, keeping invalid rows. Repeated calls are no-ops."""
        self.table.append(table_to_history_rows(ratings), SEED_VERSION)

    def add_files(self, paths: Paths) -> list[str]:
        """Append the rating files whose names are new, and return those names."""
        return self.ledger.load_new_files(paths, self._append_lines)

    def monthly_summary(self) -> DataFrame:
        """Return the seeded row count, appended row count and overall mean rating for each month."""
        by_month = self.table.read().groupBy("rating_month")
        return by_month.agg(
            count_if(isnull("file_name")).alias("stored_rows"),
            count("file_name").alias("added_rows"),
            exact_mean(finite_or_null(col("rating"))).alias("avg_rating"),
        )

    def _append_lines(self, lines: DataFrame, version: int) -> None:
        self.table.append(lines_to_history_rows(lines), version)
