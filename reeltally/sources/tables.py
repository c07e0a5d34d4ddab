"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

ARCHIVED_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "ratings": "user_id string, movie_id string, rating double, rated_at timestamp, batch_no int",
    "movies": "movie_id string, title string, genres array<string>",
    "users": "user_id string, gender string, age int, occupation string, zip_code string",
    "documents": "doc_id bigint, text string",
    "rating_lines": ARCHIVED_LINES_SCHEMA,
    "movie_lines": ARCHIVED_LINES_SCHEMA,
    "user_lines": ARCHIVED_LINES_SCHEMA,
    "text_lines": ARCHIVED_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name, suitable for passing as keyword arguments."""
    return {name: read_table(spark, data_dir, name) for name in names}


def check_schema(df: DataFrame, name: str) -> None:
    """Raise a ``ValueError`` listing any columns that are missing, unexpected or of the wrong type."""
    expected = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    actual = dict(df.dtypes)
    mismatches = [
        f"{column}: expected {expected.get(column, 'no such column')}, found {actual.get(column, 'no such column')}"
        for column in expected | actual
        if expected.get(column) != actual.get(column)
    ]
    if mismatches:
        raise ValueError(
            f"the {name} table has the wrong schema ({'; '.join(mismatches)})"
        )
