"""Batch writers for text reports and unversioned Parquet tables."""

from collections.abc import Mapping
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from reeltally import filesystem

# Name prefixes of everything a completed or interrupted Spark write leaves in its output directory.
SPARK_OUTPUT_PREFIXES = (
    "part-",
    ".part-",
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".spark-staging",
    "__magic",
)


def validate_output_path(df: DataFrame, path: str, *, replace: bool) -> None:
    """Raise ``FileExistsError`` unless ``df`` can safely be written to ``path``.

    Even with ``replace``, the path is only overwritten if it is a directory of previous Spark output
    and not an input of ``df``. This prevents data loss from a mistyped path.
    """
    fs, hadoop_path = filesystem.locate(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return
    if not replace:
        raise FileExistsError(f"output path {path} already exists")
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    if fs.isFile(hadoop_path) or not all(
        name.startswith(SPARK_OUTPUT_PREFIXES) for name in names
    ):
        raise FileExistsError(
            f"output path {path} holds something other than earlier output"
        )
    output_dir = fs.makeQualified(hadoop_path).toUri().getPath() + "/"
    if any(
        unquote(urlparse(input_file).path).startswith(output_dir)
        for input_file in df.inputFiles()
    ):
        raise FileExistsError(f"output path {path} is also an input")


def _writer(df: DataFrame, path: str, replace: bool) -> DataFrameWriter:
    validate_output_path(df, path, replace=replace)
    return df.write.mode("overwrite" if replace else "errorifexists").options(
        **filesystem.MARK_SUCCESS
    )


def write_report(report: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write the ``report_line`` column as text files, sorted by the report's key (its first column).

    The sort uses range partitioning, so tasks write in parallel and file name order matches key order.
    """
    _writer(
        report.orderBy(report.columns[0]).select("report_line"), path, replace
    ).text(path)


def write_table(df: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame that reads it back."""
    _writer(df, path, replace).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def write_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], path: str
) -> None:
    """Write metrics as a single-row Parquet table with one column per metric."""
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    write_table(spark.range(0, 1, numPartitions=1).select(*columns), path)
