"""Read and write text files as DataFrames with ``file_name`` and ``line_text`` columns.

A logical text file is either a plain file or a ``file_name=<name>`` partition directory of part files.
The latter lets tasks write one large file in parallel; all its parts are read under the same name.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

Paths = str | Sequence[str]

FILE_PARTITION_PREFIX = "file_name="
EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def as_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def _scan(spark: SparkSession, paths: Paths, file_format: str) -> DataFrame:
    try:
        return spark.read.load(as_list(paths), file_format, recursiveFileLookup=True)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(
                f"missing input {exc.getMessageParameters()['path']}"
            ) from None
        raise


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text. Decoding is slow and rarely needed, so skip values without a ``%``."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def _with_file_name(source_df: DataFrame, column: str) -> DataFrame:
    """Select ``column``, each row's ``file_name``, and whether that file is a partition directory (``in_parts``).

    The source path is URI-encoded, and partition values are escaped a second time.
    """
    parent_dir = col("folder")
    name = col("name")
    is_partitioned = col("in_parts")
    df = source_df.select(
        column, substring_index("_metadata.file_path", "/", -2).alias("name")
    )
    df = df.withColumn("folder", substring_index(name, "/", 1))
    df = df.withColumn("in_parts", parent_dir.startswith(FILE_PARTITION_PREFIX))
    escaped = when(is_partitioned, substring_index(parent_dir, "=", -1)).otherwise(
        substring_index(name, "/", -1)
    )
    df = df.withColumn("name", escaped).withColumn("name", _unescape(name))
    file_name = (
        when(~is_partitioned, name)
        .when(name == EMPTY_PARTITION_VALUE, "")
        .otherwise(_unescape(name))
    )
    return df.select(column, file_name.alias("file_name"), is_partitioned)


def lines_with_file_name(source_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text file source."""
    return _with_file_name(source_df, "value").select(
        "file_name", col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, paths: Paths, *, named: bool = True) -> DataFrame:
    """Read lines from files, directories and glob patterns, including ``file_name`` if ``named`` is true.

    Lines may end in LF or CRLF. Raises ``FileNotFoundError`` if a path matches nothing.
    """
    source_df = _scan(spark, paths, "text")
    return lines_with_file_name(source_df) if named else source_df.toDF("line_text")


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """List the ``file_name`` and ``path`` of each text file under ``paths`` without opening the files."""
    files = _with_file_name(_scan(spark, paths, "binaryFile"), "path")
    path = when(col("in_parts"), regexp_replace("path", r"/[^/]*\z", "")).otherwise(
        col("path")
    )
    return files.select("file_name", path.alias("path")).distinct()


def restore_files(archived_lines: DataFrame, folder: str) -> str:
    """Write a table of ``file_name``, ``line_no`` and ``line_text`` as text files in a new directory.

    Each task writes one part file per file name, which avoids a shuffle and keeps a large
    file from being written by a single task.
    """
    sorted_lines = archived_lines.sortWithinPartitions("file_name", "line_no").select(
        "file_name", "line_text"
    )
    sorted_lines.write.partitionBy("file_name").text(folder)
    return folder
