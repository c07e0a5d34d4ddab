"""Exactly-once ingestion of text files into a table."""

from collections.abc import Callable, Iterable
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, xxhash64

from reeltally import filesystem
from reeltally.sinks.versioned import AppendTable, VersionedTable
from reeltally.sources.text_files import Paths, list_files, read_lines

# Version reserved for a table's initial load. Deliveries get higher versions.
SEED_VERSION = 0


def read_file_lines(spark: SparkSession, literal_paths: Iterable[str]) -> DataFrame:
    """Read lines and their file names from literal paths, without glob expansion."""
    return read_lines(spark, [filesystem.escape_glob(path) for path in literal_paths])


def content_digest(*columns: str) -> Column:
    """Return an order-independent aggregate checksum of ``columns``. Duplicate rows affect the result."""
    return F.sum(xxhash64(*columns).cast("decimal(38, 0)"))


def _validate_duplicate_files(
    spark: SparkSession, paths_by_name: dict[str, list[str]]
) -> None:
    """Check that files sharing a name have the same digest. Each job reads the nth copy of every name."""
    first_digests = None
    for batch_paths in zip_longest(*paths_by_name.values()):
        per_file = read_file_lines(spark, filter(None, batch_paths)).groupBy(
            "file_name"
        )
        digests = dict(per_file.agg(content_digest("line_text")).collect())
        first_digests = digests if first_digests is None else first_digests
        for name, path in zip(paths_by_name, batch_paths):
            if path and digests.get(name) != first_digests.get(name):
                raise FileExistsError(
                    f"{paths_by_name[name][0]} and {path} have the same name but different lines"
                )


def find_new_files(
    spark: SparkSession, paths: Paths, known_files: DataFrame
) -> pa.Table:
    """Return the ``file_name`` and one ``path`` for each input file whose name isn't in ``known_files``.

    Raises ``FileExistsError`` if two new files share a name but differ in content, since only one could be loaded.
    """
    by_name = (
        list_files(spark, paths)
        .join(known_files, "file_name", "left_anti")
        .groupBy("file_name")
    )
    new_files = by_name.agg(
        F.min("path").alias("path"), sort_array(collect_list("path")).alias("copies")
    ).toArrow()
    copies = zip(new_files["file_name"].to_pylist(), new_files["copies"].to_pylist())
    _validate_duplicate_files(
        spark, {name: file_paths for name, file_paths in copies if len(file_paths) > 1}
    )
    return new_files.drop("copies")


class FileLedger:
    """Write-ahead log of the file names loaded into a table.

    Before files are loaded, their names are recorded with the target table version. An entry is valid
    only once the table commits that version, so rows and file names become visible atomically.
    Entries from an interrupted load stay invalid because their version is never reused.
    """

    def __init__(self, table: VersionedTable):
        self._table = table
        self._entries = AppendTable(
            table.spark,
            f"{table.path}/_loaded_files",
            "file_name string, version bigint",
        )

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` and ``version`` of every file committed to the table."""
        uncommitted_versions = self._entries.versions() - self._table.versions()
        return self._entries.read().filter(~col("version").isin(uncommitted_versions))

    def load_new_files(
        self, paths: Paths, write: Callable[[DataFrame, int], None]
    ) -> list[str]:
        """Call ``write(lines, version)`` with the files that aren't loaded yet, and return their names.

        Files are identified by name only, regardless of directory. Previously loaded files are not opened.
        """
        spark = self._table.spark
        new_files = find_new_files(spark, paths, self.loaded_files())
        if new_files.num_rows:
            version = max(
                SEED_VERSION + 1,
                self._table.next_version(),
                self._entries.next_version(),
            )
            self._entries.append(
                spark.createDataFrame(new_files).withColumn("version", lit(version)),
                version,
            )
            write(read_file_lines(spark, new_files["path"].to_pylist()), version)
        return sorted(new_files["file_name"].to_pylist())
