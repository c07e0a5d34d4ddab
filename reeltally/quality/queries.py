"""Entry points that run the data quality audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.quality import files, tables
from reeltally.scratch import create_work_folder
from reeltally.sources.archive import LINE_TABLES, unpacked
from reeltally.sources.tables import read_table, read_tables, table_path


def input_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each archived file by verdict, and quarantine the malformed ones."""
    with unpacked(spark, data_dir, *files.INPUTS) as paths:
        return files.input_line_audit(
            spark,
            **paths,
            quarantine=f"{create_work_folder(spark, 'line_audit')}/quarantine",
        )


def misplaced_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag archived files that were passed as the wrong input."""
    lines = {
        name: read_table(spark, data_dir, LINE_TABLES[name]) for name in files.INPUTS
    }
    return files.detect_misplaced_files(**lines)


def rating_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored schema of the ratings table, and compute data quality metrics per batch."""
    return tables.rating_table_audit(
        spark.read.parquet(table_path(data_dir, "ratings"))
    )


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown, unused, duplicate and conflicting movie and user IDs."""
    return tables.key_integrity_report(
        **read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings excluded from each breakdown, by reason."""
    return tables.report_exclusions(
        **read_tables(spark, data_dir, "ratings", "movies", "users")
    )


def batch_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each batch's score distribution from all prior batches."""
    return tables.batch_score_drift(read_table(spark, data_dir, "ratings"))
