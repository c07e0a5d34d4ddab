"""Entry points that run the reports on a data directory's archived text files and write to a new work directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.reports import suite
from reeltally.scratch import create_work_folder
from reeltally.sources.archive import unpacked


def _run_report_job(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], *inputs: str
) -> DataFrame:
    work_dir = create_work_folder(spark, job.__name__)
    with unpacked(spark, data_dir, *inputs) as paths:
        return job(
            spark, **paths, output=f"{work_dir}/report", table=f"{work_dir}/table"
        )


def all_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six reports and return their line and byte counts."""
    with unpacked(spark, data_dir, "ratings", "movies", "users", "text") as paths:
        return suite.all_reports_run(
            spark, **paths, output=create_work_folder(spark, "reports")
        )
