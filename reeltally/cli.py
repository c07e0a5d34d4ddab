"""Command-line interface: ``python -m reeltally --help``.

Each command is a library function, and its options are that function's keyword arguments.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.ingest import loads, updates
from reeltally.models.selection import select_rating_model
from reeltally.quality.files import input_line_audit, misplaced_input_check
from reeltally.registry import all_queries
from reeltally.reports import jobs as reports
from reeltally.reports.suite import all_reports_run
from reeltally.session import build_session
from reeltally.sinks.files import write_table
from reeltally.sources.tables import read_table
from reeltally.streaming.service import JOBS, watch


def query(
    spark: SparkSession,
    *,
    name: str,
    data: str,
    output: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Run a built-in query on a data directory, and write the result as Parquet or show its first rows."""
    result = all_queries()[name](spark, data)
    return write_table(result, output, replace=replace) if output else result


def train_rating_model(spark: SparkSession, *, data: str, output: str) -> DataFrame:
    """Evaluate rating model hyperparameters on the latest batches, and save the best model."""
    return select_rating_model(read_table(spark, data, "ratings"), model_path=output)


# Non-display commands only write output; display commands also print their result.
NON_DISPLAY_COMMANDS = (
    reports.movie_rating_report,
    reports.top_movie_report,
    reports.genre_rating_report,
    reports.gender_rating_report,
    reports.age_band_rating_report,
    reports.word_count_report,
    loads.load_ratings,
    loads.load_movies,
    loads.load_users,
    updates.update_catalog,
    updates.update_users,
    updates.update_history,
    updates.update_movie_stats,
    updates.apply_delivery,
)
DISPLAY_COMMANDS = (
    all_reports_run,
    input_line_audit,
    misplaced_input_check,
    query,
    watch,
    train_rating_model,
)

_PATH_ARG_OPTIONS = {"nargs": "+", "metavar": "PATH"}
OPTIONS = {
    "ratings": {**_PATH_ARG_OPTIONS, "help": "rating files, folders or glob patterns"},
    "movies": {
        **_PATH_ARG_OPTIONS,
        "help": "catalogue files, folders or glob patterns",
    },
    "users": {**_PATH_ARG_OPTIONS, "help": "user files, folders or glob patterns"},
    "text": {**_PATH_ARG_OPTIONS, "help": "text files, folders or glob patterns"},
    "output": {"help": "folder to write to"},
    "replace": {
        "action": argparse.BooleanOptionalAction,
        "help": "replace earlier output (default: %(default)s)",
    },
    "table": {"help": "folder that keeps the typed rows"},
    "quarantine": {"help": "folder for the malformed lines"},
    "min_ratings": {
        "type": int,
        "help": "ratings that a movie needs (default: %(default)s)",
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of those that 'list' prints",
    },
    "data": {"help": "folder with tables such as movies.parquet"},
    "job": {"choices": list(JOBS), "help": "what to keep up to date"},
    "inbox": {"help": "folder in which new files appear"},
    "folder": {"help": "the job's own folder, for its tables and its checkpoint"},
    "every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running and look for new files this often",
    },
    "batch_bytes": {
        "type": int,
        "help": "how much a micro-batch takes at most (default: 64 MiB per core)",
    },
}


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Movie-rating analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func in (*NON_DISPLAY_COMMANDS, *DISPLAY_COMMANDS):
        summary = _get_docstring_summary(func)
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=func)
        for name, param in inspect.signature(func).parameters.items():
            if param.kind is param.KEYWORD_ONLY:
                default_kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", **OPTIONS[name], **default_kwargs
                )
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exits with status 2 for wrong arguments, and 1 for a missing input or a refused output."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, func in all_queries().items():
            print(f"{name:31}{_get_docstring_summary(func)}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = command(build_session(), **options)
    except (FileExistsError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if command in DISPLAY_COMMANDS:
        result.show(50, truncate=60)
