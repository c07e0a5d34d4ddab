"""Command-line interface for the corpus queries: ``python -m reeltally.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from reeltally.llm import queries
from reeltally.session import build_session
from reeltally.sinks.files import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a data directory and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m reeltally.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with tables such as documents.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="new folder to write to"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(args.query(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
