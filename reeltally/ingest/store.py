"""Rating, movie and user tables, updated together in one atomic commit per delivery.

A delivery's tables are staged in ``<table>/release=<name>`` directories under a new random name. They become
visible when a final atomic write commits that name to the ``releases`` log. Readers therefore see either all old
or all new tables, and never the output of an interrupted run. Only one writer at a time is supported.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reeltally import filesystem
from reeltally.concurrency import run_concurrently
from reeltally.ingest.history import (
    HISTORY_SCHEMA,
    lines_to_history_rows,
    table_to_history_rows,
)
from reeltally.ingest.ledger import content_digest, read_file_lines, find_new_files
from reeltally.ingest.merges import plan_merge, take_delivered, take_filled
from reeltally.ingest.restatement import FIGURES_SCHEMA, TableChange, restate_figures
from reeltally.operators.dimensions import deduplicate_by_key
from reeltally.operators.joins import lookup
from reeltally.quality.files import detect_misplaced_files
from reeltally.scratch import materialize, scope
from reeltally.sinks.versioned import AppendTable, empty_dataframe
from reeltally.sources.parsing import parse_movies, parse_users
from reeltally.sources.tables import SCHEMAS
from reeltally.sources.text_files import Paths, read_lines

# Table schemas, grouped by whether a release appends to the table or overwrites it.
APPEND_TABLES = {"ratings": HISTORY_SCHEMA, "loaded_files": "file_name string"}
OVERWRITE_TABLES = {
    "movies": SCHEMAS["movies"],
    "users": SCHEMAS["users"],
    "figures": FIGURES_SCHEMA,
    "held_back": "input string, file_name string, line_count bigint, looks_like string",
}
TABLES = APPEND_TABLES | OVERWRITE_TABLES


class Release:
    """A snapshot of the store after the releases in ``names`` (oldest first). Immutable once committed."""

    def __init__(self, spark: SparkSession, path: str, names: list[str]):
        self.spark = spark
        self.path = path
        self.names = names

    def read(self, table: str, *, added_only: bool = False) -> DataFrame:
        """Read one of ``TABLES``. With ``added_only``, read only the rows written by the last release."""
        names = (
            self.names if table in APPEND_TABLES and not added_only else self.names[-1:]
        )
        if not names:
            return empty_dataframe(self.spark, TABLES[table])
        reader = self.spark.read.schema(f"{TABLES[table]}, release string").option(
            "basePath", f"{self.path}/{table}"
        )
        return reader.parquet(
            *(filesystem.escape_glob(self._folder(table, name)) for name in names)
        ).drop("release")

    def successor(self) -> "Release":
        """Create the next release, to be written and then committed."""
        return Release(self.spark, self.path, [*self.names, uuid.uuid4().hex])

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this release's partition of a table and return a scan of it. Ratings are also partitioned by month."""
        rows = rows.select(StructType.fromDDL(TABLES[table]).fieldNames())
        by_month = "rating_month" in rows.columns
        writer = (
            rows.hint("rebalance", "rating_month").write.partitionBy("rating_month")
            if by_month
            else rows.write
        )
        writer.parquet(self._folder(table, self.names[-1]))
        return self.read(table, added_only=True)

    def _folder(self, table: str, name: str) -> str:
        return f"{self.path}/{table}/release={name}"


class RatingStore:
    """Versioned tables in one directory. For a consistent snapshot, read all tables from one :meth:`current` result."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._log = AppendTable(
            spark, f"{path}/releases", "number int, name string, delivery string"
        )

    def current(self) -> Release:
        """Return the latest committed release. A new store has empty tables."""
        return Release(self.spark, self.path, list(self._entered().values()))

    def seed(self, ratings: DataFrame, *, movies: DataFrame, users: DataFrame) -> None:
        """Initialise the store from typed tables. No-op if already seeded; raises if a delivery was applied first."""
        if "seed" in (committed := self._entered()):
            return
        if committed:
            raise ValueError(
                f"{self.path} has taken deliveries without a history, and can't be seeded any more"
            )
        seed_release = self.current().successor()
        tables = {
            name: empty_dataframe(self.spark, schema) for name, schema in TABLES.items()
        }
        tables["ratings"] = table_to_history_rows(ratings)
        for name, rows in (("movies", movies), ("users", users)):
            tables[name] = deduplicate_by_key(
                rows.select(tables[name].columns), tables[name].columns[0]
            )
        run_concurrently(
            self.spark,
            [partial(seed_release.write, name, rows) for name, rows in tables.items()],
        )
        self._enter(seed_release, "seed")

    def apply(self, *, ratings: Paths, movies: Paths, users: Paths) -> Release:
        """Ingest a delivery of text files and return its release. Reapplying a delivery is a no-op.

        Files that appear to belong to another input are rejected entirely, and rating files whose names were already
        loaded are skipped. Movies and users are upserted; null or empty user values don't overwrite stored ones.
        """
        inputs = {"ratings": ratings, "movies": movies, "users": users}
        lines = {name: read_lines(self.spark, paths) for name, paths in inputs.items()}
        with scope(self.spark):
            # A digest is a sum of line hashes, so per-file digests add up to the digest of the whole input.
            file_checks = materialize(
                detect_misplaced_files(
                    **lines, digest=content_digest("file_name", "line_text")
                ),
                "checked",
            )
            digests = dict(file_checks.groupBy("input").sum("digest").collect())
            delivery_id = " ".join(str(digests.get(name)) for name in inputs)
            committed = self._entered()
            previous = Release(self.spark, self.path, list(committed.values()))
            if delivery_id in committed:
                return Release(
                    self.spark,
                    self.path,
                    previous.names[: list(committed).index(delivery_id) + 1],
                )

            staged = previous.successor()
            misplaced_files = staged.write("held_back", file_checks.filter("misplaced"))
        rejected = {
            name: misplaced_files.filter(col("input") == name).select("file_name")
            for name in inputs
        }

        def append_ratings() -> DataFrame:
            files = find_new_files(
                self.spark,
                ratings,
                previous.read("loaded_files").union(rejected["ratings"]),
            )
            staged.write("loaded_files", self.spark.createDataFrame(files))
            new_lines = (
                read_file_lines(self.spark, files["path"].to_pylist())
                if files.num_rows
                else lines["ratings"].limit(0)
            )
            return staged.write("ratings", lines_to_history_rows(new_lines))

        def merge(name: str, parse: Callable, resolve: Callable) -> TableChange:
            before = previous.read(name)
            accepted = lookup(lines[name], rejected[name], "file_name", "left_anti")
            return TableChange(
                before,
                staged.write(
                    name, plan_merge(before, parse(accepted), resolve, whole=True)
                ),
            )

        merge_specs = [
            ("movies", parse_movies, take_delivered),
            ("users", parse_users, take_filled),
        ]
        new_ratings, movie_change, user_change = run_concurrently(
            self.spark,
            [append_ratings, *(partial(merge, *spec) for spec in merge_specs)],
        )
        staged.write(
            "figures",
            restate_figures(
                previous.read("ratings"),
                new_ratings,
                movies=movie_change,
                users=user_change,
            ),
        )
        self._enter(staged, delivery_id)
        return staged

    def _entered(self) -> dict[str, str]:
        """Return the committed release names keyed by delivery digest, oldest first."""
        return {
            delivery_id: name
            for _, name, delivery_id in sorted(self._log.read().collect())
        }

    def _enter(self, release: Release, delivery_id: str) -> None:
        entry = lit(len(release.names)), lit(release.names[-1]), lit(delivery_id)
        row = (
            self.spark.range(1, numPartitions=1).select(*entry).toDF(*self._log.columns)
        )
        self._log.append(row, len(release.names))
