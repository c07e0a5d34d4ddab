"""Versioned Parquet tables with atomic appends and upserts.

Each write goes to a new ``commit=<version>-<kind>-<attempt>`` directory and becomes visible once
Spark writes its success marker. Nothing in a table is renamed or overwritten, so:

* an interrupted write leaves the table unchanged, even on object stores;
* writing an existing version is a no-op, which makes retries and replayed batches idempotent;
* a job can read the table's previous state while it writes a new version.

A table supports only one writer at a time.
"""

import uuid
from bisect import insort
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from reeltally import filesystem
from reeltally.scratch import materialize, move_partition, scope

SNAPSHOT = "snapshot"
CHANGES = "changes"
DELETED = "deleted"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty at planning time."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


class Commit(NamedTuple):
    """A completed write. A snapshot includes, and sorts after, the changes of the same version."""

    version: int
    kind: str
    folder: str


class VersionedTable:
    """Base class providing versioned, atomic writes for append-only and keyed tables."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._own_commits: list[Commit] = []
        self._remembered: list[Commit] | None = None

    def take_over(self) -> None:
        """Cache the commit list and maintain it in memory. Only safe while this instance is the sole writer."""
        self._remembered = self._find("*")

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return completed commits, oldest first, optionally limited to versions below ``before``."""
        all_commits = self._find("*") if self._remembered is None else self._remembered
        return [
            commit
            for commit in all_commits
            if before is None or commit.version < before
        ]

    def has(self, version: int) -> bool:
        """Return whether the version has been committed."""
        return bool(self._find(f"{version:012d}-*"))

    def versions(self) -> set[int]:
        """Return the committed version numbers."""
        return {commit.version for commit in self.commits()}

    def next_version(self) -> int:
        """Return the version to assign to a write that does not specify one."""
        return max(self.versions(), default=-1) + 1

    def _find(self, name_pattern: str) -> list[Commit]:
        pattern = f"{filesystem.escape_glob(self.path)}/commit={name_pattern}/{filesystem.SUCCESS_MARKER}"
        commits = []
        for marker in filesystem.expand_glob(self.spark, pattern):
            commit_dir = marker.rpartition("/")[0]
            version, kind, _ = commit_dir.rpartition("=")[2].split("-")
            commits.append(Commit(int(version), kind, commit_dir))
        return sorted(commits)

    def _write(
        self,
        df: DataFrame,
        version: int | None,
        kind: str,
        partition_by: Sequence[str] = (),
        part: str | None = None,
    ) -> None:
        version = self.next_version() if version is None else version
        commit_name = f"{version:012d}-{kind}"
        if self._find(f"{commit_name}-*"):
            return
        commit_dir = f"{self.path}/commit={commit_name}-{uuid.uuid4().hex}"
        moved = part and not partition_by and move_partition(df, part, commit_dir)
        # If the files were moved into place, an empty append adds the success marker.
        writer = df.limit(0).write.mode("append") if moved else df.write
        writer.options(**filesystem.MARK_SUCCESS).partitionBy(*partition_by).parquet(
            commit_dir
        )
        self._own_commits.append(Commit(version, kind, commit_dir))
        if self._remembered is not None:
            insort(self._remembered, self._own_commits[-1])

    def _scan(self, commits: Sequence[Commit], extra_columns: str = "") -> DataFrame:
        """Read the given commits, adding a ``commit`` column that sorts in version order."""
        schema = f"{self.schema}, {extra_columns} commit string"
        if not commits:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(filesystem.escape_glob(commit.folder) for commit in commits)
        )


class AppendTable(VersionedTable):
    """An append-only table, optionally partitioned by the ``partition_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by

    def append(
        self, df: DataFrame, version: int | None = None, *, part: str | None = None
    ) -> None:
        """Append ``df``. Rebalancing writes one file per small partition and splits large ones across many.

        If ``df`` is an entire partition of an intermediate table, pass its name as ``part``. Where possible,
        its files are then moved instead of being rewritten, which removes them from the intermediate table.
        """
        df = df.select(*self.columns)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        self._write(df, version, CHANGES, self.partition_by, part)

    def read(self, *, before: int | None = None) -> DataFrame:
        """Read all rows, optionally limited to versions below ``before``."""
        return self._scan(self.commits(before)).select(*self.columns)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per non-null key.

    The first write is a snapshot. Later upserts write only changed rows, which readers merge with it. Every
    ``compact_after`` upserts, the table is compacted into a new snapshot if the changes have reached 10% of the
    previous snapshot's size. This keeps reads cheap and bounds write amplification. With ``prune``, the
    instance then deletes the :meth:`superseded` commits that it wrote itself.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        keys: Sequence[str],
        compact_after: int = 16,
        prune: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.values = [column for column in self.columns if column not in self.keys]
        self.compact_after = compact_after
        self.prune = prune

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df``, which must have one row per key."""
        self._write(df.select(*self.columns), version, SNAPSHOT)
        if self.prune:
            self._remove_own_superseded()

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Rows where ``deleted`` is true delete their key."""
        df = df if DELETED in df.columns else df.withColumn(DELETED, lit(False))
        if not self.commits(before=version):
            self.replace(df.filter(~col(DELETED)), version)
            return
        self._write(df.select(*self.columns, DELETED), version, CHANGES)
        snapshot, changes = self._in_force()
        if (
            changes
            and len(changes) % self.compact_after == 0
            and 10 * self._bytes(changes) >= self._bytes(snapshot)
        ):
            self.replace(self.read(), changes[-1].version)

    def accumulate(self, increments: DataFrame, version: int) -> None:
        """Add the increments, one row per key, to the values stored before ``version``."""
        with self.compare(increments.select(*self.columns), before=version) as (
            incoming,
            existing,
        ):
            sums = [F.sum(column).alias(column) for column in self.values]
            self.upsert(
                incoming.union(existing).groupBy(*self.keys).agg(*sums), version
            )

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        ``matching`` contains a subset of the key columns and filters the result with a semi join. The filter
        is applied before versions are merged, so looking up a small batch shuffles only the matching rows.
        """

        def filter_matching(df: DataFrame) -> DataFrame:
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        snapshot, changes = self._in_force(before)
        snapshot_df = filter_matching(self._scan(snapshot))
        if not changes:
            return snapshot_df.select(*self.columns)
        changes_df = filter_matching(self._scan(changes, f"{DELETED} boolean,"))
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        if len(changes) > 1:
            latest_change = max_by(struct(*self.values, DELETED), "commit").alias(
                "newest"
            )
            changes_df = (
                changes_df.groupBy(*self.keys)
                .agg(latest_change)
                .select(*self.keys, "newest.*")
            )
        return unchanged_df.select(*self.columns).union(
            changes_df.filter(~col(DELETED)).select(*self.columns)
        )

    def read_unreconciled(self) -> DataFrame:
        """Read the current rows plus those replaced or deleted since the last snapshot, avoiding a shuffle."""
        snapshot, changes = self._in_force()
        unmerged_df = self._scan([*snapshot, *changes], f"{DELETED} boolean,")
        return unmerged_df.filter(f"{DELETED} is not true").select(*self.columns)

    @contextmanager
    def compare(
        self, df: DataFrame, *, on: Sequence[str] = (), before: int | None = None
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``df`` and the existing rows that match it on the full key, or on the key columns in ``on``.

        Both depend on ``df``, so unless the table is still empty, it is materialized for the duration of the
        ``with`` block. Caching would preserve every shuffle partition, and the upsert would write a file for each.
        """
        with scope(self.spark):
            df = materialize(df, "arrived") if self.commits(before) else df
            yield df, self.read(before=before, matching=df.select(*(on or self.keys)))

    def upserted(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in the given version."""
        commits = self._find(f"{version:012d}-*")
        return (
            self._scan(commits[:1], f"{DELETED} boolean,")
            .filter(f"{DELETED} is not true")
            .select(*self.columns)
        )

    def superseded(self) -> list[Commit]:
        """Return the commits before the second-to-last snapshot, which are only needed to read those old versions."""
        commits = self.commits()
        snapshots = [commit for commit in commits if commit.kind == SNAPSHOT]
        return commits[: commits.index(snapshots[-2])] if len(snapshots) > 1 else []

    def _bytes(self, commits: Sequence[Commit]) -> int:
        return sum(
            filesystem.get_size_bytes(self.spark, commit.folder) for commit in commits
        )

    def _remove_own_superseded(self) -> None:
        superseded_ids = {(commit.version, commit.kind) for commit in self.superseded()}
        for commit in [
            c for c in self._own_commits if (c.version, c.kind) in superseded_ids
        ]:
            fs, hadoop_path = filesystem.locate(self.spark, commit.folder)
            fs.delete(hadoop_path, True)
            self._own_commits.remove(commit)
            if self._remembered is not None:
                self._remembered.remove(commit)

    def _in_force(self, before: int | None = None) -> tuple[list[Commit], list[Commit]]:
        """Return the latest snapshot, as a list of at most one commit, and the change commits after it."""
        snapshot, changes = [], []
        for commit in self.commits(before):
            if commit.kind == SNAPSHOT:
                snapshot, changes = [commit], []
            else:
                changes.append(commit)
        return snapshot, changes
