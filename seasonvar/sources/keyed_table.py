"""A merge-on-read Parquet table with one row per key, stored as immutable commit folders."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from seasonvar.sources import editions, files

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_COMMIT_FOLDER_RE = re.compile(r"(\d+)-(changes|snapshot)")


class _Commit(NamedTuple):
    version: int
    kind: str
    path: str


class _TableState(NamedTuple):
    """The commit folders that make up the table at a given version, newest first."""

    changes: list[str]
    snapshots: list[str]


class KeyedTable:
    """Upserts on plain Parquet, with a cost proportional to the batch size, not the table size.

    Each upsert writes a new numbered folder that becomes visible once Spark adds the success
    marker, so an interrupted write leaves the last committed state readable. Reads deduplicate by
    key, keeping the row with the highest ``precedence`` values and breaking ties by latest
    version. Upserts are idempotent, and key comparison is null-safe.

    Changes are compacted into a snapshot once a key could appear in ``max_folders`` folders.
    ``partition`` names a non-null integer column, such as a month, that is determined by the key.
    When it is set, a snapshot rewrites only the changed partitions, each in its own folder, and
    leaves the others in place. Files are never deleted; :meth:`superseded` lists the folders that
    can be cleaned up. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        max_folders: int = 16,
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.max_folders = max_folders
        self.partition = partition
        self._stored = StructType(list(self.schema))
        self._stored.add(DELETED_COLUMN, BooleanType()).add(_VERSION_COLUMN, LongType())
        self._snapshots = partition and editions.VersionReader(
            spark, self._stored, partition
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if nothing has been committed."""
        committed = (
            c for c in self._folders() if files.is_write_complete(self.spark, c.path)
        )
        return next((commit.version for commit in committed), 0)

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless a commit exists. Rows must be unique by key."""
        if not self.version():
            self._write(df, "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows that are unique by key. A true ``DELETED_COLUMN`` value deletes the key."""
        self._write(df, "changes")
        state = self._state()
        if len(state.changes) + bool(state.snapshots) >= self.max_folders:
            self.compact()

    def compact(self) -> None:
        """Compact pending changes into a snapshot so the table can be read without a shuffle."""
        state = self._state()
        if state.changes:
            self._write(
                self._winners(self._scan(state, self._changed(state))), "snapshot"
            )

    def read(
        self,
        version: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read the table, or the given ``partitions``, as of ``version`` (latest by default).

        ``narrow`` filters the stored rows by key before the deduplication shuffle.
        Partitions that are unchanged since their last snapshot skip the shuffle entirely.
        """
        state = self._state(version)
        df = self._scan(state, partitions)
        if narrow:
            df = narrow(df)
        if self.partition and state.changes and state.snapshots:
            is_changed = expr(
                editions.build_partition_filter(self.partition, self._changed(state))
            )
            df = self._winners(df.filter(is_changed)).union(df.filter(~is_changed))
        elif len(state.changes) + bool(state.snapshots) > 1:
            df = self._winners(df)
        return df.filter(~col(DELETED_COLUMN)).select(*self.schema.names)

    def stored_rows(
        self, version: int | None = None, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the stored rows without deduplication, for checks that need no shuffle."""
        return self._scan(self._state(version), partitions).select(*self.schema.names)

    def changes(self, after: int, until: int | None = None) -> DataFrame:
        """Return all rows upserted in versions ``(after, until]``, including superseded rows."""
        candidates = [
            c for c in self._folders() if c.version > after and c.kind == "changes"
        ]
        candidates = [
            commit.path
            for commit in candidates
            if until is None or commit.version <= until
        ]
        committed_paths = [
            path for path in candidates if files.is_write_complete(self.spark, path)
        ]
        return self._scan(_TableState(committed_paths, [])).select(*self.schema.names)

    def superseded(self) -> list[str]:
        """List the folders replaced by later snapshots, which only time travel reads still need."""
        changes, snapshots = self._state()
        if self.partition:
            snapshots = [*snapshots[:1], *self._snapshots.current_partitions(snapshots)]
        version = self.version()
        active_paths = {*changes, *snapshots}
        return [
            c.path
            for c in self._folders()
            if c.version < version and c.path not in active_paths
        ]

    def _folders(self) -> list[_Commit]:
        matches = map(
            _COMMIT_FOLDER_RE.fullmatch, files.children(self.spark, self.path)
        )
        commits = [
            _Commit(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m
        ]
        return sorted(commits, reverse=True)

    def _state(self, version: int | None = None) -> _TableState:
        state = _TableState([], [])
        for commit in self._folders():
            is_snapshot = commit.kind == "snapshot"
            is_needed = not state.snapshots or (is_snapshot and self.partition)
            in_range = version is None or commit.version <= version
            if (
                is_needed
                and in_range
                and files.is_write_complete(self.spark, commit.path)
            ):
                (state.snapshots if is_snapshot else state.changes).append(commit.path)
        return state

    def _changed(self, state: _TableState) -> list[int] | None:
        if not self.partition:
            return None
        return editions.list_partitions(
            self._scan(_TableState(state.changes, [])), self.partition
        )

    def _scan(
        self, state: _TableState, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        unpartitioned_paths = (
            state.changes if self.partition else [*state.changes, *state.snapshots]
        )
        reader = self.spark.read.schema(self._stored)
        df = (
            reader.parquet(*unpartitioned_paths)
            if unpartitioned_paths
            else editions.create_empty_df(self.spark, self._stored)
        )
        if partitions is not None:
            df = df.filter(editions.build_partition_filter(self.partition, partitions))
        if self.partition and state.snapshots:
            df = df.union(self._snapshots.read(state.snapshots, partitions))
        return df

    def _winners(self, df: DataFrame) -> DataFrame:
        # Keys are unique within a folder, so each window partition has at most max_folders rows.
        sort_order = [
            desc_nulls_last(name) for name in [*self.precedence, _VERSION_COLUMN]
        ]
        row_num = row_number().over(Window.partitionBy(*self.keys).orderBy(*sort_order))
        return (
            df.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
        )

    def _write(self, df: DataFrame, kind: str) -> None:
        version = 1 + max((commit.version for commit in self._folders()), default=0)
        commit_path = f"{self.path}/{version:010d}-{kind}"
        output_df = df.select(
            *[col(field.name).cast(field.dataType) for field in self.schema],
            (col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else lit(False)).alias(
                DELETED_COLUMN
            ),
            lit(version).cast("bigint").alias(_VERSION_COLUMN),
        )
        if self.partition and kind == "snapshot":
            editions.write_version(output_df, commit_path, self.partition)
            return
        if self.partition:
            # Partitioning every batch would create small files. Sort instead, so that Parquet
            # statistics allow data skipping.
            output_df = output_df.sortWithinPartitions(self.partition)
        output_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(commit_path)
