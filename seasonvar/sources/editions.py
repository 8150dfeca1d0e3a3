"""Versioned Parquet storage with partition-level updates and immutable files.

A version is a folder containing a subset of the partitions. The partition column is a
low-cardinality integer, such as a month. Each partition is read from the latest version that
contains it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonvar.functions.names import quoted
from seasonvar.sources import files


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def list_partitions(df: DataFrame, partition_col: str) -> list[int]:
    """Return the distinct values of the partition column, sorted."""
    return sorted(value for (value,) in df.select(partition_col).distinct().collect())


def build_partition_filter(partition_col: str, partitions: Sequence[int]) -> str:
    """Build a SQL predicate that matches rows in the given partitions."""
    return (
        f"{partition_col} IN ({', '.join(map(str, partitions))})"
        if partitions
        else "false"
    )


def write_version(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a version as partitioned Parquet, rebalancing large partitions across tasks."""
    writer = df.hint("rebalance", partition_col).write.options(
        **files.SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_col)


class VersionReader:
    """Reads committed versions, whose paths must be passed newest first.

    Committed versions are immutable, so file listings are cached. A listing is reused if it covers
    all requested partitions and the read needs at least half of it. Listings of versions that are
    no longer in use are evicted.
    """

    def __init__(
        self, spark: SparkSession, schema: StructType, partition_col: str
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._column = partition_col
        self._held: dict[str, set[int]] = {}
        self._listed: dict[str, tuple[set[int], DataFrame]] = {}

    def current_partitions(self, version_paths: Sequence[str]) -> dict[str, set[int]]:
        """Map each version path to its current partitions, omitting fully superseded versions."""
        self._held = {
            path: self._held.get(path) or self._partitions_in(path)
            for path in version_paths
        }
        seen, current = set(), {}
        for path, partitions in self._held.items():
            if partitions - seen:
                current[path] = partitions - seen
            seen |= partitions
        return current

    def read(
        self, version_paths: Sequence[str], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the current rows. If given, ``partitions`` prunes the scan before file listing."""
        current = self.current_partitions(version_paths)
        self._listed = {
            path: listing for path, listing in self._listed.items() if path in current
        }
        df = create_empty_df(self._spark, self._schema)
        for path, available in current.items():
            if selected := (
                available if partitions is None else available.intersection(partitions)
            ):
                df = df.unionByName(self._scan(path, selected))
        return df

    def _partitions_in(self, path: str) -> set[int]:
        names = files.children(self._spark, path)
        prefix = f"{self._column}="
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _scan(self, path: str, partitions: set[int]) -> DataFrame:
        cached_partitions, df = self._listed.get(path, (set(), None))
        if partitions - cached_partitions or 2 * len(partitions) < len(
            cached_partitions
        ):
            reader = self._spark.read.schema(self._schema).option("basePath", path)
            df = reader.parquet(
                *[f"{path}/{self._column}={value}" for value in sorted(partitions)]
            )
            self._listed[path] = partitions, df
        return df.filter(build_partition_filter(self._column, sorted(partitions)))
