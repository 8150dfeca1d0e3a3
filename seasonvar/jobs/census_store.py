"""Persistent census table with the current population for each town code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonvar.operators.revisions import (
    REVISION_ORDER,
    build_census_baseline,
    get_latest_revisions,
)
from seasonvar.sources.keyed_table import KeyedTable

_SCHEMA = "code int, population int, census_year int, revision_id bigint"


class CensusStore:
    """Census table in which a revision supersedes the baseline and revisions from earlier years.

    The underlying table enforces this precedence, so merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, folder, _SCHEMA, ["code"], precedence=REVISION_ORDER
        )

    def load(self, raw_census_df: DataFrame) -> None:
        """Store the maximum population per code as the baseline, which applies until revised."""
        self.table.upsert(build_census_baseline(raw_census_df))

    def merge(self, raw_revisions_df: DataFrame) -> None:
        """Upsert the latest revision per code, unless the stored row takes precedence."""
        self.table.upsert(get_latest_revisions(raw_revisions_df, ["code"]))

    def read(self) -> DataFrame:
        return self.table.read()
