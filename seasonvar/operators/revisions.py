"""Yearly population revisions and their validity periods.

Rows whose code or population cannot be parsed are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, least, lit, struct

from seasonvar.operators.cleaning import parse_integer, clean_census

REVISION_ORDER = ("census_year", "revision_id")

# Dates have four-digit years, so these sentinels sort before and after every reading.
_MIN_YEAR_SENTINEL = -1
_MAX_YEAR_SENTINEL = 10_000


def build_census_baseline(raw_census: DataFrame) -> DataFrame:
    """Return each code's maximum census population as a revision with a null year and id."""
    max_populations = (
        clean_census(raw_census).dropna().groupBy("code").agg(F.max("population"))
    )
    return max_populations.toDF("code", "population").withColumns(
        {"census_year": lit(None).cast("int"), "revision_id": lit(None).cast("bigint")}
    )


def _clean_revisions(raw_revisions: DataFrame) -> DataFrame:
    parsed = raw_revisions.select(
        parse_integer(raw_revisions, "codgeo").alias("code"),
        parse_integer(raw_revisions, "population").alias("population"),
        *REVISION_ORDER,
    )
    return parsed.dropna(subset=["code", "population"])


def _get_latest_per_key(revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max(struct(*REVISION_ORDER, "population")).alias("latest")
    return revisions.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_latest_revisions(raw_revisions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest revision for each key, by census year and then publication order."""
    return _get_latest_per_key(_clean_revisions(raw_revisions), keys)


def build_population_periods(
    raw_census: DataFrame, raw_revisions: DataFrame
) -> DataFrame:
    """Return each ``town``'s ``population`` per validity period ``[first_year, end_year)``.

    A town's periods do not overlap. The census population applies until the first revision.
    """
    revisions = _clean_revisions(raw_revisions).unionByName(
        build_census_baseline(raw_census)
    )
    first_year = least(
        greatest("census_year", lit(_MIN_YEAR_SENTINEL)), lit(_MAX_YEAR_SENTINEL)
    )
    period_starts = _get_latest_per_key(
        revisions.withColumn("first_year", first_year), ["code", "first_year"]
    )
    next_start_year = lead("first_year", default=_MAX_YEAR_SENTINEL)
    end_year = next_start_year.over(Window.partitionBy("code").orderBy("first_year"))
    return period_starts.select(
        col("code").alias("town"),
        "population",
        "first_year",
        end_year.alias("end_year"),
    )
