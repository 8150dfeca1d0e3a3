"""Join readings to census data.

The join key is the code parsed as an integer, so ``01001`` matches 1001 and an unparseable code
matches nothing. Duplicate census codes fan out: each reading appears once per matching census row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from seasonvar.functions.parsing import parse_int
from seasonvar.operators.cleaning import filter_not_null, filter_threshold
from seasonvar.operators.joins import lookup_join
from seasonvar.operators.statistics import (
    CODE_YEAR_MONTH_KEYS,
    TOWN_YEAR_MONTH_KEYS,
    merge_summaries,
    compute_interannual_variability,
    weight_summaries,
    summarize,
)

POPULATION_THRESHOLD = 1000


def join_population(
    readings: DataFrame, census: DataFrame, how: str = "left", census_size: str = "auto"
) -> DataFrame:
    """Add ``population`` to the readings, producing one row per matching census row.

    ``census_size`` is ``small``, ``large`` or ``auto``. It affects the query plan, not the result.
    """
    valid_census = filter_not_null(census, "code")
    return lookup_join(
        readings, valid_census, {"code": parse_int("code")}, how, census_size
    )


def filter_large_town_readings(
    readings: DataFrame, census: DataFrame, threshold: float = POPULATION_THRESHOLD
) -> DataFrame:
    """Inner-join readings to the census rows that meet the threshold, adding ``population``."""
    return join_population(readings, filter_threshold(census, threshold), how="inner")


def get_large_towns(
    census: DataFrame, threshold: float = POPULATION_THRESHOLD
) -> DataFrame:
    """Return one row per ``town`` code that meets the population threshold.

    ``copies`` is the number of qualifying census rows, and ``population`` is their maximum.
    """
    filtered_census = filter_threshold(census, threshold)
    return filtered_census.groupBy(col("code").alias("town")).agg(
        count("*").alias("copies"), F.max("population").alias("population")
    )


def aggregate_census_by_code(
    census: DataFrame, threshold: float = POPULATION_THRESHOLD
) -> DataFrame:
    """Return total and qualifying row counts and the population range per non-null ``town`` code."""
    return (
        filter_not_null(census, "code")
        .groupBy(col("code").alias("town"))
        .agg(
            count("*").alias("census_rows"),
            count_if(col("population") >= threshold).alias("passing_rows"),
            F.min("population").alias("min_population"),
            F.max("population").alias("max_population"),
        )
    )


def join_towns(
    aggregated_df: DataFrame, towns_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows already aggregated by string ``code`` to a table keyed by numeric ``town``."""
    # A catch-all code can have many names, skewing the join. AQE splits a skewed key only if both
    # sides are shuffled for the join itself; without the cast, the towns' shuffle is reused.
    return aggregated_df.join(
        towns_df, parse_int("code") == col("town").cast("bigint"), how
    )


def summarize_large_towns(
    readings: DataFrame,
    census: DataFrame,
    keys: Sequence[str] = TOWN_YEAR_MONTH_KEYS,
    threshold: float = POPULATION_THRESHOLD,
) -> DataFrame:
    """Summarize the rows that :func:`filter_large_town_readings` would return, by code and keys.

    Readings are aggregated before the join, and duplicate census rows are applied as a weight.
    """
    summaries = summarize(readings, ["code", *keys])
    return weight_summaries(join_towns(summaries, get_large_towns(census, threshold)))


def large_town_statistics(
    summaries: DataFrame, census: DataFrame, threshold: float = POPULATION_THRESHOLD
) -> DataFrame:
    """Filter per-code monthly summaries to large towns and roll them up by name, year and month."""
    return merge_summaries(
        weight_summaries(join_towns(summaries, get_large_towns(census, threshold))),
        TOWN_YEAR_MONTH_KEYS,
    )


def compute_monthly_statistics(
    readings: DataFrame, census: DataFrame, threshold: float = POPULATION_THRESHOLD
) -> DataFrame:
    """Summarize large towns by name, year and month. Towns with the same name are merged."""
    summaries = summarize(readings, CODE_YEAR_MONTH_KEYS)
    return large_town_statistics(summaries, census, threshold)


def build_town_month_features(
    readings: DataFrame, census: DataFrame, threshold: float = POPULATION_THRESHOLD
) -> DataFrame:
    """Compute the three deviation features for large towns, by name and calendar month."""
    return compute_interannual_variability(
        compute_monthly_statistics(readings, census, threshold)
    )
