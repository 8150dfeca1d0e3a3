"""Monthly statistics and their interannual variability.

Readings are first pre-aggregated into *summaries* with the columns ``observations`` (row count),
``readings`` (non-null count), ``total``, ``min_reading`` and ``max_reading``. Summaries can be
joined, weighted and merged in place of the raw rows, which avoids data skew: after the first scan,
a town with a third of all readings costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr

TOWN_MONTH_KEYS = ("entity", "month")
TOWN_YEAR_MONTH_KEYS = ("entity", "year", "month")
CODE_YEAR_MONTH_KEYS = ("code", *TOWN_YEAR_MONTH_KEYS)
STATISTIC_COLUMNS = ("avg_reading", "min_reading", "max_reading")
DEVIATION_COLUMNS = ("std_avg", "std_min", "std_max")
MONTHS = range(1, 13)
YEAR_PROFILE_COLUMNS = tuple(
    f"{name}_{month:02d}" for month in MONTHS for name in DEVIATION_COLUMNS
)


def _parse_expressions(*sql_exprs: str) -> list[Column]:
    return [expr(sql_expr) for sql_expr in sql_exprs]


def build_summary_aggregates(
    value_col: str = "reading", copies: str = "1"
) -> list[Column]:
    """Build the aggregates that summarize ``value_col``, weighting each row by ``copies``."""
    return _parse_expressions(
        f"sum({copies}) AS observations",
        f"sum(if({value_col} IS NULL, 0, {copies})) AS readings",
        f"sum(double({value_col}) * {copies}) AS total",
        f"min({value_col}) AS min_reading",
        f"max({value_col}) AS max_reading",
    )


def build_merge_aggregates() -> list[Column]:
    """Build the aggregates that merge summaries and compute their ``avg_reading``."""
    return _parse_expressions(
        "sum(observations) AS observations",
        "sum(readings) AS readings",
        "sum(total) AS total",
        "min(min_reading) AS min_reading",
        "max(max_reading) AS max_reading",
        "try_divide(sum(total), sum(readings)) AS avg_reading",
    )


def summarize(readings: DataFrame, keys: Sequence[str], copies: str = "1") -> DataFrame:
    """Aggregate ``reading`` into one summary per key, including ``avg_reading``."""
    summaries = readings.groupBy(*keys).agg(*build_summary_aggregates(copies=copies))
    return summaries.selectExpr("*", "try_divide(total, readings) AS avg_reading")


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up summaries to the coarser grain defined by ``keys``."""
    return summaries.groupBy(*keys).agg(*build_merge_aggregates())


def weight_summaries(summaries: DataFrame, copies: str = "copies") -> DataFrame:
    """Scale the additive columns as if each source row occurred ``copies`` times."""
    additive_cols = ("observations", "readings", "total")
    return summaries.withColumns(
        {name: expr(f"{name} * {copies}") for name in additive_cols}
    )


def filter_valid_summaries(summaries: DataFrame, month: str = "month") -> DataFrame:
    """Keep summaries with a non-null month and at least one non-null reading."""
    # Use a single predicate: a separate month filter would be pushed down below the aggregation,
    # where it would parse every date a second time.
    return summaries.filter(f"least(coalesce({month}, 0), readings) > 0")


def build_deviation_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Build aggregates for the count of ``years`` with data and each statistic's sample stddev."""
    year_count, *stddevs = _parse_expressions(
        "count(year, avg_reading)",
        *[f"stddev_samp({statistic})" for statistic in STATISTIC_COLUMNS],
    )
    if window is not None:
        year_count, stddevs = year_count.over(window), [
            stddev.over(window) for stddev in stddevs
        ]
    stddev_cols = [
        stddev.alias(name) for stddev, name in zip(stddevs, DEVIATION_COLUMNS)
    ]
    return [year_count.cast("int").alias("years"), *stddev_cols]


def compute_interannual_variability(
    monthly_stats: DataFrame, keys: Sequence[str] = TOWN_MONTH_KEYS
) -> DataFrame:
    """Compute the standard deviation across years of the monthly mean, min and max, per key.

    Years are weighted equally. The deviations are null for keys with fewer than two years of data.
    """
    return monthly_stats.groupBy(*keys).agg(*build_deviation_aggregates()).drop("years")


def filter_sufficient_history(features: DataFrame) -> DataFrame:
    """Keep the rows that have deviations, which takes values in at least two years."""
    return features.filter("std_avg IS NOT NULL")


def build_year_profiles(features: DataFrame) -> DataFrame:
    """Pivot features into ``YEAR_PROFILE_COLUMNS`` for entities with deviations in every month."""
    pivot_exprs = [
        f"max(if(month = {month}, {name}, null)) AS {name}_{month:02d}"
        for month in MONTHS
        for name in DEVIATION_COLUMNS
    ]
    by_entity = filter_sufficient_history(features).groupBy("entity")
    profiles = by_entity.agg(*_parse_expressions("count(*) AS months", *pivot_exprs))
    return profiles.filter(f"months = {len(MONTHS)}").drop("months")
