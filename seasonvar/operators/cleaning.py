"""Parse raw string columns into typed readings and census rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnan
from pyspark.sql.types import StringType

from seasonvar.functions.names import quoted, safe_name
from seasonvar.functions.parsing import parse_int, parse_local_date

READING_COLUMNS = ("obs_date", "entity", "code", "reading", "year", "month")


class ColumnNameCollisionError(ValueError):
    """Raised when multiple columns would have the same name after sanitizing."""


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Sanitize all column names, raising an error if any would collide."""
    columns_by_safe_name = defaultdict(list)
    for column in df.columns:
        columns_by_safe_name[safe_name(column).lower()].append(column)
    collisions = [
        columns for columns in columns_by_safe_name.values() if len(columns) > 1
    ]
    if collisions:
        raise ColumnNameCollisionError(
            f"These columns would share a name once sanitized: {collisions}"
        )
    return df.toDF(*map(safe_name, df.columns))


def _is_string_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def parse_integer(df: DataFrame, column: str) -> Column:
    """Truncate a string or numeric column to a 32-bit integer; null if invalid or out of range."""
    return (
        parse_int(column)
        if _is_string_column(df, column)
        else col(quoted(column)).try_cast("int")
    )


def parse_date(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column to a date; null if unparseable."""
    return (
        parse_local_date(column)
        if _is_string_column(df, column)
        else col(quoted(column)).try_cast("date")
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` columns derived from ``obs_date``."""
    return df.selectExpr("*", "year(obs_date) AS year", "month(obs_date) AS month")


def clean_observations(
    raw_df: DataFrame,
    date_col: str = "obs_date",
    name_col: str = "communes__name_",
    code: str = "communes__code_",
    value_col: str = "temperature",
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Parse raw observations into ``READING_COLUMNS``, preceded by any extra columns in ``keep``.

    No rows are dropped. The code remains a string to preserve leading zeros.
    """
    typed_df = raw_df.select(
        *keep,
        parse_date(raw_df, date_col).alias("obs_date"),
        expr(f"string({quoted(name_col)}) AS entity"),
        expr(f"string({quoted(code)}) AS code"),
        parse_integer(raw_df, value_col).alias("reading"),
    )
    return with_year_and_month(typed_df)


def clean_census(
    raw_df: DataFrame, code: str = "codgeo", population: str = "population"
) -> DataFrame:
    """Select ``code`` and ``population`` from the raw census as integers, keeping every row."""
    return raw_df.select(
        parse_integer(raw_df, code).alias("code"),
        parse_integer(raw_df, population).alias("population"),
    )


def filter_not_null(df: DataFrame, column: str = "entity") -> DataFrame:
    """Keep rows where ``column`` is not null. Empty strings are kept."""
    return df.filter(col(column).isNotNull())


def filter_threshold(
    df: DataFrame, threshold: float, column: str = "population"
) -> DataFrame:
    """Keep rows where ``column`` is at least ``threshold``. Nulls and NaNs are dropped."""
    condition = col(column) >= threshold
    if dict(df.dtypes)[column] in ("float", "double"):
        condition &= ~isnan(column)
    return df.filter(condition)


def clean_named_readings(
    raw_df: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Parse raw observations and drop those with a null town name."""
    return filter_not_null(clean_observations(raw_df, keep=keep))
