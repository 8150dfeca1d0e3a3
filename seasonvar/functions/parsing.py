"""Lenient parsers for raw string columns. Each function takes a column name.

Malformed values become null and never fail a job. Results do not depend on ANSI mode or the
session time zone. Only ASCII whitespace is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from seasonvar.functions.names import quoted

_NUMBER_PATTERN = r"\A\s*+[+-]?+[0-9]++(?:[.][0-9]*+)?+\s*+\z"
_FRACTION_ONLY_PATTERN = r"\A\s*+[+-]?+[.][0-9]*+\s*+\z"
_DATE_PATTERN = (
    r"\A\s*+[0-9]{4}(?:-[0-9]{1,2}-[0-9]{1,2}[T ]|(?:-[0-9]{1,2}){0,2}\s*+\z)"
)
_BLANK_PATTERN = r"\A\s*+\z"


def _parse_int_sql(col_sql: str) -> str:
    integer_part = f"substring_index({col_sql}, '.', 1)"
    return f"""
        CASE WHEN {col_sql} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({integer_part} AS int)
             WHEN {col_sql} RLIKE r'{_FRACTION_ONLY_PATTERN}' THEN 0 END"""


def parse_int(col_name: str) -> Column:
    """Parse a 32-bit integer, truncating any fraction.

    For example, ``-3.9`` is -3, ``.5`` is 0 and ``01001`` is 1001. Exponents, decimal commas,
    embedded spaces, letters and values outside the 32-bit range return null.
    """
    return expr(_parse_int_sql(quoted(col_name)))


def parse_double(col_name: str) -> Column:
    """Parse a double, accepting the same input as :func:`parse_int` but keeping the fraction."""
    col_sql = quoted(col_name)
    is_parseable = f"{_parse_int_sql(col_sql)} IS NOT NULL"
    return expr(
        f"CASE WHEN {is_parseable} THEN coalesce(try_cast({col_sql} AS double), 0) END"
    )


def parse_local_date(col_name: str) -> Column:
    """Parse a ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` date. A missing month or day defaults to 1.

    Any time and UTC offset after a full date are ignored, so the result is the local date.
    """
    col_sql = quoted(col_name)
    # Spark also accepts signs, longer years and control characters. A typical ISO timestamp cannot
    # have any of these in its date part, so it takes a fast path that skips the slower regex.
    is_iso_like = f"{col_sql} >= '0' AND substring({col_sql}, 5, 1) = '-' AND contains({col_sql}, 'T')"
    return expr(
        f"CASE WHEN {is_iso_like} OR {col_sql} RLIKE r'{_DATE_PATTERN}' THEN try_to_date({col_sql}) END"
    )


def is_blank(col_name: str) -> Column:
    """Return whether the value is empty after trimming."""
    return col(quoted(col_name)).rlike(_BLANK_PATTERN)
